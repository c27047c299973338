"""tillroll: retail data cleaning and sales analytics on Spark DataFrames.

The library is a set of plain functions from DataFrame to DataFrame (and a few
jobs that read or write files and tables).  They compose with
``DataFrame.transform`` and never pull table rows to the Spark driver.

Sub-packages:

* ``functions`` - column expressions (date and price parsing, seeded draws,
  word capitalisation, hash buckets).
* ``operators`` - DataFrame operators (profiling, selection, cleaning,
  aggregation, subqueries, ranking, enrichment).
* ``sources`` - CSV scans and sinks, catalog tables, file manifests, validated
  copies and multiset verification.
* ``plans`` - the named jobs over the four raw retail tables.
* ``streaming`` - incremental ingest and streaming store revenue.
"""

__version__ = "0.1.0"
