"""Named jobs over the raw retail tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` reading the Parquet
tables under ``base_dir``.  Where a job's result can be stated in SQL, the
module holds that SQL as a constant beside the job (DuckDB dialect, over
views named after the raw tables); the tests compare the two.
"""
