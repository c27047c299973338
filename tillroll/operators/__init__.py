"""DataFrame operators: each takes a DataFrame first and returns a DataFrame.

* ``profiling`` - shape, row counts, schema profiles, null audits, summary
  statistics, duplicate keys, step counts and missing-value profiles, each
  in one aggregation.
* ``selection`` - column selection and renaming, line totals and row filters.
* ``cleaning`` - imputation, price parsing, exact and key deduplication,
  fills, null dropping, case normalisation and timestamp casting.
* ``aggregates`` - grouped totals, means, counts, distinct rows and monthly
  revenue on exact decimals.
* ``subqueries`` - comparisons with an overall average and rows equal to
  their group's maximum.
* ``ranking`` - distributed ranks, numbering within groups, sorts and top-k.
* ``enrich`` - surrogate IDs, seeded masks and draws, derived contacts,
  composed timestamps, store buckets and planted duplicate samples.
"""
