"""Scalar and correlated subqueries as DataFrame plans.

A comparison with an overall average is a scalar subquery: Spark runs the
one-row aggregate once and feeds its value to the filter.  "Rows equal to
their group's maximum" is a left-semi join with the grouped maxima, which
Spark plans as an aggregate and a join instead of a per-row subquery.  Rows that
are too small for any group of their hash bucket are dropped before that join,
so that few whole rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.operators.aggregates import money

#: Hash buckets of groups whose smallest maximum every executor holds.
BUCKETS = 1 << 20


def above_average_rows(df: DataFrame, column: str = "sales") -> DataFrame:
    """Rows whose value is strictly above the mean of the non-null values."""
    average = df.agg(F.avg(money(column)).alias("average")).scalar()
    return df.where(money(column) > average)


def group_max_rows(df: DataFrame, key: str = "customer_id", column: str = "sales") -> DataFrame:
    """Rows whose value equals the maximum of their group; ties all stay.

    Null values, groups whose values are all null, and rows with a null key
    (which equals no other key, as in a correlated subquery) give nothing.
    """
    maxima = df.groupBy(col_of(key).alias("_key")).agg(F.max(col_of(column)).alias("_max"))
    bucket = lambda name: F.pmod(F.xxhash64(col_of(name)), F.lit(BUCKETS))
    least = maxima.where("_key is not null and _max is not null").groupBy(bucket("_key").alias("_bucket")).agg(F.min("_max").alias("_least"))
    df = df.join(F.broadcast(least), (bucket(key) == F.col("_bucket")) & (col_of(column) >= F.col("_least")), "left_semi")
    condition = (col_of(key) == F.col("_key")) & (col_of(column) == F.col("_max"))
    return df.join(maxima, condition, "left_semi")
