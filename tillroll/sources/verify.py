"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verify_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs between source and target.

    Output: the source columns, ``side`` (``missing`` when the source has more
    copies, ``extra`` when the target has more) and ``difference``, the
    absolute gap.  Rows compare on all columns with nulls equal.  Both sides
    are tagged +1 / -1 and summed per row value in one aggregation, which
    Spark combines map-side, so many copies of one row cost one partial sum.
    Equal inputs give no rows.
    """
    columns = source.columns
    target = target.select(*[F.col(f"`{c}`") for c in columns])
    tagged = source.withColumn("_delta", F.lit(1)).unionByName(target.withColumn("_delta", F.lit(-1)))
    balance = tagged.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.sum("_delta").cast("bigint").alias("_balance"))
    return (
        balance.where(F.col("_balance") != 0)
        .withColumn("side", F.when(F.col("_balance") > 0, F.lit("missing")).otherwise(F.lit("extra")))
        .withColumn("difference", F.abs(F.col("_balance")))
        .drop("_balance")
    )


def copies_match(source: DataFrame, target: DataFrame) -> bool:
    """True when the two tables hold the same multiset of rows."""
    return verify_copy(source, target).isEmpty()
