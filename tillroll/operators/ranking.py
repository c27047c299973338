"""Ranking, numbering and top-k without a single-partition window.

A window with no ``partitionBy`` moves every row to one task, and a window
partitioned by a hot key moves that key's rows to one task.  :func:`number_rows`
avoids both: it sorts all rows once over as many partitions as the data needs, takes
each row's position in its partition, and adds the count of rows that earlier
partitions hold.  A group of any size simply runs on into the next partitions.

Top-k and head/tail use ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.operators.joins import join_on, measured_side
from tillroll.session import materialize


def number_rows(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), number_col: str = "row_number") -> DataFrame:
    """Add ``number_col``: 1, 2, 3, ... in the given order, afresh in each group.

    Null group keys form groups of their own.  Rows that are equal in ``order`` take
    consecutive numbers in any order; give enough columns to split a value that many
    rows share.  The rows are shuffled once.  What is joined to them has one row for each
    group and partition it lies in, and is broadcast if its measured size allows.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    keyed = df.withColumns({name: col_of(group) for name, group in zip(names, groups)}) if names else df
    keys = [*(F.col(name).asc_nulls_first() for name in names), *order]
    sorted_rows = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of this id are the partition's number, the lower ones count its rows.
    placed = materialize(sorted_rows.withColumn("_row_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_row_part", F.shiftright("_row_place", 33))
    runs = placed.groupBy("_row_part", *names).agg(F.min("_row_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*names).orderBy("_row_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    runs = runs.select("_row_part", *names, shift.alias("_row_shift"))
    runs = measured_side(runs) if names else F.broadcast(runs)  # without groups, one row per partition
    numbered = join_on(placed, runs, ["_row_part", *names]).withColumn(number_col, F.col("_row_place") + F.col("_row_shift"))
    return numbered.drop("_row_place", "_row_part", "_row_shift", *names)


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly larger value.

    Ties share a rank and leave gaps (SQL ``RANK``); rows with a null value
    come after all others and share one rank.  Only values that several rows
    share are looked up again.
    """
    spread = F.xxhash64(*(col_of(c) for c in df.columns))  # splits a value that many rows share
    numbered = number_rows(df, [col_of(value).desc_nulls_last(), spread.asc()], number_col=rank_col)
    tied = numbered.groupBy(col_of(value).alias("_value")).agg(F.min(rank_col).alias("_rank"), F.count(F.lit(1)).alias("_rows"))
    tied = measured_side(tied.where("_rows > 1").drop("_rows"))
    ranked = numbered.join(tied, col_of(value).eqNullSafe(F.col("_value")), "left")
    return ranked.withColumn(rank_col, F.coalesce("_rank", rank_col).cast("int")).drop("_value", "_rank")


def top_ranked(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose :func:`rank_descending` rank is at most ``k``, with that rank.

    Fewer than ``k`` rows lie above the k-th largest value, so the ``k`` largest
    rows settle all these ranks and the rest is only compared with their values.
    """
    order = F.col("_v").desc_nulls_last()
    largest = df.select(col_of(value).alias("_v")).orderBy(order).limit(k)
    ranks = largest.withColumn(rank_col, F.rank().over(Window.orderBy(order))).distinct()
    return df.join(F.broadcast(ranks), col_of(value).eqNullSafe(F.col("_v"))).drop("_v")


def number_within_groups(df: DataFrame, group: str, value: str, tiebreak: str, number_col: str = "row_number") -> DataFrame:
    """Number rows 1..n inside each group by ``value`` descending (nulls last), then ``tiebreak``.

    Null group keys form one group.  Rows equal in value and tie-break take
    consecutive numbers in either order.
    """
    order = [col_of(value).desc_nulls_last(), col_of(tiebreak).asc_nulls_last()]
    return number_rows(df, order, [group], number_col).withColumn(number_col, F.col(number_col).cast("int"))


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """A full sort on the keys (ascending puts nulls first, descending puts them last).

    Spark range-partitions the rows by sampled key boundaries, so the sort is
    spread over all tasks.
    """
    order = [col_of(k).desc_nulls_last() if descending else col_of(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order."""
    return df.orderBy(*order).limit(k)


def head_rows(df: DataFrame, order_by: str = "row_id", n: int = 5) -> DataFrame:
    """The first n rows by a file-order column."""
    return df.orderBy(col_of(order_by).asc()).limit(n)


def tail_rows(df: DataFrame, order_by: str = "row_id", n: int = 5) -> DataFrame:
    """The last n rows by a file-order column, returned in ascending order."""
    return df.orderBy(col_of(order_by).desc()).limit(n).orderBy(col_of(order_by).asc())
