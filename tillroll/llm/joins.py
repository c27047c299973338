"""Joins whose plan depends on a measured size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Rows of a few numbers each that every executor can hold (some 100 MB as a hash table).
BROADCAST_ROWS = 2_000_000


def counted_side(side: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write a narrow side of a join once and broadcast it only if its row count allows.

    A larger side is returned as it is; Spark then shuffles both sides, with the
    same result.
    """
    side = materialize(side)
    return F.broadcast(side) if side.count() <= most_rows else side


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null; the keys come from the left side once."""
    renamed = right.withColumnsRenamed({key: f"{key}__right" for key in keys})
    matched = reduce(and_, (left[key].eqNullSafe(F.col(f"{key}__right")) for key in keys))
    return left.join(renamed, matched, how).drop(*(f"{key}__right" for key in keys))
