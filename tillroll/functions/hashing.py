"""Stable hash buckets and hashes of whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of


def hash_bucket(c: str | Column, n: int = 10, prefix: str = "STORE_") -> Column:
    """``prefix`` followed by abs(Murmur3 hash of the value) mod n.

    Spark's ``hash`` is the 32-bit Murmur3 hash with seed 42.  It is widened to
    a 64-bit integer before ``abs`` so the smallest 32-bit value cannot
    overflow under ANSI mode.  ``%`` keeps the sign-free remainder of the
    absolute value (``pmod`` of the raw hash would give a different bucket).
    """
    bucket = F.abs(F.hash(col_of(c)).cast("bigint")) % F.lit(n)
    return F.concat(F.lit(prefix), bucket.cast("string"))


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of several columns, in which null is a value of its own.

    ``xxhash64`` alone skips nulls, so the same values in other columns would give the same hash.
    """
    return F.xxhash64(*(col_of(c) for c in columns), *(col_of(c).isNull() for c in columns))
