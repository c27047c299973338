"""Seeded pseudo-random draws that do not depend on partitioning.

``rand(seed)`` gives different values when the data is split differently, so
the library derives its draws from a row key instead:

    u(seed, key) = int(first 8 hex digits of md5("<seed>:<key>"), 16) / 2**32

which lies in [0, 1) and is the same in every engine that has MD5.  Rows that
share a key (exact copies of a record) draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of

TWO_TO_32 = 4294967296.0


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A uniform draw in [0, 1) from a seed and a key column (null key gives null)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)


def draw_index(key: str | Column, seed: int, n: int) -> Column:
    """A draw of 0 .. n-1, as floor(n * u)."""
    return F.floor(seeded_uniform(key, seed) * F.lit(n)).cast("int")


def draw_integer(key: str | Column, seed: int, lo: int, hi: int) -> Column:
    """A uniform integer between lo and hi, both included."""
    return (draw_index(key, seed, hi - lo + 1) + F.lit(lo)).cast("int")


def draw_label(key: str | Column, seed: int, labels: Sequence[str]) -> Column:
    """One of the labels, each with equal chance."""
    choices = F.array(*[F.lit(v) for v in labels])
    return F.get(choices, draw_index(key, seed, len(labels)))


def draw_split(key: str | Column, seed: int, share: float, below: str, above: str) -> Column:
    """``below`` where u is under the share, else ``above``."""
    return F.when(seeded_uniform(key, seed) < F.lit(share), F.lit(below)).otherwise(F.lit(above))
