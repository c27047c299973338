"""Joins on nullable keys, and joins whose plan depends on a measured size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

#: Bytes of values that every executor can hold as a hash table, which takes two to three times as much.
BROADCAST_BYTES = 64 << 20


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes, with whatever it holds."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        size = reduce(add, (value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.ArrayType):
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, item: total + value_bytes(item, kind.elementType))
    elif isinstance(kind, T.MapType):
        return value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(F.map_values(value), T.ArrayType(kind.valueType))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size.cast("long"), F.lit(8).cast("long"))


def measured_side(side: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Write one side of a join once and broadcast it only if its measured size allows.

    A larger side is returned as it is; Spark then shuffles both sides, with the
    same result.
    """
    side = materialize(side)
    whole_row = reduce(add, (value_bytes(side[f.name], f.dataType) for f in side.schema.fields))
    return F.broadcast(side) if (side.agg(F.sum(whole_row)).first()[0] or 0) <= most_bytes else side


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null; the keys come from the left side once."""
    renamed = right.withColumnsRenamed({key: f"{key}__right" for key in keys})
    matched = reduce(and_, (left[key].eqNullSafe(F.col(f"{key}__right")) for key in keys))
    return left.join(renamed, matched, how).drop(*(f"{key}__right" for key in keys))
