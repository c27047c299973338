"""Small helpers for naming columns and treating NaN as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    """A column from a name (quoted, so names with spaces or dots work) or a Column."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, including null, are unchanged."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """Null, or NaN in a floating-point column: a value that is not there."""
    column = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def field_type(df, name: str) -> T.DataType:
    """The data type of a top-level column of a DataFrame."""
    return df.schema[name].dataType


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.StringType)
