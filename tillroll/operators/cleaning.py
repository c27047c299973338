"""Cleaning operators: imputation, parsing, deduplication, fills and case.

Imputation statistics are computed by one aggregation per operator and
brought back as a single row (one value per column, so its size does not
grow with the data), then applied as literals; every column's fill uses the
same row, so the statistics are computed once.  Deduplication by key is an
aggregation (``min`` of a struct), which Spark combines map-side before the
shuffle, so a key that holds a large share of the rows does not land in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import col_of, is_numeric, is_text, nan_to_null
from tillroll.functions.dates import parse_local_timestamp
from tillroll.functions.money import parse_currency
from tillroll.functions.text import capitalize_words


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with column ``m<i>``: the mean of ``columns[i]`` over non-null, non-NaN values."""
    return df.agg(*[F.avg(nan_to_null(col_of(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(columns)])


def mean_fills(df: DataFrame, columns: Sequence[str] | None = None, means: DataFrame | None = None) -> dict[str, Column]:
    """Fill expressions that replace null and NaN with the column's mean.

    The mean is over non-null, non-NaN values of all rows; results are
    doubles.  A column with no values stays null.  ``means`` may be a
    precomputed :func:`column_means` frame.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    if not columns:
        return {}
    stats = (means if means is not None else column_means(df, columns)).first()
    return {
        c: F.coalesce(nan_to_null(col_of(c).cast("double")), F.lit(stats[f"m{i}"]).cast("double"))
        for i, c in enumerate(columns)
    }


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill missing numeric values (null or NaN) with the column mean, as doubles."""
    return df.withColumns(mean_fills(df, columns))


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with column ``m<i>`` holding the most frequent value of ``columns[i]``.

    Counts are over non-null values of all rows; a tie goes to the smallest
    value in code-point order.  The columns are unpivoted into (column,
    value) pairs and counted with one grouped aggregation, which Spark
    combines map-side, so a very common value costs no more than a rare one.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("k"), col_of(c).cast("string").alias("v")) for i, c in enumerate(columns)])
        ).alias("p")
    ).select("p.k", "p.v")
    counts = pairs.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("k").agg(F.min(F.struct(F.negative("n").alias("neg_n"), F.col("v"))).alias("best"))
    return modes.agg(*[F.max(F.when(F.col("k") == i, F.col("best.v"))).alias(f"m{i}") for i in range(len(columns))])


def mode_fills(df: DataFrame, columns: Sequence[str] | None = None, modes: DataFrame | None = None) -> dict[str, Column]:
    """Fill expressions that replace null text with the column's most frequent value.

    Values are counted only for columns that have nulls.  ``modes`` may be a
    precomputed :func:`most_frequent_values` frame of all ``columns``.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_text(f.dataType)]
    if not columns:
        return {}
    gaps = list(columns)
    if modes is None:
        full = df.agg(*[F.bool_and(col_of(c).isNotNull()) for c in columns]).first()
        gaps = [c for c, is_full in zip(columns, full) if not is_full]
        modes = most_frequent_values(df, gaps) if gaps else None
    stats = modes.first() if gaps else None
    fills = {c: F.coalesce(col_of(c), F.lit(stats[f"m{i}"]).cast("string")) for i, c in enumerate(gaps)}
    return {c: fills.get(c, col_of(c)) for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill null text values with each column's most frequent value (smallest on a tie)."""
    return df.withColumns(mode_fills(df, columns))


def parse_price_column(df: DataFrame, column: str = "final_price", target: str | None = None) -> DataFrame:
    """Replace (or add as ``target``) a price text column with its parsed double."""
    return df.withColumn(target or column, parse_currency(column))


def dedup_rows(df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
    """Remove exact repeated rows; nulls compare equal.

    For rows that are to be sorted anyway, ``sort_by`` names the first columns of that order.  Repeats are
    then found by sorting, and Spark needs no second sort and no hash table of the rows.
    """
    if not sort_by:
        return df.dropDuplicates()
    columns = [col_of(c) for c in [*sort_by, *(c for c in df.columns if c not in sort_by)]]
    repeat = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))
    return df.withColumn("_repeat", repeat).where("_repeat = 1").drop("_repeat")


def largest_first(c: str) -> tuple[str, bool]:
    """Preference for :func:`keep_one_per_key`: largest value first, nulls last."""
    return (c, True)


def smallest_first(c: str) -> tuple[str, bool]:
    """Preference for :func:`keep_one_per_key`: smallest value first, nulls last."""
    return (c, False)


def _ascending_key(df: DataFrame, column: str, largest: bool) -> list[Column]:
    """Sort keys under which the preferred value of a column is the minimum."""
    value = col_of(column)
    if not largest:
        return [value.isNull(), value]
    data_type = df.schema[column].dataType
    if isinstance(data_type, T.NumericType):
        number = value
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        number = F.unix_micros(value.cast("timestamp"))
    elif isinstance(data_type, T.DateType):
        number = F.unix_date(value)
    else:
        raise TypeError(f"largest_first needs a number, date or timestamp column, not {data_type.simpleString()}")
    return [value.isNull(), F.negative(number)]


def keep_one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """One row per key: the row first in ``prefer`` order and then smallest in all columns.

    ``prefer`` lists ``largest_first(column)`` / ``smallest_first(column)``
    preferences, applied in turn, nulls last.  The survivor is an unchanged
    input row and the choice is deterministic.  Because it is an aggregate of
    a struct, Spark keeps one candidate per key in each map task before the
    shuffle, so a key with very many rows never meets in one task.
    """
    others = [c for c in df.columns if c not in keys]
    sort_keys = [k for column, largest in prefer for k in _ascending_key(df, column, largest)]
    ranked = F.struct(
        *[k.alias(f"_prefer{i}") for i, k in enumerate(sort_keys)],
        *[col_of(c).alias(c) for c in others],
    )
    best = df.groupBy(*[col_of(k) for k in keys]).agg(F.min(ranked).alias("_best"))
    return best.select(*[col_of(c) if c in keys else F.col("_best").getField(c).alias(c) for c in df.columns])


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by constants; empty text is not filled."""
    return df.withColumns(
        {c: F.coalesce(col_of(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()}
    )


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any (or all) chosen columns are null; NaN counts as null."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def normalize_case(df: DataFrame, columns: Sequence[str] = ("city", "region")) -> DataFrame:
    """Rewrite text columns word by word: first character upper case, the rest lower."""
    return df.withColumns({c: capitalize_words(c) for c in columns})


def cast_event_time(df: DataFrame, source: str = "raw_timestamp", target: str = "event_time") -> DataFrame:
    """Replace a ``yyyy-MM-dd HH:mm:ss`` text column with a timestamp (bad text to null)."""
    return df.withColumn(target, parse_local_timestamp(source)).drop(source)
