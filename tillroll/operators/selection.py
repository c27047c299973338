"""Projections and row filters.

Filters are plain column predicates, so Catalyst pushes them into the Parquet
scan (they show up as ``PushedFilters``) and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of, is_numeric, is_text


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[col_of(c) for c in columns])


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric columns (``kind='numeric'``) or the text columns (``'text'``)."""
    test = {"numeric": is_numeric, "text": is_text}[kind]
    return df.select(*[col_of(f.name) for f in df.schema.fields if test(f.dataType)])


def line_total(
    df: DataFrame,
    price: str = "final_price",
    quantity: float = 1.5,
    quantity_col: str = "quantity",
    total_col: str = "total_amount",
) -> DataFrame:
    """Add a constant quantity and ``total_amount`` = price * quantity (null price gives null)."""
    return df.withColumns(
        {
            quantity_col: F.lit(float(quantity)),
            total_col: col_of(price).cast("double") * F.lit(float(quantity)),
        }
    )


def rename_drop(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Rename columns (old to new) and remove others."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    if drops:
        df = df.drop(*drops)
    return df


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case and white space matter)."""
    return df.where(col_of(column) == F.lit(value))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose value is strictly above the threshold; null and NaN are not selected."""
    value = col_of(column)
    return df.where((value > F.lit(threshold)) & ~F.isnan(value.cast("double")))


def filter_segment(
    df: DataFrame,
    lo: int = 18,
    hi: int = 30,
    plan: str = "Premium",
    age_col: str = "age",
    plan_col: str = "subscription",
) -> DataFrame:
    """Rows with age between lo and hi (both included) and the given subscription."""
    return df.where(col_of(age_col).between(lo, hi) & (col_of(plan_col) == F.lit(plan)))


def has_contact(email_col: str = "email", username_col: str = "username") -> Column:
    """True for an email and a username that is neither null nor empty."""
    username = col_of(username_col)
    return col_of(email_col).isNotNull() & username.isNotNull() & (username != F.lit(""))


def valid_contacts(df: DataFrame, email_col: str = "email", username_col: str = "username") -> DataFrame:
    """Rows with an email and a username that is neither null nor empty."""
    return df.where(has_contact(email_col, username_col))
