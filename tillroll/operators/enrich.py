"""Derived columns: surrogate IDs, seeded draws, contacts, timestamps, stores.

All draws come from :func:`tillroll.functions.draws.seeded_uniform` keyed on
a business key, so they do not change when the data is repartitioned and
copies of one record draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.functions.draws import draw_index, draw_integer, draw_label, draw_split, seeded_uniform
from tillroll.functions.text import compose_timestamp, derive_email, derive_username

# Status labels drawn for generated records, in draw order.
STATUS_LABELS = ("Active", "Inactive", "Pending")


def surrogate_id(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a unique positive 64-bit ID per row (not consecutive, not stable between runs)."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(1))


def mask_values(df: DataFrame, key: str, rules: Sequence[tuple[str, int, float, object]]) -> DataFrame:
    """Blank a seeded share of values.

    Each rule is ``(column, seed, rate, replacement)``: the column takes the
    replacement where u(seed, key) < rate and keeps its value elsewhere.
    """
    return df.withColumns(
        {
            column: F.when(seeded_uniform(key, seed) < F.lit(rate), F.lit(value).cast(df.schema[column].dataType))
            .otherwise(col_of(column))
            for column, seed, rate, value in rules
        }
    )


def assign_user_attributes(
    df: DataFrame,
    key: str = "order_id",
    status_seed: int = 2,
    subscription_seed: int = 3,
    age_seed: int = 5,
) -> DataFrame:
    """Per row: a status drawn from three labels, Premium or Basic at even odds, an age of 16 to 60."""
    return df.select(
        col_of(key),
        draw_label(key, status_seed, STATUS_LABELS).alias("assigned_status"),
        draw_split(key, subscription_seed, 0.5, "Premium", "Basic").alias("assigned_subscription"),
        draw_integer(key, age_seed, 16, 60).alias("assigned_age"),
    )


def derive_contacts(df: DataFrame, name: str = "customer_name", domain: str = "example.com") -> DataFrame:
    """Add ``derived_username`` and ``derived_email`` from a person name."""
    return df.withColumns(
        {"derived_username": derive_username(name), "derived_email": derive_email(name, domain)}
    )


def add_composed_timestamp(df: DataFrame, key: str = "order_id", date_col: str = "order_date", seed: int = 9, name: str = "composed") -> DataFrame:
    """Add date text plus a seeded whole hour, ``yyyy-MM-dd HH:00:00``."""
    return df.withColumn(name, compose_timestamp(date_col, draw_index(key, seed, 24)))


def append_sample(df: DataFrame, key: str = "row_id", n: int = 15, seed: int = 42) -> DataFrame:
    """Append once more the n rows first in (u(seed, key), key) order.

    This plants exact duplicates for testing cleaning steps.  The sample is a
    top-n, so each task keeps at most n candidates.
    """
    sample = df.orderBy(seeded_uniform(key, seed).asc(), col_of(key).asc()).limit(n)
    return df.unionByName(sample)
