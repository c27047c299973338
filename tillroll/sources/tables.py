"""The raw retail tables, one Parquet dataset each under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = ("order_lines", "product_listings", "shop_transactions", "storage_objects")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later selections and
    filters reach the scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All four raw tables by name."""
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLE_NAMES}
