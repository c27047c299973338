"""Jobs that store tables in the session catalog.

``normalize_order_lines`` splits the flat order lines into distinct customer,
order and product tables; ``load_order_lines_table`` loads an ISO-8859-1 CSV
export of the order lines under the declared schema and stores it as a
table.  Stored tables replace older ones of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.plans.sales import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, order_lines
from tillroll.schemas import ORDER_LINES
from tillroll.sources.catalog import replace_table
from tillroll.sources.csv import typed_scan

TABLE_PREFIX = "retail_"
NORMALIZED_COLUMNS = list(dict.fromkeys(CUSTOMER_COLUMNS + ORDER_COLUMNS + PRODUCT_COLUMNS))


def store_normalized_tables(lines: DataFrame, prefix: str = TABLE_PREFIX) -> dict[str, DataFrame]:
    """Store the distinct customers, orders and products of the lines as three tables.

    The names are prefixed so they cannot clash with other tables.  The lines
    are read once per table; each distinct projection is combined map-side.
    """
    parts = {
        "customers": CUSTOMER_COLUMNS,
        "orders": ORDER_COLUMNS,
        "products": PRODUCT_COLUMNS,
    }
    return {name: replace_table(agg.distinct_rows(lines, cols), prefix + name) for name, cols in parts.items()}


def stacked_tables(tables: dict[str, DataFrame], columns: Sequence[str] = NORMALIZED_COLUMNS) -> DataFrame:
    """The rows of several tables in one frame, with ``table_name`` and absent columns null."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns],
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def normalize_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store customers, orders and products tables and return their rows together."""
    return stacked_tables(store_normalized_tables(order_lines(spark, base_dir)))


NORMALIZE_ORDER_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{name}' AS table_name, "
    + ", ".join(c if c in cols else f"CAST(NULL AS VARCHAR) AS {c}" for c in NORMALIZED_COLUMNS)
    + " FROM order_lines"
    for name, cols in (("customers", CUSTOMER_COLUMNS), ("orders", ORDER_COLUMNS), ("products", PRODUCT_COLUMNS))
)


def load_order_lines_table(spark: SparkSession, csv_path: str, table: str = TABLE_PREFIX + "order_lines") -> DataFrame:
    """Read ISO-8859-1 order-line CSV files under the declared schema and store them as a table."""
    lines = typed_scan(spark, csv_path, ORDER_LINES, encoding="ISO-8859-1")
    return replace_table(lines, table)
