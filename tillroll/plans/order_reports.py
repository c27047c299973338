"""Order lines cleaned for reporting, and a stored report of order values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mixed_dates, strip_white_space
from tillroll.functions.text import capitalize_words
from tillroll.operators import cleaning
from tillroll.session import scratch_dir
from tillroll.sources.catalog import create_table_as, replace_table
from tillroll.sources.tables import read_table


def clean_order_lines(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distinct order lines with real dates and tidy regions; unusable ones are marked and set aside.

    A line is quarantined if its order date cannot be read or its sales are null.  Clean lines
    replace the table ``clean_lines``, quarantined ones the table ``quarantined_lines``
    with their original date and region text.  Returned are both, one row per line.
    """
    root = root or scratch_dir(spark, "order-tables")
    lines = cleaning.dedup_rows(read_table(spark, base_dir, "order_lines"))
    originals = ("order_date", "ship_date", "region")
    cleaned = lines.withColumns({f"{name}_text": F.col(name) for name in originals}).withColumns({
        "order_date": parse_mixed_dates("order_date"),
        "ship_date": parse_mixed_dates("ship_date"),
        "region": capitalize_words(strip_white_space("region")),
    })
    usable = F.col("order_date").isNotNull() & F.col("sales").isNotNull()
    cleaned = cleaned.withColumn("quarantined", ~usable)
    good = replace_table(cleaned.where(~F.col("quarantined")).select(*lines.columns), "clean_lines", root=root)
    aside = replace_table(cleaned.where("quarantined"), "quarantined_lines", root=root)
    return good.withColumn("quarantined", F.lit(False)).unionByName(aside.drop(*(f"{name}_text" for name in originals)))


FIRST_LOAD = """
SELECT order_id, COUNT(*) AS line_count, SUM(quantity) AS total_quantity,
       SUM(CAST(sales AS DECIMAL(30,6))) AS order_value, SUM(CAST(profit AS DECIMAL(30,6))) AS order_profit
FROM {lines} GROUP BY order_id
"""

NEXT_LOAD = f"""
SELECT order_id, SUM(line_count) AS line_count, SUM(total_quantity) AS total_quantity,
       CAST(SUM(order_value) AS DECIMAL(38,6)) AS order_value, CAST(SUM(order_profit) AS DECIMAL(38,6)) AS order_profit
FROM (SELECT * FROM order_values UNION ALL {FIRST_LOAD}) GROUP BY order_id
"""


def add_order_values(spark: SparkSession, lines: DataFrame, root: str, first: bool = False) -> DataFrame:
    """Bring the stored table ``order_values`` up to date with newly arrived order lines."""
    query = (FIRST_LOAD if first else NEXT_LOAD).format(lines="arrived_lines")
    return create_table_as(spark, "order_values", query, root=root, tables={"arrived_lines": lines})


def order_values(table: DataFrame) -> DataFrame:
    """The stored report with plain numbers, largest order first."""
    exact = {name: F.col(name).cast("double") for name in ("order_value", "order_profit")}
    return table.orderBy(F.col("order_value").desc_nulls_last()).withColumns(exact)
