"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.pairs import count_pairs
from tillroll.sources.tables import read_table


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share an order, with the number of such orders and the lift over chance.

    A lift above 1 marks products that sell together more often than their own sales explain.
    """
    lines = read_table(spark, base_dir, "order_lines")
    pairs = count_pairs(lines.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")))
    return pairs.toDF("product_a", "product_b", "order_count", "orders_with_a", "orders_with_b", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS order_count
  FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY x.product_id, y.product_id
)
SELECT product_a, product_b, order_count, a.orders AS orders_with_a, b.orders AS orders_with_b,
       CAST(order_count * (SELECT COUNT(DISTINCT order_id) FROM items) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
