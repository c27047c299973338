"""Shop listings matched with the store's own products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import measured_side
from tillroll.operators.similarity import best_matches, word_set
from tillroll.sources.tables import read_table


def listing_product_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store product whose name shares most words with each scraped listing's title.

    Listings without a product of at least half the words in common are left out.
    """
    listings = read_table(spark, base_dir, "product_listings").select("listing_id", "title").where("title is not null").distinct()
    names = read_table(spark, base_dir, "order_lines").select(F.col("product_name").alias("text"))
    found = measured_side(best_matches(listings.select(F.col("title").alias("text")), names))
    matched = listings.withColumn("words", word_set("title")).join(found, "words")
    return matched.select("listing_id", "title", F.col("match").alias("product_name"), "similarity")


LISTING_PRODUCT_MATCHES_SQL = r"""
WITH titles AS (
  SELECT DISTINCT listing_id, title, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM product_listings WHERE title IS NOT NULL
),
names AS (
  SELECT DISTINCT product_name, list_distinct(list_transform(regexp_extract_all(product_name, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM order_lines WHERE product_name IS NOT NULL
),
compared AS (
  SELECT listing_id, title, product_name, len(list_intersect(t.words, n.words)) AS common, len(t.words) + len(n.words) - common AS every
  FROM titles t CROSS JOIN names n
)
SELECT listing_id, title, product_name, common / every AS similarity FROM compared WHERE 2 * common >= every AND every > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY common / every DESC, product_name) = 1
"""
