"""How the prices of shop listings change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources.tables import read_table


def listing_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change of each listing's price from one priced scrape to the next.

    Exact repeats of a scrape count once and scrapes without a readable price are
    skipped, so a change across a gap is still seen.  Scrapes of one listing follow
    each other by time, then by scrape number.
    """
    scrapes = cleaning.dedup_rows(read_table(spark, base_dir, "listing_scrapes"))
    priced = cleaning.parse_price_column(scrapes, "final_price").where("final_price IS NOT NULL")
    order = Window.partitionBy("listing_id").orderBy("scraped_at", "scrape_id")
    return (
        priced.select(
            "scrape_id", "listing_id", "scraped_at", F.col("final_price").alias("price"),
            F.lag("scraped_at").over(order).alias("previous_scraped_at"),
            F.lag("final_price").over(order).alias("previous_price"),
        )
        .where("previous_price IS NOT NULL")
        .withColumn("price_change", F.col("price") - F.col("previous_price"))
    )
