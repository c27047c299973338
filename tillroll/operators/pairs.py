"""Counts of pairs of items that occur together in one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import measured_side

#: Items of a basket that one task pairs with each other; larger baskets are split.
BLOCK_ITEMS = 200


def basket_pairs(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All pairs of different items of each basket: ``basket``, ``a``, ``b``, with ``a`` before ``b``.

    ``items`` has the columns ``basket`` and ``item``, without repeats or nulls.  A basket of more than
    ``block_items`` items is dealt out to blocks, and every two of its blocks are paired
    on their own, so that no task holds a large basket whole.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    large = measured_side(sizes.where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = items.join(large, "basket", "left").select(
        "basket", "item", F.pmod(F.xxhash64("item"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = lambda block: F.collect_list(F.when(F.col("own") == F.col(block), F.col("item")))
    met = placed.select("basket", "item", "own", low.alias("low"), high.alias("high")).groupBy("basket", "low", "high")
    met = met.agg(side("low").alias("left"), side("high").alias("right")).where("low < high or size(left) > 1")
    pairs = met.select("basket", "low", "high", "right", F.explode("left").alias("x")).select("basket", "low", "high", "x", F.explode("right").alias("y"))
    return pairs.where("low < high or x < y").select("basket", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def count_pairs(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """How often items occur together, and how much more often than by chance.

    ``items`` has ``basket`` and ``item``; repeats count once, and rows with a null in either are left out.
    Returns ``a``, ``b``, ``together``, ``with_a``, ``with_b`` (numbers of baskets) and ``lift``:
    the share of baskets that hold both, divided by the product of the shares that hold each.
    """
    items = items.select("basket", "item").where("basket is not null and item is not null").distinct()
    pairs = basket_pairs(items, block_items).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    held = measured_side(items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")))
    baskets = items.agg(F.countDistinct("basket")).scalar()
    return (
        pairs.join(held.toDF("a", "with_a"), "a").join(held.toDF("b", "with_b"), "b")
        .select("a", "b", "together", "with_a", "with_b", (F.col("together") * baskets / (F.col("with_a") * F.col("with_b"))).alias("lift"))
    )
