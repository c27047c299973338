"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node``, ``component``.

    ``edges`` has ``a`` and ``b``, two integers each.  In turn, every node links its
    larger neighbours and then its smaller ones to the smallest node it knows, until
    each component is a star.  The number of rounds grows with the logarithm of the
    longest path.  Only the number and a checksum of the edges reach the driver.
    Smallest nodes themselves and nodes without edges to others have no row.
    """
    directed = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(directed(edges)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upward = directed(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        upward = materialize(upward)
        lowest = upward.groupBy("a").agg(F.min("b").alias("b"))
        downward = upward.join(lowest.withColumnRenamed("b", "low"), "a").select("b", "low").toDF("a", "b")
        edges = materialize(directed(downward.union(lowest)))
