"""Customer segments by what they buy."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.util import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedup_rows
from tillroll.session import materialize
from tillroll.sources.tables import read_table

#: Starts of the clustering, of which the best result counts.
STARTS = 6


def nearest_centres(profiles: DataFrame, columns: list[str], groups: int, starts: int = STARTS) -> DataFrame:
    """Add ``segment``, from 1 to ``groups``, by k-means over numeric columns; equal rows get equal segments.

    Different rows are clustered once, weighted by how often they occur.
    """
    points = profiles.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = materialize(VectorAssembler(inputCols=columns, outputCol="features").transform(points)).persist()
    fit = lambda seed: KMeans(k=groups, maxIter=100, tol=1e-4, seed=seed, weightCol="weight", predictionCol="cluster").fit(points)
    with ThreadPool(starts) as pool:  # the starts share the cluster, as each alone is a chain of short jobs
        models = pool.map(inheritable_thread_target(profiles.sparkSession)(fit), range(starts))
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(points).select(*columns, (F.col("cluster") + 1).alias("segment"))
    points.unpersist()
    return profiles.join(placed, columns)


def customer_segments(spark: SparkSession, base_dir: str, groups: int = 5) -> DataFrame:
    """Customers in five segments by the share of their order lines in each sub-category.

    ``distance`` tells how far a customer's shares lie from the mean of the segment: customers
    near it are typical.
    """
    lines = dedup_rows(read_table(spark, base_dir, "order_lines"))
    counts = materialize(lines.groupBy("customer_id", "sub_category").agg(F.count(F.lit(1)).alias("lines")))
    kinds = [row[0] for row in counts.select("sub_category").distinct().orderBy("sub_category").collect()]
    if not kinds:
        return counts.select("customer_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    shares = [f"share_{i}" for i in range(len(kinds))]
    of_kind = [F.sum(F.when(F.col("sub_category").eqNullSafe(F.lit(kind)), F.col("lines")).otherwise(0)) / F.sum("lines") for kind in kinds]
    profiles = counts.groupBy("customer_id").agg(*(share.alias(name) for share, name in zip(of_kind, shares)))
    placed = materialize(nearest_centres(materialize(profiles), shares, groups))
    centres = placed.groupBy("segment").agg(*(F.avg(name).alias(f"centre_{name}") for name in shares))
    apart = reduce(add, (F.pow(F.col(name) - F.col(f"centre_{name}"), 2) for name in shares))
    return placed.join(F.broadcast(centres), "segment").select("customer_id", "segment", F.sqrt(apart).alias("distance"))
