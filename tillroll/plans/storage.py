"""Copy audit over a storage listing of a source container and its copies.

The listing has one row per object seen in either container, with exact
repeated rows and, at times, several rows for one path.  Each side is first
reduced to one row per path (latest ``listed_at``, then largest
``object_id``) by an aggregation that Spark combines map-side; the sides are
then joined on the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources.tables import read_table

SOURCE_CONTAINER = "landing"
COPY_CONTAINER = "curated"


def latest_per_path(listing: DataFrame, container: str) -> DataFrame:
    """One row per object path of a container: the latest listing, then the largest ID."""
    side = listing.where(F.col("container") == container).select(
        "object_path", "object_id", "size_bytes", "last_modified", "content_md5", "listed_at"
    )
    return cleaning.keep_one_per_key(
        side,
        ["object_path"],
        prefer=[cleaning.largest_first("listed_at"), cleaning.largest_first("object_id")],
    )


def copy_status(listing: DataFrame, source: str = SOURCE_CONTAINER, copies: str = COPY_CONTAINER) -> DataFrame:
    """One row per source path with its copy's size and time and a status.

    The status is the first that holds: ``empty_source`` (source size 0),
    ``missing`` (no copy), ``size_mismatch``, ``checksum_mismatch`` (both
    checksums known and different), ``stale`` (copy older than the source),
    else ``ok``.  Copies without a source are ignored.
    """
    src = latest_per_path(listing, source).alias("s")
    dst = latest_per_path(listing, copies).alias("t")
    joined = src.join(dst, F.col("s.object_path") == F.col("t.object_path"), "left")
    status = (
        F.when(F.col("s.size_bytes") == 0, "empty_source")
        .when(F.col("t.object_path").isNull(), "missing")
        .when(F.col("s.size_bytes") != F.col("t.size_bytes"), "size_mismatch")
        .when(
            F.col("s.content_md5").isNotNull()
            & F.col("t.content_md5").isNotNull()
            & (F.col("s.content_md5") != F.col("t.content_md5")),
            "checksum_mismatch",
        )
        .when(F.col("t.last_modified") < F.col("s.last_modified"), "stale")
        .otherwise("ok")
    )
    return joined.select(
        F.col("s.object_path").alias("object_path"),
        F.col("s.size_bytes").alias("source_size"),
        F.col("t.size_bytes").alias("target_size"),
        F.col("s.last_modified").alias("source_modified"),
        F.col("t.last_modified").alias("target_modified"),
        status.alias("status"),
    )


def storage_copy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy status of every source file in the storage listing."""
    return copy_status(read_table(spark, base_dir, "storage_objects"))


STORAGE_COPY_AUDIT_SQL = """
WITH side AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY container, object_path
                               ORDER BY listed_at DESC NULLS LAST, object_id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM storage_objects)
),
s AS (SELECT * FROM side WHERE rn = 1 AND container = 'landing'),
t AS (SELECT * FROM side WHERE rn = 1 AND container = 'curated')
SELECT s.object_path, s.size_bytes AS source_size, t.size_bytes AS target_size,
       s.last_modified AS source_modified, t.last_modified AS target_modified,
       CASE WHEN s.size_bytes = 0 THEN 'empty_source'
            WHEN t.object_path IS NULL THEN 'missing'
            WHEN s.size_bytes <> t.size_bytes THEN 'size_mismatch'
            WHEN s.content_md5 IS NOT NULL AND t.content_md5 IS NOT NULL AND s.content_md5 <> t.content_md5
              THEN 'checksum_mismatch'
            WHEN t.last_modified < s.last_modified THEN 'stale'
            ELSE 'ok' END AS status
FROM s LEFT JOIN t ON s.object_path = t.object_path
"""


def storage_copy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per copy status: source files, their bytes and the bytes of their copies.

    A one-screen view of the copy backlog: how much data is missing, stale
    or mismatched in the copy container.
    """
    status = copy_status(read_table(spark, base_dir, "storage_objects"))
    return (
        status.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("source_files"),
            F.sum("source_size").cast("bigint").alias("source_bytes"),
            F.sum("target_size").cast("bigint").alias("copy_bytes"),
        )
        .orderBy(F.col("source_files").desc(), "status")
    )


STORAGE_COPY_SUMMARY_SQL = f"""
SELECT status, COUNT(*) AS source_files, CAST(SUM(source_size) AS BIGINT) AS source_bytes,
       CAST(SUM(target_size) AS BIGINT) AS copy_bytes
FROM ({STORAGE_COPY_AUDIT_SQL}) GROUP BY status ORDER BY source_files DESC, status
"""
