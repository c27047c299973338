"""Named tables in the session catalog and SQL over named frames.

A replaced table is written to a new folder (``<root>/<name>/v-<id>``) and
the catalog entry is then pointed at it in one step, so a job that stops at any
point leaves the old table or the new one.  Nothing is overwritten in place: a
job may rebuild a table from its own current contents, and files left behind by
an earlier session whose catalog entry is gone never block the write.  Older
version folders stay until the owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _new_location(spark: SparkSession, name: str, root: str | None) -> str:
    base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{base}/{name}/v-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Store a frame as a named table, replacing any table of that name; return the table.

    The rows are written to a new version folder under ``root`` (the
    session's warehouse folder by default); only then is the catalog entry
    pointed at that folder.  A table whose columns or format change is dropped and
    created again, as a catalog cannot alter both at once.
    """
    spark = df.sparkSession
    location = _new_location(spark, name, root)
    df.write.format(fmt).save(location)
    if spark.catalog.tableExists(name) and _same_layout(spark, name, fmt, location):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def _same_layout(spark: SparkSession, name: str, fmt: str, location: str) -> bool:
    """Whether a stored table has the format and the columns of the files in a folder."""
    details = {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    columns = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
    return (details.get("Provider") or "").lower() == fmt.lower() and columns(spark.table(name)) == columns(spark.read.format(fmt).load(location))


def create_table_as(
    spark: SparkSession, name: str, query: str, fmt: str = "parquet", root: str | None = None, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Rebuild a table from a SQL query, which may read the table itself; return the table.

    The query can also read the frames in ``tables`` by their names.  A query that fails
    leaves the old table as it was.
    """
    try:
        return replace_table(sql_query(spark, query, tables or {}), name, fmt, root)
    finally:
        for view in tables or {}:
            spark.catalog.dropTempView(view)


def sql_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL over frames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
