"""File manifests and validated copies of CSV folders.

Expected names are dealt out to tasks.  Each task looks up and copies its own files, so
neither a folder listing nor file contents pass through the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize
from tillroll.sources.csv import text_scan
from tillroll.sources.raw_files import full_path, open_to_read, open_to_write, storage_of

#: Bytes of a file held at a time.
BLOCK_BYTES = 8 << 20


class CopyCheckFailed(RuntimeError):
    """Raised when a copy does not hold the same bytes as its source."""


def file_manifest(spark: SparkSession, folder: str, expected: Sequence[str] | DataFrame) -> DataFrame:
    """One row per expected file name: ``exists``, ``size_bytes`` and ``modified_at``.

    ``expected`` is a list, or for very many files a table with ``file_name``.  Size and
    time are null exactly when the file is missing; a null name and a folder count as
    missing.  Files in the folder that are not expected are left out.
    """
    names = expected if isinstance(expected, DataFrame) else spark.createDataFrame([(n,) for n in expected], "file_name string")
    folder = full_path(spark, folder)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage_of(folder)
        for batch in batches:
            names = batch.column("file_name")
            found = system.get_file_info([f"{root}/{name}" if name else root for name in names.to_pylist()])
            sizes = pa.array([f.size if f.is_file else None for f in found], pa.int64())
            times = pa.array([f.mtime_ns // 1_000_000 if f.is_file else None for f in found], pa.int64())
            yield pa.record_batch({"file_name": names, "size_bytes": sizes, "modified_ms": times})

    found = names.select("file_name").mapInArrow(look_up, "file_name string, size_bytes long, modified_ms long")
    return found.select(
        "file_name",
        F.col("size_bytes").isNotNull().alias("exists"),
        "size_bytes",
        F.timestamp_millis("modified_ms").alias("modified_at"),
    )


def blocks(stream: NativeFile) -> Iterator[bytes]:
    while block := stream.read(BLOCK_BYTES):
        yield block


def copy_file(source: tuple[fs.FileSystem, str], system: fs.FileSystem, arriving: str, target: str) -> None:
    """Copy one file under another name, read it back, and give it its own name if no byte differs."""
    sent, stored = hashlib.blake2b(), hashlib.blake2b()
    with open_to_read(*source) as stream, open_to_write(system, arriving) as out:
        for block in blocks(stream):
            sent.update(block)
            out.write(block)
    with open_to_read(system, arriving) as stream:
        for block in blocks(stream):
            stored.update(block)
    if sent.digest() != stored.digest():
        raise CopyCheckFailed(f"the copy of {source[1]} in {arriving} differs")
    system.move(arriving, target)


def copy_files(files: DataFrame, source_folder: str, target_folder: str) -> DataFrame:
    """Copy files in parallel: ``file_name`` and ``copied``, false for those already there.

    ``files`` has the ``file_name`` of each file in the source folder, once.  A file appears
    in the target folder only when it is whole and checked, so a copy that was stopped goes
    on with the files that are missing.  A file whose source has another size or is
    newer is copied again.
    """
    spark = files.sparkSession
    source_folder, target_folder = full_path(spark, source_folder), full_path(spark, target_folder)
    arriving_folder = f"{target_folder}.arriving-{uuid.uuid4().hex}"

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, root), (system, target) = storage_of(source_folder), storage_of(target_folder)
        _, arriving = storage_of(arriving_folder)
        system.create_dir(target, recursive=True)
        system.create_dir(arriving, recursive=True)
        for batch in batches:
            for name in batch.column("file_name").to_pylist():
                [wanted], [held] = source.get_file_info([f"{root}/{name}"]), system.get_file_info([f"{target}/{name}"])
                finished = held.is_file and held.size == wanted.size and held.mtime_ns >= wanted.mtime_ns
                if not finished:
                    copy_file((source, f"{root}/{name}"), system, f"{arriving}/{uuid.uuid4().hex}", f"{target}/{name}")
                yield pa.record_batch({"file_name": pa.array([name]), "copied": pa.array([not finished])})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return materialize(files.select("file_name").repartition(tasks).mapInArrow(copy, "file_name string, copied boolean"))
    finally:
        system, arriving = storage_of(arriving_folder)
        if system.get_file_info(arriving).type != fs.FileType.NotFound:
            system.delete_dir(arriving)


def validated_copy(
    spark: SparkSession,
    source_folder: str,
    expected: Sequence[str] | DataFrame,
    target_folder: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Copy expected CSV files to a target folder only if every one exists and is not empty.

    Returns one row per expected file: ``file_name``, ``exists``,
    ``size_bytes``, ``passed`` and ``copied_rows`` (null unless the copy
    happened).  When any file fails, nothing is written.  The target folder
    must not exist yet.  Files are collected in a folder beside it, each compared with its
    source byte by byte.  When all are there and their rows can be read under one header,
    that folder becomes the target.  The same call after a stop goes on where it stopped.
    """
    manifest = materialize(
        file_manifest(spark, source_folder, expected)
        .select("file_name", "exists", "size_bytes", F.coalesce(F.col("size_bytes") > 0, F.lit(False)).alias("passed"))
    )
    if not manifest.where(~F.col("passed")).isEmpty():
        return manifest.withColumn("copied_rows", F.lit(None).cast("bigint"))

    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(target_folder)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(target):
        raise FileExistsError(target_folder)

    # The same sources and names lead to the same folder, where an earlier run may have left finished files.
    files = manifest.select("file_name").distinct()
    order = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
    label = hashlib.sha256(f"{full_path(spark, source_folder)} {order[0]} {order[1]}".encode()).hexdigest()[:16]
    staged_folder = f"{target_folder.rstrip('/')}.staged-{label}"
    copy_files(files, source_folder, staged_folder)

    copied = text_scan(spark, staged_folder, encoding=encoding, multi_line=True)
    every_value = F.bit_xor(F.xxhash64(*(f"`{c}`" for c in copied.columns)))  # reads all columns, so headers are compared
    per_file = materialize(
        copied.withColumn("file_name", F.col("_metadata.file_name"))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("copied_rows"), every_value.alias("checksum"))
    )
    if not system.rename(jvm.org.apache.hadoop.fs.Path(staged_folder), target):
        raise CopyCheckFailed(f"{staged_folder} could not be moved to {target_folder}")
    return manifest.join(per_file.drop("checksum"), "file_name", "left").withColumn("copied_rows", F.coalesce("copied_rows", F.lit(0).cast("bigint")))
