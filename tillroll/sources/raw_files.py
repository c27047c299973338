"""Files read and written byte by byte by Spark tasks.

Tasks reach storage through Arrow's file systems: local and mounted folders, HDFS, S3,
Google Cloud Storage and Azure.  Credentials come from the executors' environment.
Bytes pass as they are; a name that ends in ``.gz`` or ``.zst`` changes nothing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from tillroll.session import is_local_path, local_path

#: Names that Hadoop gives to storage which Arrow knows under another one.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def full_path(spark: SparkSession, path: str) -> str:
    """A path with the scheme and host that the session's Hadoop settings give it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(found).toString()


def arrow_address(path: str) -> str:
    """The address under which Arrow finds a remote path."""
    scheme, _, rest = path.partition("://")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{quote(rest, safe='/:@')}"


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a :func:`full_path`, and the path within it."""
    if is_local_path(path):
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(arrow_address(path))


def open_to_read(system: fs.FileSystem, path: str) -> NativeFile:
    return system.open_input_stream(path, compression=None)


def open_to_write(system: fs.FileSystem, path: str) -> NativeFile:
    return system.open_output_stream(path, compression=None)
