"""File-system calls through the Hadoop client that the session already uses.

They work for any scheme the cluster is configured for (HDFS, object
stores, local files), and only ever touch metadata: no file content passes
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file system of this machine."""
    fs, _ = _fs_path(spark, path)
    return fs.getUri().getScheme() == "file"


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a written folder: ``path, length``.

    Hidden files such as commit markers and checksums are not data files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length"))
    )
