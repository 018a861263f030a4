"""Typed tables of the feed, stored as Parquet under one folder.

``feed_files`` has one row per landed file, ``feed_lines`` one row per text
line of a file, and ``readings`` one row per delivery of an already typed
record. Reads are lazy, so Catalyst prunes columns and pushes filters into
the Parquet scan of whichever table a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: ``file_id, path, arrived_at, sender``."""
    return read_table(spark, tables_dir, "feed_files")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per text line of a landed file: ``line_id, file_id, line_no, line``."""
    return read_table(spark, tables_dir, "feed_lines")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery of a typed record: ``reading_id, ts, key, val, sender, arrived_at``."""
    return read_table(spark, tables_dir, "readings")


def line_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per corrected line text: ``fix_id, line_id, line, arrived_at``."""
    return read_table(spark, tables_dir, "line_fixes")
