"""One table of clean records from text lines, their corrections and typed readings.

The table is refreshed day by day. A refresh writes only the rows that its day
brings, under the number of the day, and reads what earlier days left; refreshing a
day again replaces its rows by the same ones.

Stored rows have a flag ``usable``. Lines that can't be read and readings without
a key or value are stored too, with a false flag: the former wait for a correction,
the latter tell that their id was seen. ``read_clean_records`` leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.functions.time import utc_date
from dualmode.operators.files import confirm_copies, content_fingerprints, likely_copies
from dualmode.operators.parse import classify_lines, valid_records, with_event_time
from dualmode.operators.readings import first_deliveries
from dualmode.streaming.runner import read_batches, write_batch

ROWS_SCHEMA = "source string, id bigint, ts timestamp, key string, val bigint, usable boolean"
_FILES_SCHEMA = "file_id bigint, arrived_at timestamp, n bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint"
_FIXES_SCHEMA = "line_id bigint, fix_id bigint, arrived_at timestamp, ts timestamp, key string, val bigint"


def arrival_day(arrived_at: str = "arrived_at") -> F.Column:
    """The UTC day of an arrival, as days since 1970-01-01."""
    return F.unix_date(utc_date(arrived_at))


def refresh_clean_records(spark: SparkSession, root: str, day: int, lines: DataFrame, fixes: DataFrame, readings: DataFrame) -> None:
    """Bring in what arrived on ``day``.

    The three tables have a column ``day``, by which they should be partitioned:
    a refresh reads that day alone, and of ``lines`` also the days of the files
    that it suspects to have been delivered again. ``lines`` has its file's
    ``arrived_at``. Days are refreshed in order, each once it is complete.
    """
    today = F.col("day") == day
    new_lines = lines.where(today)
    copies = _copies_of(spark, root, day, new_lines, lines)
    if copies is not None:
        new_lines = new_lines.join(copies, "file_id", "left_anti")
    parsed = with_event_time(classify_lines(new_lines)).select(
        F.lit("line").alias("source"), F.col("line_id").alias("id"), F.when(F.col("valid"), F.col("ts")).alias("ts"), "key", "val", F.col("valid").alias("usable")
    )
    stored = read_batches(spark, f"{root}/records", ROWS_SCHEMA, as_declared=True)
    seen = stored.where((F.col("source") == "reading") & (F.col("batch_id") < day)).select(F.col("id").alias("reading_id"))
    typed = first_deliveries(readings.where(today).select("reading_id", "ts", "key", "val", "arrived_at")).join(seen, "reading_id", "left_anti")
    typed = typed.select(
        F.lit("reading").alias("source"), F.col("reading_id").alias("id"), "ts", "key", "val", (F.col("key").isNotNull() & F.col("val").isNotNull()).alias("usable")
    )
    write_batch(parsed.unionByName(typed), f"{root}/records/part=arrived", day)

    corrected = with_event_time(valid_records(fixes.where(today))).select("line_id", "fix_id", "arrived_at", "ts", "key", "val")
    write_batch(corrected, f"{root}/fixes", day)
    write_batch(_repairs(spark, root, day), f"{root}/records/part=repaired", day)


def _copies_of(spark: SparkSession, root: str, day: int, new_lines: DataFrame, lines: DataFrame) -> DataFrame | None:
    """Files of ``day`` that repeat an earlier file, or None. Fingerprints of all files are kept."""
    write_batch(content_fingerprints(new_lines, "arrived_at"), f"{root}/files", day)
    known = read_batches(spark, f"{root}/files", _FILES_SCHEMA, as_declared=True).where(F.col("batch_id") <= day)
    of_day = known.where(F.col("batch_id") == day)
    content = ["n", "s0", "s1", "s2", "s3"]
    pairs = likely_copies(known.join(of_day.select(*content), content, "left_semi")).join(of_day.select("file_id"), "file_id", "left_semi")
    oldest = pairs.agg(F.min(arrival_day("original_arrived_at"))).first()[0]
    if oldest is None:
        return None
    return confirm_copies(pairs, lines.where(F.col("day").between(oldest, day))).select("file_id")


def _repairs(spark: SparkSession, root: str, day: int) -> DataFrame:
    """Lines that can be read since ``day``, by their first readable correction.

    A line is repaired on the day that brings the later of the two: the line, or
    its first correction. That follows from what is stored, so no list of repaired
    lines is needed.
    """
    rows = read_batches(spark, f"{root}/records", ROWS_SCHEMA, as_declared=True)
    waiting = rows.where((F.col("source") == "line") & ~F.col("usable") & (F.col("batch_id") <= day)).select(F.col("id").alias("line_id"), F.col("batch_id").alias("since"))
    fixes = read_batches(spark, f"{root}/fixes", _FIXES_SCHEMA, as_declared=True).where(F.col("batch_id") <= day)
    first = F.min_by(F.struct("ts", "key", "val", "batch_id"), F.struct("arrived_at", "fix_id"))
    chosen = fixes.groupBy("line_id").agg(first.alias("fix")).join(waiting, "line_id")
    return chosen.where(F.greatest("since", "fix.batch_id") == day).select(
        F.lit("line").alias("source"), F.col("line_id").alias("id"), "fix.ts", "fix.key", "fix.val", F.lit(True).alias("usable")
    )


def read_clean_records(spark: SparkSession, root: str) -> DataFrame:
    """The table as of its last refresh: ``source, id, ts, key, val``."""
    return read_batches(spark, f"{root}/records", ROWS_SCHEMA, as_declared=True).where("usable").select("source", "id", "ts", "key", "val")
