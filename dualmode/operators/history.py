"""Every version of the counts per key, as files arrive.

A history is kept as one folder per run, which adds the versions that began
since the run before it. Nothing written earlier changes: the end of a version is
the start of the key's next one, found when the history is read.

A busy key has a version for almost every file. Its versions are therefore put in
order hour by hour, and only one row per key and hour crosses hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualmode.functions.time import utc_hour
from dualmode.streaming.runner import read_batches, write_batch

VERSIONS_SCHEMA = "key string, valid_from timestamp, cnt bigint"


def counts_by_arrival(passing: DataFrame, files: DataFrame) -> DataFrame:
    """Passing records per key and instant of arrival: ``key, arrived_at, n``."""
    per_file = passing.groupBy("file_id", "key").agg(F.count(F.lit(1)).alias("c"))
    arrived = per_file.join(files.select("file_id", "arrived_at"), "file_id")
    return arrived.groupBy("key", "arrived_at").agg(F.sum("c").cast("bigint").alias("n"))


def extend_history(spark: SparkSession, root: str, arrivals: DataFrame, run_id: int) -> None:
    """Add the versions that ``arrivals`` (see ``counts_by_arrival``) bring since the newest one.

    Runs are numbered in order. Each must be given all files of the instants it
    covers; what arrived up to the newest version is taken as counted, so giving
    it again adds nothing. A retry under the same ``run_id`` replaces its own output.
    """
    earlier = read_batches(spark, root, VERSIONS_SCHEMA).where(F.col("batch_id") < run_id)
    newest = earlier.agg(F.max("valid_from")).first()[0]
    fresh = arrivals.withColumn("hour", utc_hour("arrived_at"))
    if newest is not None:
        fresh = fresh.where(F.col("arrived_at") > F.lit(newest))
    # Counts only grow, so a key's newest count is its largest.
    before = earlier.groupBy("key").agg(F.max("cnt").alias("n")).withColumn("hour", F.lit(None).cast("timestamp"))
    hours = fresh.groupBy("key", "hour").agg(F.sum("n").alias("n")).unionByName(before)
    past = Window.partitionBy("key").orderBy(F.col("hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.withColumn("start", F.coalesce(F.sum("n").over(past), F.lit(0))).where("hour IS NOT NULL").drop("n")
    so_far = Window.partitionBy("key", "hour").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = fresh.join(starts, ["key", "hour"]).select(
        "key", F.col("arrived_at").alias("valid_from"), (F.col("start") + F.sum("n").over(so_far)).cast("bigint").alias("cnt")
    )
    write_batch(versions, root, run_id)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``key, valid_from, valid_to, cnt``; ``valid_to`` is null in each key's newest version."""
    versions = read_batches(spark, root, VERSIONS_SCHEMA).drop("batch_id").withColumn("hour", utc_hour("valid_from"))
    hours = versions.groupBy("key", "hour").agg(F.min("valid_from").alias("first"))
    following = hours.select("key", "hour", F.lead("first").over(Window.partitionBy("key").orderBy("hour")).alias("next_hour"))
    within = F.lead("valid_from").over(Window.partitionBy("key", "hour").orderBy("valid_from"))
    return versions.join(following, ["key", "hour"]).select("key", "valid_from", F.coalesce(within, "next_hour").alias("valid_to"), "cnt")


def result_at(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The counts as a report at ``instant`` gave them: ``key, cnt``."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("key", "cnt")
