"""Joining events with the state that held at their time.

Both joins take a table of events and a table of facts with the same key. Neither
compares every event with every fact, and neither needs all rows of one key in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualmode.functions.time import MICROS_PER_HOUR
from dualmode.work import checkpoint_root


def join_latest(events: DataFrame, facts: DataFrame, key: str, at: str, *, latest_by: list[str]) -> DataFrame:
    """Each event with the latest fact of its key at or before its time.

    The result has the columns of ``events`` and a struct ``latest`` with the
    time and the other columns of the fact, null where there is none. Of facts at
    one time, the one with the largest ``latest_by`` wins. Keys and times are
    never null.

    Events and facts are merged in the order of key and time, over as many tasks
    as they need, and the last fact is carried forward. What a task's range lacks
    comes from the last fact of its key in the ranges before it.
    """
    checkpoint_root(events.sparkSession)
    columns = latest_by + [c for c in facts.columns if c not in (key, at, *latest_by)]
    # One fact for each key and time, so that repeats cost nothing further on.
    best = facts.groupBy(F.col(key).alias("_key"), F.col(at).alias("_at")).agg(F.max(F.struct(*columns)).alias("_fact"))
    best = best.withColumn("_fact", F.struct(F.col("_at").alias(at), "_fact.*"))
    merged = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_event")).unionByName(best, allowMissingColumns=True)
    ranged = merged.repartitionByRange("_key", "_at").withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.col("_at")))
    carried = ranged.groupBy("_key", "_range").agg(newest.alias("_newest")).select(
        "_key", "_range", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried")
    )
    sofar = Window.partitionBy("_key", "_range").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("_found", F.last("_fact", ignorenulls=True).over(sofar)).where(F.col("_event").isNotNull())
    return found.join(carried, ["_key", "_range"]).select("_event.*", F.coalesce("_found", "_carried").alias("latest"))


def within_spans(events: DataFrame, spans: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Each event beside every span of its key that holds its time, ends included.

    Spans are listed once for every hour that they touch, and events are looked
    up in their own hour, so an event meets only spans near it. The result has
    the columns of ``events`` and the start and end of the span.
    """
    hour = F.floor(F.unix_micros(at) / MICROS_PER_HOUR)
    hours = F.sequence(F.floor(F.unix_micros(start) / MICROS_PER_HOUR), F.floor(F.unix_micros(end) / MICROS_PER_HOUR))
    listed = spans.select(F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"), F.explode(hours).alias("_hour"))
    same = (F.col(key) == F.col("_key")) & (hour == F.col("_hour"))
    return (
        events.join(listed, same & F.col(at).between(F.col("_start"), F.col("_end")))
        .withColumnsRenamed({"_start": start, "_end": end})
        .drop("_key", "_hour")
    )
