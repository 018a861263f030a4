"""Operators over typed readings (``reading_id, ts, key, val, sender, arrived_at``).

The same transformations serve the readings table and the readings stream:
each is a plain ``DataFrame -> DataFrame`` function of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.functions.time import MICROS_PER_SECOND, utc_date, utc_hour, whole_seconds_between

_ONE_HOUR_US = 3600 * MICROS_PER_SECOND


def count_above(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows with ``val > threshold`` per key, every delivery counted: ``key, cnt``.

    A null value never passes; null keys form one group. Works unchanged on
    a table and on a stream.
    """
    return (
        readings.where(F.col("val") > F.lit(threshold))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def count_above_known_keys(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Like ``count_above`` but leaving out rows with a null key."""
    return count_above(readings.where(F.col("key").isNotNull()), threshold)


def quality_by_sender(readings: DataFrame) -> DataFrame:
    """Per sender: deliveries, distinct ids, re-deliveries, missing fields, out-of-range values."""
    v = F.col("val")
    return (
        readings.groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("reading_id").alias("n_ids"),
            F.count(F.when(F.col("ts").isNull(), 1)).alias("n_null_ts"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_key"),
            F.count(F.when(v.isNull(), 1)).alias("n_null_val"),
            F.count(F.when((v < 1) | (v > 99), 1)).alias("n_out_of_range"),
        )
        .withColumn("n_redelivered", F.col("n_rows") - F.col("n_ids"))
        .select(
            "sender", "n_rows", "n_ids", "n_redelivered", "n_null_ts", "n_null_key", "n_null_val", "n_out_of_range"
        )
    )


def utc_text(ts: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the UTC wall time of ``ts`` (fraction dropped)."""
    us = F.unix_micros(F.col(ts))
    secs = (us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)
    secs = secs.cast("bigint")
    sod = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def as_text_lines(readings: DataFrame) -> DataFrame:
    """Each complete reading as a ``ts,key,val`` line, with its UTC arrival ``day``.

    Rows with a null ``ts``, ``key`` or ``val`` are left out, and so are keys
    holding a comma or a line break, which the line format cannot carry.
    """
    ok = (
        F.col("ts").isNotNull()
        & F.col("key").isNotNull()
        & F.col("val").isNotNull()
        & ~F.col("key").rlike("[,\n\r]")
    )
    return readings.where(ok).select(
        utc_date("arrived_at").alias("day"),
        F.concat_ws(",", utc_text("ts"), F.col("key"), F.col("val").cast("string")).alias("line"),
        "arrived_at",
        "reading_id",
    )


def late_by_arrival_hour(readings: DataFrame, late_after_us: int = _ONE_HOUR_US) -> DataFrame:
    """Per arrival hour: readings that arrived more than an hour after their event time."""
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("ts")
    late = readings.where(F.col("ts").isNotNull() & (lag_us > F.lit(late_after_us)))
    return late.groupBy(utc_hour("arrived_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(whole_seconds_between("arrived_at", "ts")).alias("max_lag_s"),
    )


def first_deliveries(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: the delivery with the smallest ``arrived_at``."""
    cols = [c for c in readings.columns if c not in ("reading_id", "arrived_at")]
    first = F.min_by(F.struct(*cols, "arrived_at"), F.col("arrived_at"))
    return readings.groupBy("reading_id").agg(first.alias("_r")).select("reading_id", "_r.*")


def hourly_passing_once(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Passing readings per UTC event hour and key, each reading id counted once."""
    ok = F.col("ts").isNotNull() & F.col("key").isNotNull() & (F.col("val") > F.lit(threshold))
    once = readings.where(ok).select("reading_id", "ts", "key").dropDuplicates(["reading_id"])
    return once.groupBy(utc_hour("ts").alias("window_start"), "key").agg(F.count(F.lit(1)).alias("cnt"))
