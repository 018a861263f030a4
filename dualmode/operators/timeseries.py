"""Event-time views of passing records: hourly, sliding, sessions, daily ranks.

Inputs are typed records with ``key`` and a UTC ``ts`` (null event times
are left out). Counting happens before any ordering: windows and ranks run
on per-key, per-bucket counts whose number is bounded by keys times time
buckets, so a hot key never puts its raw lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualmode.functions.time import MICROS_PER_HOUR, utc_date, utc_hour


def _timed(records: DataFrame) -> DataFrame:
    return records.where(F.col("ts").isNotNull())


def hourly_counts(records: DataFrame) -> DataFrame:
    """Records per UTC event hour and key: ``window_start, key, cnt``."""
    return (
        _timed(records)
        .groupBy(utc_hour("ts").alias("window_start"), "key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def sliding_window_counts(records: DataFrame, length_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Records per key in every epoch-aligned window ``[s, s + length)`` that slides by ``slide``.

    The length is a multiple of the slide. Records are counted once per slide,
    and those counts are added up for each window that covers it.
    """
    if length_minutes % slide_minutes:
        raise ValueError("the window length must be a multiple of the slide")
    slide = slide_minutes * 60 * 1_000_000
    at = F.unix_micros("ts")
    per_slide = _timed(records).groupBy((at - F.pmod(at, F.lit(slide))).alias("at"), "key").agg(F.count(F.lit(1)).alias("c"))
    starts = F.array(*(F.col("at") - k * slide for k in range(length_minutes // slide_minutes)))
    return (
        per_slide.select("key", "c", F.explode(starts).alias("start"))
        .groupBy(F.timestamp_micros("start").alias("window_start"), "key")
        .agg(F.sum("c").cast("bigint").alias("cnt"))
    )


def daily_counts(records: DataFrame) -> DataFrame:
    """Records per UTC event day and key: ``day, key, cnt``."""
    return _timed(records).groupBy(utc_date("ts").alias("day"), "key").agg(F.count(F.lit(1)).alias("cnt"))


def daily_top_keys(records: DataFrame, k: int = 3) -> DataFrame:
    """Each day's keys ranked by count with ``rank <= k``, ties kept.

    The rank filter becomes a per-partition group limit ahead of the
    per-day window, so only the leaders of each partition are shuffled.
    """
    w = Window.partitionBy("day").orderBy(F.col("cnt").desc())
    ranked = daily_counts(records).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select("day", "key", "cnt", F.col("rank").cast("int"))


def day_over_day(records: DataFrame) -> DataFrame:
    """Per key and day: ``cnt``, ``prev_cnt`` of the calendar day before (0 if none), ``delta``.

    The previous day is the key's row before, when that is one day older. A
    key has one row for each day, however many records it holds.
    """
    before = Window.partitionBy("key").orderBy("day")
    follows = F.lag("day").over(before) == F.date_sub("day", 1)
    prev = F.when(follows, F.lag("cnt").over(before)).otherwise(F.lit(0))
    return (
        daily_counts(records)
        .select("key", "day", "cnt", prev.cast("bigint").alias("prev_cnt"))
        .withColumn("delta", F.col("cnt") - F.col("prev_cnt"))
    )


def activity_sessions(records: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Per key, sessions of records separated by gaps longer than ``gap_seconds``.

    Built in two levels so that a key holding a large share of the lines is
    never ordered in one task:

    1. Records are counted per ``(key, ts)`` and sessions are cut within
       each key and UTC day, in parallel over days.
    2. Those day-level sessions (a handful per key and day) are ordered per
       key, and a session is joined to the one before it when the gap
       between them is at most the limit, which can only happen across a
       day boundary.

    A gap of exactly ``gap_seconds`` continues a session.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)
    per_ts = _timed(records).groupBy("key", "ts").agg(F.count(F.lit(1)).alias("c"))
    per_ts = per_ts.withColumn("day", utc_date("ts"))
    w_day = Window.partitionBy("key", "day").orderBy("ts")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w_day))
    day_sessions = (
        per_ts.withColumn("new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
        .withColumn("sid", F.sum("new").over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("key", "day", "sid")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("c").alias("n"))
    )
    parts = day_sessions.select(
        "key", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("n_lines")
    )
    return join_sessions(parts, "n_lines", gap_seconds)


def join_sessions(parts: DataFrame, count: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Join pieces of sessions that overlap or lie at most ``gap_seconds`` apart, per key.

    Pieces are ``key, session_start, session_end`` and their number of records in ``count``.
    """
    w_key = Window.partitionBy("key").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(reached)
    new = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    numbered = parts.withColumn("new", new).withColumn(
        "session", F.sum("new").over(w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("key", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(count).cast("bigint").alias(count),
    ).drop("session")


def fill_missing_hours(hourly: DataFrame, most: int | None = None) -> DataFrame:
    """Each key's hourly counts from its first to its last counted hour, gaps as 0.

    ``hourly`` is ``window_start, key, cnt``; the result is ``key, hour, cnt``.
    Each counted hour carries the hours up to the key's next counted hour,
    found with ``lead``, so the gaps are generated in the same pass without
    a grid join. With ``most``, only that many hours of a gap are filled.
    """
    w = Window.partitionBy("key").orderBy("window_start")
    step = F.expr(f"INTERVAL {MICROS_PER_HOUR // 1_000_000} SECONDS")
    hourly = hourly.withColumn("_next", F.lead("window_start").over(w))
    start, nxt = F.col("window_start"), F.col("_next")
    gap_hours = F.when(
        nxt > start + step,
        F.sequence(start + step, nxt - step if most is None else F.least(nxt - step, start + most * step), step),
    ).otherwise(F.array().cast("array<timestamp>"))
    rows = hourly.select(
        "key",
        F.explode(
            F.concat(
                F.array(F.struct(start.alias("hour"), F.col("cnt").cast("bigint").alias("cnt"))),
                F.transform(gap_hours, lambda h: F.struct(h.alias("hour"), F.lit(0).cast("bigint").alias("cnt"))),
            )
        ).alias("r"),
    )
    return rows.select("key", "r.hour", "r.cnt")


def hourly_anomalies(hourly: DataFrame, history: int = 24, z_limit: float = 3.0) -> DataFrame:
    """Key-hours whose count is more than ``z_limit`` deviations from the previous ``history`` hours.

    ``hourly`` is ``window_start, key, cnt``. Each key's hours are filled
    densely from its first to its last counted hour with zeros, then the
    mean and population standard deviation of the ``history`` hours before
    each hour give ``z``. Hours without a full history, or with a flat one,
    are never flagged. A key's series has one row per hour of its span, so
    the per-key window is bounded by time, not by the number of lines.
    """
    # After ``history`` empty hours the past is flat, so nothing can be flagged before the next count.
    filled = fill_missing_hours(hourly, history).withColumn("exact", F.col("cnt").cast("decimal(19,0)"))
    w = Window.partitionBy("key").orderBy("hour")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = filled.withColumns(
        {
            "idx": F.row_number().over(w),
            "cs": F.sum("exact").over(upto),
            "cq": F.sum((F.col("exact") * F.col("exact")).cast("decimal(28,0)")).over(upto),
        }
    )
    # Sums over the `history` hours before each hour, as differences of
    # running sums: one ordered pass per key, exact integer arithmetic.
    n = history

    def window_sum(c: str) -> F.Column:
        return F.lag(c, 1).over(w) - F.coalesce(F.lag(c, n + 1).over(w), F.lit(0))

    sums = run.withColumns({"s": window_sum("cs").cast("decimal(18,0)"), "q": window_sum("cq").cast("decimal(36,0)")})
    mu = F.col("s") / F.lit(float(n))
    spread = (F.lit(n) * F.col("q") - F.col("s") * F.col("s")).cast("double")
    sd = F.sqrt(spread / F.lit(float(n * n)))
    stats = sums.where(F.col("idx") > n).withColumns({"mu": mu, "sd": sd})
    z = (F.col("cnt") - F.col("mu")) / F.col("sd")
    return (
        stats.where(F.col("sd") > 0)
        .withColumn("z", z)
        .where(F.abs("z") > z_limit)
        .select("key", "hour", "cnt", "mu", "sd", "z")
    )
