"""Event-time sessions on a stream that waits a set time for late readings.

Each micro-batch is cut into sessions on its own, which are then joined with the
sessions still open. One write under the batch id holds the sessions that the
batch closed and those left open; the next batch reads the open ones from there.
A replayed batch therefore starts from the same open sessions, and closed
sessions are never read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.operators.timeseries import activity_sessions, join_sessions
from dualmode.streaming.runner import AVAILABLE_NOW, batch_dir, read_batches, start_stream, write_batch

SESSIONS_SCHEMA = "key string, session_start timestamp, session_end timestamp, n_readings bigint"
GAP_SECONDS, WAIT_HOURS = 30 * 60, 72
_MICROS = 1_000_000


def timely_readings(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Passing readings whose event time lies within ``wait_hours`` of their arrival."""
    lag = F.abs(F.unix_micros("arrived_at") - F.unix_micros("ts"))
    return readings.where(F.col("key").isNotNull() & (F.col("val") > threshold) & (lag <= wait_hours * 3600 * _MICROS))


def reading_sessions(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD, wait_hours: int = WAIT_HOURS, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The sessions of a whole table of readings: ``key, session_start, session_end, n_readings``."""
    return activity_sessions(timely_readings(readings, threshold, wait_hours), gap_seconds).withColumnRenamed("n_lines", "n_readings")


def session_handler(spark: SparkSession, out_dir: str, threshold: int = DEFAULT_THRESHOLD, wait_hours: int = WAIT_HOURS, gap_seconds: int = GAP_SECONDS):
    """The micro-batch handler of ``start_sessions``."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        sessions = reading_sessions(batch, threshold, wait_hours, gap_seconds)
        if batch_id:
            before = spark.read.parquet(batch_dir(out_dir, batch_id - 1)).where("open").drop("open")
            sessions = join_sessions(sessions.unionByName(before), "n_readings", gap_seconds)
        # Later readings arrive at ``newest`` or after, and lie at most ``wait_hours`` before that.
        horizon = None if newest is None else newest - (wait_hours * 3600 + gap_seconds) * _MICROS
        still_open = F.lit(True) if horizon is None else F.unix_micros("session_end") >= horizon
        write_batch(sessions.withColumn("open", still_open), out_dir, batch_id)

    return handler


def start_sessions(
    readings: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    wait_hours: int = WAIT_HOURS,
    gap_seconds: int = GAP_SECONDS,
    trigger: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep per-key sessions of passing readings, read in order of arrival.

    A session is released once no reading that may still come can change it.
    Read the result with ``read_sessions``.
    """
    handler = session_handler(readings.sparkSession, out_dir, threshold, wait_hours, gap_seconds)
    return start_stream(readings, handler, checkpoint, trigger=trigger)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions released so far, and those open after the last batch."""
    rows = read_batches(spark, out_dir, f"{SESSIONS_SCHEMA}, open boolean")
    last = rows.agg(F.max("batch_id").alias("m")).first().m
    return rows.where(~F.col("open") | (F.col("batch_id") == F.lit(last))).drop("open", "batch_id")
