"""Reports that set text lines against typed readings, and overviews of both.

As in ``reports``, each function takes the session and the folder of the tables,
and the DuckDB SQL that states the same result stands beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.functions.time import MICROS_PER_MINUTE, floor_to, utc_date
from dualmode.operators.asof import join_latest, within_spans
from dualmode.operators.counts import count_cube as cube_of
from dualmode.operators.counts import filter_threshold, multiset_difference
from dualmode.operators.parse import valid_records, with_event_time
from dualmode.operators.readings import first_deliveries
from dualmode.operators.shifts import key_level_shifts as level_shifts_of
from dualmode.operators.sketches import SUMMARY_SCHEMA, add_key_summaries, shared_key_estimates
from dualmode.operators.timeseries import activity_sessions
from dualmode.plans.reports import KEY_ACTIVITY_SESSIONS_SQL, PARSED_LINES_SQL
from dualmode.sources.keyed import SnapshotTable
from dualmode.sources.tables import feed_files, feed_lines, readings
from dualmode.work import new_work_path


def _timed_lines(spark: SparkSession, d: str) -> DataFrame:
    return with_event_time(valid_records(feed_lines(spark, d))).where(F.col("ts").isNotNull())


def _complete_readings(spark: SparkSession, d: str) -> DataFrame:
    return readings(spark, d).where("ts IS NOT NULL AND key IS NOT NULL AND val IS NOT NULL")


def nearest_reading_before_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line beside its key's latest typed reading at that time, to see whether the sources agree."""
    lines = _timed_lines(spark, tables_dir).select("line_id", "key", "ts")
    facts = _complete_readings(spark, tables_dir).select("key", "ts", "reading_id", "arrived_at", "val")
    found = join_latest(lines, facts, "key", "ts", latest_by=["reading_id", "arrived_at"])
    return found.select("line_id", "latest.reading_id", F.col("latest.ts").alias("reading_ts"), F.col("latest.val").alias("reading_val"))


NEAREST_READING_BEFORE_LINE_SQL = PARSED_LINES_SQL + """,
r AS (SELECT timezone('UTC', ts) AS ts, key, max(struct_pack(reading_id := reading_id, arrived_at := arrived_at, val := val)) AS r
      FROM readings WHERE ts IS NOT NULL AND key IS NOT NULL AND val IS NOT NULL GROUP BY ALL)
SELECT l.line_id, r.r.reading_id AS reading_id, r.ts AS reading_ts, r.r.val AS reading_val
FROM (SELECT * FROM valid WHERE ts IS NOT NULL) l ASOF LEFT JOIN r ON l.key = r.key AND l.ts >= r.ts
"""


def readings_in_line_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings taken while the same key was in a session of passing lines; each reading by its first delivery."""
    lines = filter_threshold(_timed_lines(spark, tables_dir), DEFAULT_THRESHOLD)
    taken = first_deliveries(readings(spark, tables_dir).select("reading_id", "ts", "key", "arrived_at"))
    taken = taken.where("ts IS NOT NULL AND key IS NOT NULL").select("reading_id", "key", "ts")
    found = within_spans(taken, activity_sessions(lines), "key", "ts", "session_start", "session_end")
    return found.select("reading_id", "key", "session_start")


READINGS_IN_LINE_SESSIONS_SQL = f"""
WITH s AS ({KEY_ACTIVITY_SESSIONS_SQL}),
r AS (SELECT reading_id, min_by(struct_pack(ts := timezone('UTC', ts), key := key), arrived_at) AS r FROM readings GROUP BY 1)
SELECT reading_id, s.key, session_start FROM r JOIN s ON r.r.key = s.key AND r.r.ts BETWEEN session_start AND session_end
"""


def shared_keys_from_sketches(spark: SparkSession, tables_dir: str, summaries_root: str | None = None) -> DataFrame:
    """How many keys each two gateways share, estimated from stored summaries.

    The files of the first half of the time are summarised first; the later ones
    are then added to the stored summaries, as a daily job would.
    """
    table = SnapshotTable(spark, summaries_root or new_work_path(spark, "key-summaries"), ["sender"])
    files = feed_files(spark, tables_dir).select("file_id", "sender", "arrived_at")
    span = files.agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")).first()
    if span["first"] is None:
        return shared_key_estimates(spark.createDataFrame([], SUMMARY_SCHEMA))
    middle = F.lit(span["first"] + (span["last"] - span["first"]) / 2)
    records = valid_records(feed_lines(spark, tables_dir)).select("file_id", "key")
    for version, part in enumerate([files.where(F.col("arrived_at") <= middle), files.where(F.col("arrived_at") > middle)], 1):
        add_key_summaries(table, version, records.join(part, "file_id").select("sender", "key"))
    return shared_key_estimates(table.read())


SHARED_KEYS_SQL = PARSED_LINES_SQL + """,
k AS (SELECT DISTINCT f.sender, v.key FROM valid v JOIN feed_files f USING (file_id) WHERE f.sender IS NOT NULL),
n AS (SELECT sender, count(*) AS n FROM k GROUP BY 1),
s AS (SELECT a.sender AS sender_a, b.sender AS sender_b, count(*) AS shared
      FROM k a JOIN k b ON a.key = b.key AND a.sender < b.sender GROUP BY ALL)
SELECT a.sender AS sender_a, b.sender AS sender_b, coalesce(s.shared, 0) AS shared, a.n + b.n - coalesce(s.shared, 0) AS either
FROM n a JOIN n b ON a.sender < b.sender LEFT JOIN s ON s.sender_a = a.sender AND s.sender_b = b.sender
"""


def count_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines by gateway, key and event day with every subtotal, as one table for dashboards."""
    lines = with_event_time(filter_threshold(valid_records(feed_lines(spark, tables_dir))))
    counted = lines.join(feed_files(spark, tables_dir).select("file_id", "sender"), "file_id").select("sender", "key", utc_date("ts").alias("day"))
    return cube_of(counted, {"sender": "all_senders", "key": "all_keys", "day": "all_days"})


COUNT_CUBE_SQL = PARSED_LINES_SQL + """,
c AS (SELECT f.sender, p.key, CAST(p.ts AS DATE) AS day FROM passing p JOIN feed_files f USING (file_id))
SELECT grouping(sender) = 1 AS all_senders, sender, grouping(key) = 1 AS all_keys, key, grouping(day) = 1 AS all_days, day, count(*) AS cnt
FROM c GROUP BY CUBE (sender, key, day) HAVING count(*) > 0
"""


def feed_readings_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records (minute, key and value) that lines and readings hold in different numbers."""
    record = [floor_to("ts", MICROS_PER_MINUTE).alias("minute"), "key", "val"]
    return multiset_difference(_timed_lines(spark, tables_dir).select(*record), _complete_readings(spark, tables_dir).select(*record), "n_lines", "n_readings")


FEED_READINGS_DIFFERENCE_SQL = PARSED_LINES_SQL + """,
a AS (SELECT date_trunc('minute', ts) AS minute, key, val, 1 AS l, 0 AS r FROM valid WHERE ts IS NOT NULL
      UNION ALL SELECT date_trunc('minute', timezone('UTC', ts)), key, val, 0, 1 FROM readings
      WHERE ts IS NOT NULL AND key IS NOT NULL AND val IS NOT NULL)
SELECT minute, key, val, CAST(sum(l) AS BIGINT) AS n_lines, CAST(sum(r) AS BIGINT) AS n_readings
FROM a GROUP BY ALL HAVING sum(l) <> sum(r)
"""


def key_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a key's daily passing count moved to a new level and stayed there."""
    return level_shifts_of(filter_threshold(_timed_lines(spark, tables_dir)))
