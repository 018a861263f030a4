"""Batch reports over the feed tables, one function per report.

Each report takes the session and the folder holding the tables, and
returns a lazy DataFrame. Reports that write (sinks, ledgers, chunk
folders) write into a new folder under the session's checkpoint folder and
return what they wrote, read back. Beside each report is the DuckDB SQL that
states the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.functions.time import utc_date
from dualmode.operators import counts as C
from dualmode.operators import files as FL
from dualmode.operators import quantiles as Q
from dualmode.operators import readings as R
from dualmode.operators import sketches as S
from dualmode.operators import timeseries as TS
from dualmode.operators.models import cluster_profiles, forecast_next_day, value_profiles
from dualmode.operators.parse import (
    cast_int as cast_int_op,
    classify_lines,
    parse_lines_typed as parse_lines_typed_op,
    select_fields as select_fields_op,
    split_fields as split_fields_op,
    valid_records,
    with_event_time,
)
from dualmode.operators.replay import replay_corrections, still_quarantined, totals_with_repairs
from dualmode.sources.keyed import SnapshotTable
from dualmode.sources.sinks import (
    count_data_files,
    read_tuple_text,
    write_chunks,
    write_single_file,
    write_tuple_text,
)
from dualmode.sources.tables import feed_files, feed_lines, line_fixes, readings
from dualmode.sources.text import read_text_lines
from dualmode.work import new_work_path

T = DEFAULT_THRESHOLD

# --------------------------------------------------------------------------
# Shared inputs


def _records(spark: SparkSession, d: str) -> DataFrame:
    return valid_records(feed_lines(spark, d))


def _typed(spark: SparkSession, d: str) -> DataFrame:
    return with_event_time(_records(spark, d))


def _passing_typed(spark: SparkSession, d: str) -> DataFrame:
    return C.filter_threshold(_typed(spark, d), T)


#: DuckDB: every line of feed_lines classified by the record grammar. Event
#: times are naive UTC timestamps, as are all timestamps these statements return.
PARSED_LINES_SQL = r"""
WITH split AS (
  SELECT line_id, file_id, line_no, line, string_split(line, ',') AS f FROM feed_lines),
valued AS (
  SELECT *, regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS vt FROM split),
typed AS (
  SELECT *, CASE WHEN len(f) >= 3 AND regexp_full_match(vt, '[+-]?[0-9]+')
                 THEN TRY_CAST(vt AS BIGINT) END AS v FROM valued),
lines AS (
  SELECT line_id, file_id, line_no, line, f,
         CASE WHEN line = '' THEN 'empty' WHEN len(f) < 3 THEN 'short'
              WHEN v IS NULL THEN 'bad_value' END AS reason,
         CASE WHEN line <> '' AND len(f) >= 3 AND v IS NOT NULL THEN f[2] END AS key,
         CASE WHEN line <> '' AND len(f) >= 3 THEN v END AS val
  FROM typed),
valid AS (
  SELECT *, f[1] AS ts_text,
         CASE WHEN regexp_full_match(trim(regexp_replace(f[1], '^' || chr(65279), '')),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(trim(regexp_replace(f[1], '^' || chr(65279), '')), '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM lines WHERE reason IS NULL),
passing AS (SELECT * FROM valid WHERE val > 50)
"""

# --------------------------------------------------------------------------
# Line-level operators


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split at each comma into positioned fields."""
    return split_fields_op(feed_lines(spark, tables_dir)).withColumn("pos", F.col("pos").cast("int"))


SPLIT_FIELDS_SQL = """
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, f[i] AS field
FROM (SELECT line_id, string_split(line, ',') AS f FROM feed_lines) s,
     LATERAL (SELECT unnest(range(1, len(f) + 1)) AS i) r
"""


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value text of each line by position; short lines flagged."""
    return select_fields_op(feed_lines(spark, tables_dir))


SELECT_FIELDS_SQL = """
SELECT line_id, CASE WHEN len(f) >= 3 THEN f[2] END AS key_text,
       CASE WHEN len(f) >= 3 THEN f[3] END AS val_text, len(f) >= 3 AS has_fields
FROM (SELECT line_id, string_split(line, ',') AS f FROM feed_lines) s
"""


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value field of each line as a 64-bit integer, with the grammar's verdict."""
    return cast_int_op(feed_lines(spark, tables_dir))


CAST_INT_SQL = PARSED_LINES_SQL + """
SELECT line_id, CASE WHEN v IS NOT NULL THEN v END AS val, v IS NOT NULL AS ok
FROM typed WHERE len(f) >= 3
"""


def filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with a value strictly above 50: ``line_id, key, val``."""
    return C.filter_threshold(_records(spark, tables_dir), T).select("line_id", "key", "val")


FILTER_THRESHOLD_SQL = PARSED_LINES_SQL + "SELECT line_id, key, val FROM passing"


def key_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passing line as its key and a unit weight."""
    return C.key_value_pairs(_records(spark, tables_dir), T, id_cols=["line_id"])


KEY_VALUE_PAIRS_SQL = PARSED_LINES_SQL + "SELECT line_id, key, CAST(1 AS BIGINT) AS n FROM passing"


def parse_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line as a typed record with event time, key and value."""
    return parse_lines_typed_op(feed_lines(spark, tables_dir))


PARSE_LINES_TYPED_SQL = PARSED_LINES_SQL + "SELECT line_id, ts, ts_text, key, val FROM valid"


def validate_lines_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every line, write valid records and quarantined lines, return the verdicts.

    One pass writes a single Parquet folder partitioned by ``status``:
    ``status=valid`` holds the valid records (``line_id, file_id, ts_text,
    key, val``) and ``status=quarantine`` the rejected lines (``file_id,
    line_no, line, reason``); readers of either side prune to its columns.
    ``out_dir`` must not exist yet (a new folder under the checkpoint folder
    by default).
    """
    out = out_dir or new_work_path(spark, "validated")
    classified = classify_lines(feed_lines(spark, tables_dir)).withColumn("ts_text", F.substring_index("line", ",", 1))
    status = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    ok = F.col("valid")
    classified.select(
        "line_id",
        "file_id",
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.col("ts_text")).alias("ts_text"),
        "key",
        "val",
        "reason",
        status.alias("status"),
    ).write.mode("errorifexists").partitionBy("status").parquet(out)
    written = spark.read.parquet(out)
    return written.select("line_id", (F.col("status") == "valid").alias("valid"), "reason")


VALIDATE_LINES_QUARANTINE_SQL = PARSED_LINES_SQL + "SELECT line_id, reason IS NULL AS valid, reason FROM lines"


def strict_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines a strict run would stop on: ``line_id, reason``."""
    return classify_lines(feed_lines(spark, tables_dir)).where(~F.col("valid")).select("line_id", "reason")


STRICT_LINE_CHECK_SQL = PARSED_LINES_SQL + "SELECT line_id, reason FROM lines WHERE reason IS NOT NULL"

# --------------------------------------------------------------------------
# Keyed counts and summaries


def filtered_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per key over the lines table: ``key, cnt``."""
    return C.filtered_count_by_key(_records(spark, tables_dir), T)


KEY_COUNTS_SQL = PARSED_LINES_SQL + "SELECT key, count(*) AS cnt FROM passing GROUP BY key"


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of the values of all valid lines per key."""
    return C.sum_by_key(_records(spark, tables_dir))


SUM_BY_KEY_SQL = PARSED_LINES_SQL + "SELECT key, CAST(sum(val) AS BIGINT) AS total FROM valid GROUP BY key"


def key_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: count, minimum, maximum, sum and mean of valid values."""
    return C.key_value_stats(_records(spark, tables_dir))


KEY_VALUE_STATS_SQL = PARSED_LINES_SQL + """
SELECT key, count(*) AS n, min(val) AS min_val, max(val) AS max_val,
       CAST(sum(val) AS BIGINT) AS sum_val, CAST(sum(val) AS DOUBLE) / count(*) AS mean_val
FROM valid GROUP BY key
"""


def pass_rate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the share of valid lines above 50, keys that never pass included."""
    return C.pass_rate_by_key(_records(spark, tables_dir), T)


PASS_RATE_BY_KEY_SQL = PARSED_LINES_SQL + """
SELECT key, count(*) AS n_valid, count(*) FILTER (WHERE val > 50) AS n_pass,
       count(*) FILTER (WHERE val > 50) / count(*) AS pass_rate
FROM valid GROUP BY key
"""


def keys_never_passing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with valid lines but none above 50, which the count result leaves out."""
    return C.keys_never_passing(_records(spark, tables_dir), T)


KEYS_NEVER_PASSING_SQL = PARSED_LINES_SQL + """
SELECT key, count(*) AS n_valid FROM valid GROUP BY key HAVING count(*) FILTER (WHERE val > 50) = 0
"""


def top_keys_by_pass_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most passing lines, ties at the cut kept."""
    counts = C.filtered_count_by_key(_records(spark, tables_dir), T)
    return C.top_keys_by_count(counts, 10).withColumn("rank", F.col("rank").cast("int"))


TOP_KEYS_BY_PASS_COUNT_SQL = PARSED_LINES_SQL + """
SELECT key, cnt, CAST(rank AS INTEGER) AS rank FROM (
  SELECT key, cnt, rank() OVER (ORDER BY cnt DESC) AS rank
  FROM (SELECT key, count(*) AS cnt FROM passing GROUP BY key)) WHERE rank <= 10
"""


def normalized_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per key after folding case, spaces, quotes and Unicode form."""
    return C.normalized_key_counts(_records(spark, tables_dir), T)


NORMALIZED_KEY_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT key_norm, count(*) AS cnt FROM (
  SELECT upper(nfc_normalize(regexp_replace(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g'),
                                            '^"(.*)"$', '\\1', 's'))) AS key_norm
  FROM passing) WHERE key_norm <> '' GROUP BY key_norm
"""


def val_histogram_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid values per key in ten-wide buckets."""
    return C.val_histogram_by_key(_records(spark, tables_dir))


VAL_HISTOGRAM_BY_KEY_SQL = PARSED_LINES_SQL + """
SELECT key, CAST(CASE WHEN val < 1 THEN -1 WHEN val > 99 THEN 10 ELSE (val - 1) // 10 END AS INTEGER) AS bucket,
       count(*) AS n
FROM valid GROUP BY ALL
"""


def distinct_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct keys among valid and among passing lines."""
    return C.distinct_key_count(_records(spark, tables_dir), T)


DISTINCT_KEY_COUNT_SQL = PARSED_LINES_SQL + """
SELECT count(DISTINCT key) AS n_valid_keys, count(DISTINCT key) FILTER (WHERE val > 50) AS n_pass_keys FROM valid
"""


def pass_count_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every key and threshold 0-99, how many valid lines exceed it."""
    return C.pass_count_curve(_records(spark, tables_dir))


PASS_COUNT_CURVE_SQL = PARSED_LINES_SQL + """
SELECT k.key, CAST(t.t AS INTEGER) AS t, count(v.val) AS n_above
FROM (SELECT DISTINCT key FROM valid) k CROSS JOIN range(0, 100) t(t)
LEFT JOIN valid v ON v.key = k.key AND v.val > t.t
GROUP BY k.key, t.t
"""


def combined_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key counts above 50 over text lines and typed readings together."""
    lines = C.filtered_count_by_key(_records(spark, tables_dir), T)
    reads = R.count_above_known_keys(readings(spark, tables_dir), T)
    return C.combined_source_counts(lines, reads)


COMBINED_SOURCE_COUNTS_SQL = PARSED_LINES_SQL + """,
l AS (SELECT key, count(*) AS c FROM passing GROUP BY key),
r AS (SELECT key, count(*) AS c FROM readings WHERE key IS NOT NULL AND val > 50 GROUP BY key)
SELECT coalesce(l.key, r.key) AS key, coalesce(l.c, 0) AS cnt_lines, coalesce(r.c, 0) AS cnt_readings,
       coalesce(l.c, 0) + coalesce(r.c, 0) AS cnt
FROM l FULL JOIN r ON l.key = r.key
"""


def sender_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per producing gateway and key."""
    return FL.counts_by_sender(_records(spark, tables_dir), feed_files(spark, tables_dir), T)


SENDER_KEY_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT f.sender, p.key, count(*) AS cnt FROM passing p JOIN feed_files f USING (file_id) GROUP BY ALL
"""

# --------------------------------------------------------------------------
# Quantiles and sketches


def val_quantiles_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of each key's valid values."""
    return Q.exact_quantiles_by_key(_records(spark, tables_dir))


VAL_QUANTILES_BY_KEY_SQL = PARSED_LINES_SQL + """,
r AS (SELECT key, val, row_number() OVER (PARTITION BY key ORDER BY val) AS pos,
             count(*) OVER (PARTITION BY key) AS n FROM valid)
SELECT key, min(val) FILTER (WHERE pos = ceil(0.5 * n)) AS q50,
       min(val) FILTER (WHERE pos = ceil(0.9 * n)) AS q90,
       min(val) FILTER (WHERE pos = ceil(0.99 * n)) AS q99
FROM r GROUP BY key
"""


def approx_val_quantiles_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per key within a 1% rank error."""
    return Q.approx_quantiles_by_key(_records(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys among valid and passing lines, in one bounded pass."""
    return S.approx_distinct_keys(_records(spark, tables_dir), T)


def approx_heavy_hitter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of passing lines, with estimated counts, in bounded memory."""
    return S.heavy_hitter_keys(_records(spark, tables_dir), T)


def sampled_pass_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key passing counts estimated from a 1% Bernoulli sample of lines."""
    sampled = S.sample_lines(feed_lines(spark, tables_dir), 0.01)
    return S.sampled_pass_counts(valid_records(sampled), 0.01, T)


# --------------------------------------------------------------------------
# Event time


def hourly_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per UTC event hour and key, late lines in the hour they happened."""
    return TS.hourly_counts(_passing_typed(spark, tables_dir))


HOURLY_PASS_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT date_trunc('hour', ts) AS window_start, key, count(*) AS cnt
FROM passing WHERE ts IS NOT NULL GROUP BY ALL
"""


def sliding_window_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per key in one-hour windows sliding every fifteen minutes."""
    return TS.sliding_window_counts(_passing_typed(spark, tables_dir))


SLIDING_WINDOW_PASS_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start, key, count(*) AS cnt
FROM passing, range(0, 4) r(k) WHERE ts IS NOT NULL GROUP BY ALL
"""


def key_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's passing lines grouped into sessions split by gaps over thirty minutes."""
    return TS.activity_sessions(_passing_typed(spark, tables_dir), 30 * 60)


KEY_ACTIVITY_SESSIONS_SQL = PARSED_LINES_SQL + """,
g AS (SELECT key, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS s
      FROM passing WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY ts)),
n AS (SELECT key, ts, sum(s) OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_lines FROM n GROUP BY key, sid
"""


def daily_key_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event day's three leading keys by passing lines, ties kept."""
    return TS.daily_top_keys(_passing_typed(spark, tables_dir), 3)


DAILY_KEY_RANK_SQL = PARSED_LINES_SQL + """,
d AS (SELECT CAST(ts AS DATE) AS day, key, count(*) AS cnt FROM passing
      WHERE ts IS NOT NULL GROUP BY ALL)
SELECT day, key, cnt, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY cnt DESC) AS rank FROM d) WHERE rank <= 3
"""


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and event day, the passing count and its change from the day before."""
    return TS.day_over_day(_passing_typed(spark, tables_dir))


DAY_OVER_DAY_CHANGE_SQL = PARSED_LINES_SQL + """,
d AS (SELECT key, CAST(ts AS DATE) AS day, count(*) AS cnt FROM passing
      WHERE ts IS NOT NULL GROUP BY ALL)
SELECT a.key, a.day, a.cnt, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - coalesce(b.cnt, 0) AS delta
FROM d a LEFT JOIN d b ON a.key = b.key AND b.day = a.day - 1
"""


def hourly_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-hours whose passing count is over three deviations from the prior 24 hours."""
    return TS.hourly_anomalies(TS.hourly_counts(_passing_typed(spark, tables_dir)), 24, 3.0)


def pass_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each key's hourly passing counts for the next day from its past hours."""
    return forecast_next_day(TS.hourly_counts(_passing_typed(spark, tables_dir)), 7)


def key_value_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster keys by the shape of their value distributions with k-means."""
    hist = C.val_histogram_by_key(_records(spark, tables_dir))
    return cluster_profiles(value_profiles(hist), k=6)


# --------------------------------------------------------------------------
# Files


def daily_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: files, lines and passing lines that landed."""
    lines = classify_lines(feed_lines(spark, tables_dir))
    return FL.daily_arrivals(lines, feed_files(spark, tables_dir), T)


DAILY_ARRIVAL_COUNTS_SQL = PARSED_LINES_SQL + """,
pf AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL AND val > 50) AS n_pass
       FROM lines GROUP BY file_id)
SELECT CAST(f.arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_files,
       CAST(coalesce(sum(pf.n_lines), 0) AS BIGINT) AS n_lines, CAST(coalesce(sum(pf.n_pass), 0) AS BIGINT) AS n_pass
FROM feed_files f LEFT JOIN pf USING (file_id) GROUP BY 1
"""


def key_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, first and last event time of its valid lines and its first arrival."""
    return FL.key_first_last_seen(_typed(spark, tables_dir), feed_files(spark, tables_dir))


KEY_FIRST_LAST_SEEN_SQL = PARSED_LINES_SQL + """
SELECT v.key, min(v.ts) AS first_ts, max(v.ts) AS last_ts, timezone('UTC', min(f.arrived_at)) AS first_arrived_at
FROM valid v JOIN feed_files f USING (file_id) GROUP BY v.key
"""


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines per file and reason, to find producers sending bad files."""
    lines = classify_lines(feed_lines(spark, tables_dir))
    return FL.malformed_by_file(lines, feed_files(spark, tables_dir))


MALFORMED_LINE_REPORT_SQL = PARSED_LINES_SQL + """
SELECT l.file_id, f.path, l.reason, count(*) AS n_lines, CAST(min(l.line_no) AS INTEGER) AS first_line_no
FROM lines l JOIN feed_files f USING (file_id) WHERE l.reason IS NOT NULL GROUP BY ALL
"""


def file_ingest_ledger(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Per-file ledger of lines read, valid, invalid and passing, stored keyed by file.

    The ledger table replaces the rows of the files it sees on each run, so
    running it again over the same files leaves one row per file.
    """
    root = ledger_root or new_work_path(spark, "ledger")
    table = SnapshotTable(spark, root, ["file_id"])
    lines = classify_lines(feed_lines(spark, tables_dir))
    ledger = FL.file_ledger(lines, feed_files(spark, tables_dir), T)
    latest = table.latest()
    table.replace_rows(0 if latest is None else latest + 1, ledger)
    return table.read()


FILE_INGEST_LEDGER_SQL = PARSED_LINES_SQL + """,
pf AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
              count(*) FILTER (WHERE reason IS NULL AND val > 50) AS n_pass FROM lines GROUP BY file_id)
SELECT f.file_id, timezone('UTC', f.arrived_at) AS arrived_at, coalesce(n_lines, 0) AS n_lines, coalesce(n_valid, 0) AS n_valid,
       coalesce(n_lines, 0) - coalesce(n_valid, 0) AS n_invalid, coalesce(n_pass, 0) AS n_pass
FROM feed_files f LEFT JOIN pf USING (file_id)
"""


def redelivered_file_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose full content repeats a file that arrived earlier, with that original."""
    return FL.redelivered_files(feed_lines(spark, tables_dir), feed_files(spark, tables_dir))


REDELIVERED_FILE_DEDUP_SQL = """
WITH content AS (
  SELECT file_id, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body, count(*) AS n
  FROM feed_lines GROUP BY file_id),
ranked AS (
  SELECT c.file_id, first_value(c.file_id) OVER (PARTITION BY body, n ORDER BY f.arrived_at, c.file_id) AS original_file_id
  FROM content c JOIN feed_files f USING (file_id))
SELECT file_id, original_file_id FROM ranked WHERE file_id <> original_file_id
"""


def dedup_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing lines per key with re-delivered files counted once."""
    lines = feed_lines(spark, tables_dir)
    copies = FL.redelivered_files(lines, feed_files(spark, tables_dir)).select("file_id")
    kept = lines.join(copies, "file_id", "left_anti")
    return C.filtered_count_by_key(valid_records(kept), T)


DEDUP_KEY_COUNTS_SQL = PARSED_LINES_SQL + """,
content AS (
  SELECT file_id, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body, count(*) AS n
  FROM feed_lines GROUP BY file_id),
ranked AS (
  SELECT c.file_id, first_value(c.file_id) OVER (PARTITION BY body, n ORDER BY f.arrived_at, c.file_id) AS o
  FROM content c JOIN feed_files f USING (file_id))
SELECT key, count(*) AS cnt FROM passing
WHERE file_id NOT IN (SELECT file_id FROM ranked WHERE file_id <> o) GROUP BY key
"""


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat the line just before them in the same file."""
    return FL.repeated_lines(feed_lines(spark, tables_dir))


REPEATED_LINE_REPORT_SQL = """
SELECT a.line_id, a.file_id, a.line_no FROM feed_lines a JOIN feed_lines b
  ON a.file_id = b.file_id AND b.line_no = a.line_no - 1 AND a.line = b.line
"""


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, valid lines whose event time is more than an hour before the file arrived."""
    return FL.late_lines_by_file(_typed(spark, tables_dir), feed_files(spark, tables_dir))


LATE_LINE_REPORT_SQL = PARSED_LINES_SQL + """
SELECT v.file_id, count(*) AS n_late,
       max(CAST(floor((epoch_us(f.arrived_at) - epoch_us(v.ts)) / 1000000) AS BIGINT)) AS max_delay_s
FROM valid v JOIN feed_files f USING (file_id)
WHERE v.ts IS NOT NULL AND v.ts < timezone('UTC', f.arrived_at) - INTERVAL 1 HOUR GROUP BY v.file_id
"""


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, seconds between its newest event time and its arrival."""
    return FL.file_arrival_lag(_typed(spark, tables_dir), feed_files(spark, tables_dir))


FILE_ARRIVAL_LAG_SQL = PARSED_LINES_SQL + """
SELECT v.file_id, count(*) AS n_parsed,
       (epoch_us(any_value(f.arrived_at)) - epoch_us(max(v.ts))) / 1000000.0 AS lag_s
FROM valid v JOIN feed_files f USING (file_id) WHERE v.ts IS NOT NULL GROUP BY v.file_id
"""

def sender_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and arrival day, the share of invalid lines, to spot gateways sending bad files."""
    lines = classify_lines(feed_lines(spark, tables_dir))
    return FL.sender_quality_by_day(lines, feed_files(spark, tables_dir))


SENDER_QUALITY_TREND_SQL = PARSED_LINES_SQL + """,
pf AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid
       FROM lines GROUP BY file_id)
SELECT f.sender, CAST(f.arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_files,
       CAST(coalesce(sum(pf.n_lines), 0) AS BIGINT) AS n_lines, CAST(coalesce(sum(pf.n_invalid), 0) AS BIGINT) AS n_invalid,
       CASE WHEN coalesce(sum(pf.n_lines), 0) > 0 THEN sum(pf.n_invalid) / sum(pf.n_lines) END AS invalid_share
FROM feed_files f LEFT JOIN pf USING (file_id) GROUP BY 1, 2
"""



def day_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each event day's passing count grew as later files arrived, to choose how long to wait."""
    return FL.day_count_revisions(_passing_typed(spark, tables_dir), feed_files(spark, tables_dir))


DAY_COUNT_REVISIONS_SQL = PARSED_LINES_SQL + """,
n AS (SELECT CAST(p.ts AS DATE) AS day, CAST(f.arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS n_new
      FROM passing p JOIN feed_files f USING (file_id) WHERE p.ts IS NOT NULL GROUP BY ALL)
SELECT a.day, a.arrival_day, CAST(a.arrival_day - a.day AS INTEGER) AS wait_days, a.n_new,
       CAST(sum(b.n_new) FILTER (WHERE b.arrival_day <= a.arrival_day) AS BIGINT) AS cnt_so_far,
       sum(b.n_new) FILTER (WHERE b.arrival_day <= a.arrival_day) / sum(b.n_new) AS share
FROM n a JOIN n b ON a.day = b.day GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per key after quarantined lines were repaired: ``key, cnt, cnt_replayed``.

    ``out_dir`` gets the repairs and the lines left in quarantine.
    """
    out = out_dir or new_work_path(spark, "replay")
    lines = classify_lines(feed_lines(spark, tables_dir))
    lines.where(~F.col("valid")).select("line_id", "file_id", "line_no", "line", "reason").write.parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    repairs = replay_corrections(quarantine, line_fixes(spark, tables_dir), f"{out}/repairs", 0)
    still_quarantined(quarantine, repairs).write.parquet(f"{out}/remaining")
    return totals_with_repairs(filtered_count_by_key(spark, tables_dir), repairs, T)


#: The lines and their corrections (``fix``) go through the same grammar.
QUARANTINE_REPLAY_SQL = PARSED_LINES_SQL.replace("line_no, line,", "line_no, line, fix, arrived_at, fix_id,").replace(
    "FROM feed_lines)",
    """FROM (
    SELECT line_id, file_id, line_no, line, FALSE AS fix, NULL AS arrived_at, NULL AS fix_id FROM feed_lines
    UNION ALL SELECT line_id, NULL, NULL, line, TRUE, arrived_at, fix_id FROM line_fixes))""",
) + """,
repaired AS (SELECT * FROM valid WHERE fix AND line_id IN (SELECT line_id FROM lines WHERE NOT fix AND reason IS NOT NULL)
             QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at, fix_id) = 1)
SELECT key, count(*) AS cnt, count(*) FILTER (WHERE fix) AS cnt_replayed
FROM (SELECT key, fix, val FROM valid WHERE NOT fix UNION ALL SELECT key, fix, val FROM repaired) WHERE val > 50 GROUP BY key
"""

# --------------------------------------------------------------------------
# Readings


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: deliveries, re-deliveries, missing fields and out-of-range values."""
    return R.quality_by_sender(readings(spark, tables_dir))


READINGS_QUALITY_REPORT_SQL = """
SELECT sender, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids,
       count(*) - count(DISTINCT reading_id) AS n_redelivered,
       count(*) FILTER (WHERE ts IS NULL) AS n_null_ts, count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE val IS NULL) AS n_null_val, count(*) FILTER (WHERE val < 1 OR val > 99) AS n_out_of_range
FROM readings GROUP BY sender
"""


def readings_to_text_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write readings as ``ts,key,val`` text files, one folder per arrival day; read back.

    Lines of one day are spread over part files by reading id (so a busy
    day is many tasks, not one), each file in arrival order and written
    whole by Spark's commit protocol.
    """
    out = out_dir or new_work_path(spark, "readings-text")
    lines = R.as_text_lines(readings(spark, tables_dir))
    write_chunks(lines, out, "day", order_cols=["arrived_at", "reading_id"], spread_cols=["reading_id"])
    back = read_text_lines(spark, out, recursive=False)
    return back.select(F.col("day").cast("date").alias("day"), "line")


READINGS_TO_TEXT_LINES_SQL = """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || key || ',' || val::VARCHAR AS line
FROM readings WHERE ts IS NOT NULL AND key IS NOT NULL AND val IS NOT NULL
  AND NOT regexp_matches(key, '[,\n\r]')
"""

# --------------------------------------------------------------------------
# Sinks over the count result


def sink_tuple_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-key counts as tuple-text lines into a new folder and read the lines back."""
    out = out_dir or new_work_path(spark, "tuple-text")
    write_tuple_text(filtered_count_by_key(spark, tables_dir), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sink_single_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "tuple_text") -> DataFrame:
    """Write per-key counts into a new folder as exactly one data file; read it back."""
    out = out_dir or new_work_path(spark, "single-file")
    write_single_file(filtered_count_by_key(spark, tables_dir), out, fmt)
    n_files = count_data_files(spark, out)
    back = read_tuple_text(spark, out) if fmt == "tuple_text" else spark.read.format(fmt).load(out)
    return back.select("key", "cnt", F.lit(n_files).cast("bigint").alias("n_files"))


SINK_SINGLE_FILE_SQL = PARSED_LINES_SQL + """
SELECT key, count(*) AS cnt, CAST(1 AS BIGINT) AS n_files FROM passing GROUP BY key
"""


def read_tuple_text_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the count result as tuple text, then parse it back into ``key, cnt`` rows."""
    out = out_dir or new_work_path(spark, "tuple-text")
    write_tuple_text(filtered_count_by_key(spark, tables_dir), out)
    return read_tuple_text(spark, out)


def backfill_chunks_to_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all landed lines as text chunks, one folder per arrival day; read them back.

    Each source file's lines stay together in one part file in line order,
    so a stream replaying the chunks in order sees every file whole.
    """
    out = out_dir or new_work_path(spark, "chunks")
    files = feed_files(spark, tables_dir).select("file_id", utc_date("arrived_at").alias("chunk"))
    lines = feed_lines(spark, tables_dir).join(files, "file_id")
    write_chunks(lines, out, "chunk", group_cols=["file_id"], order_cols=["line_no"])
    back = read_text_lines(spark, out, recursive=False)
    return back.select(F.col("chunk").cast("date").alias("chunk"), "line")


BACKFILL_CHUNKS_TO_STREAM_SQL = """
SELECT CAST(f.arrived_at AT TIME ZONE 'UTC' AS DATE) AS chunk, l.line
FROM feed_lines l JOIN feed_files f USING (file_id)
"""
