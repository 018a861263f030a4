"""Result tables that grow as files arrive, and keep what earlier reports said.

As in ``reports``, each function takes the session and the folder of the tables,
and the DuckDB SQL that states the same result stands beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.operators.clean import arrival_day, read_clean_records, refresh_clean_records
from dualmode.operators.counts import filter_threshold
from dualmode.operators.history import counts_by_arrival, extend_history, read_history
from dualmode.operators.parse import valid_records
from dualmode.plans.reports import PARSED_LINES_SQL
from dualmode.sources.tables import feed_files, feed_lines, line_fixes, readings
from dualmode.work import checkpoint_root, new_work_path


def batch_result_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of the passing lines per key, so that any past report can be reproduced.

    The history is written to ``out_dir`` in two runs: the files up to the middle
    of the feed's time, then those after it.
    """
    out = out_dir or new_work_path(spark, "history")
    checkpoint_root(spark)
    passing = filter_threshold(valid_records(feed_lines(spark, tables_dir)), DEFAULT_THRESHOLD)
    arrivals = counts_by_arrival(passing, feed_files(spark, tables_dir)).checkpoint()
    micros = F.unix_micros("arrived_at")
    middle = arrivals.agg(F.timestamp_micros(F.floor((F.min(micros) + F.max(micros)) / 2))).first()[0]
    extend_history(spark, out, arrivals.where(F.col("arrived_at") <= F.lit(middle)), 0)
    extend_history(spark, out, arrivals, 1)
    return read_history(spark, out)


BATCH_RESULT_HISTORY_SQL = PARSED_LINES_SQL + """,
c AS (SELECT p.key, timezone('UTC', f.arrived_at) AS valid_from, count(*) AS n FROM passing p JOIN feed_files f USING (file_id) GROUP BY ALL)
SELECT key, valid_from, lead(valid_from) OVER w AS valid_to, CAST(sum(n) OVER w AS BIGINT) AS cnt
FROM c WINDOW w AS (PARTITION BY key ORDER BY valid_from)
"""


def clean_records_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All records of lines and readings once, bad lines by their corrections, refreshed for each day of arrival.

    ``out_dir`` gets the feed laid out by day of arrival and the table itself.
    """
    out = out_dir or new_work_path(spark, "clean")
    arrived_at = feed_files(spark, tables_dir).select("file_id", "arrived_at")
    feed = {
        "lines": (feed_lines(spark, tables_dir).join(arrived_at, "file_id"), "line_id"),
        "fixes": (line_fixes(spark, tables_dir), "fix_id"),
        "readings": (readings(spark, tables_dir), "reading_id"),
    }
    by_day = {}
    for name, (rows, order) in feed.items():
        dated = rows.withColumn("day", arrival_day())
        # Ranges keep the files of a day few, and split a busy day.
        dated.repartitionByRange("day", order).write.partitionBy("day").parquet(f"{out}/feed/{name}")
        by_day[name] = spark.read.schema(dated.schema).parquet(f"{out}/feed/{name}")
    days = by_day["lines"].select("day").union(by_day["fixes"].select("day")).union(by_day["readings"].select("day")).distinct()
    for day in sorted(r.day for r in days.collect()):
        refresh_clean_records(spark, out, day, **by_day)
    return read_clean_records(spark, out)


#: Lines and their corrections (``fix``) go through the same grammar.
CLEAN_RECORDS_TABLE_SQL = PARSED_LINES_SQL.replace("line_no, line,", "line_no, line, fix, arrived_at, fix_id,").replace(
    "FROM feed_lines)",
    """FROM (
    SELECT line_id, file_id, line_no, line, FALSE AS fix, NULL AS arrived_at, NULL AS fix_id FROM feed_lines
    UNION ALL SELECT line_id, NULL, NULL, line, TRUE, arrived_at, fix_id FROM line_fixes))""",
) + """,
content AS (SELECT file_id, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body, count(*) AS n
            FROM feed_lines GROUP BY file_id),
copies AS (SELECT file_id FROM content JOIN feed_files f USING (file_id)
           QUALIFY row_number() OVER (PARTITION BY body, n ORDER BY f.arrived_at, file_id) > 1),
own AS (SELECT line_id, reason FROM lines WHERE NOT fix AND file_id NOT IN (FROM copies)),
repaired AS (SELECT * FROM valid WHERE fix AND line_id IN (SELECT line_id FROM own WHERE reason IS NOT NULL)
             QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at, fix_id) = 1),
taken AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1)
SELECT 'line' AS source, line_id AS id, ts, key, val FROM valid WHERE NOT fix AND line_id IN (SELECT line_id FROM own)
UNION ALL SELECT 'line', line_id, ts, key, val FROM repaired
UNION ALL SELECT 'reading', reading_id, timezone('UTC', ts), key, val FROM taken WHERE key IS NOT NULL AND val IS NOT NULL
"""
