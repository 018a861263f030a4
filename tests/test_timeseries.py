"""Event-time views on small made-up records."""

from __future__ import annotations

import datetime as dt

from dualmode.operators import timeseries as TS

D = dt.datetime(2031, 3, 1)


def _recs(spark, rows):
    return spark.createDataFrame(rows, "key string, ts timestamp, val long")


def test_sessions_cross_midnight_and_exact_gap_continues(spark):
    rows = [
        ("A", D + dt.timedelta(hours=23, minutes=50), 60),
        ("A", D + dt.timedelta(hours=23, minutes=50), 70),  # equal times each count
        ("A", D + dt.timedelta(days=1, minutes=10), 60),  # next day, 20 minutes later
        ("A", D + dt.timedelta(days=1, minutes=40), 60),  # exactly 30 minutes: same session
        ("A", D + dt.timedelta(days=1, minutes=71), 60),  # 31 minutes: new session
        ("B", D + dt.timedelta(hours=5), 99),
        ("B", None, 99),  # no event time: left out
    ]
    got = {(r.key, r.session_start, r.session_end, r.n_lines) for r in TS.activity_sessions(_recs(spark, rows)).collect()}
    assert got == {
        ("A", D + dt.timedelta(hours=23, minutes=50), D + dt.timedelta(days=1, minutes=40), 4),
        ("A", D + dt.timedelta(days=1, minutes=71), D + dt.timedelta(days=1, minutes=71), 1),
        ("B", D + dt.timedelta(hours=5), D + dt.timedelta(hours=5), 1),
    }


def test_day_over_day_uses_calendar_days(spark):
    rows = [("A", D, 60), ("A", D + dt.timedelta(days=1), 60), ("A", D + dt.timedelta(days=1, hours=1), 60), ("A", D + dt.timedelta(days=3), 60)]
    got = {(r.day, r.cnt, r.prev_cnt, r.delta) for r in TS.day_over_day(_recs(spark, rows)).collect()}
    assert got == {
        (D.date(), 1, 0, 1),
        ((D + dt.timedelta(days=1)).date(), 2, 1, 1),
        ((D + dt.timedelta(days=3)).date(), 1, 0, 1),
    }


def test_fill_missing_hours_is_dense(spark):
    hourly = spark.createDataFrame(
        [(D, "A", 2), (D + dt.timedelta(hours=3), "A", 1), (D, "B", 5)], "window_start timestamp, key string, cnt long"
    )
    got = sorted((r.key, r.hour, r.cnt) for r in TS.fill_missing_hours(hourly).collect())
    assert got == [
        ("A", D, 2),
        ("A", D + dt.timedelta(hours=1), 0),
        ("A", D + dt.timedelta(hours=2), 0),
        ("A", D + dt.timedelta(hours=3), 1),
        ("B", D, 5),
    ]


def test_daily_top_keys_keep_ties(spark):
    rows = [(k, D + dt.timedelta(minutes=i), 60) for k, n in (("A", 3), ("B", 2), ("C", 2), ("D", 2), ("E", 1)) for i in range(n)]
    got = {(r.key, r.rank) for r in TS.daily_top_keys(_recs(spark, rows), 3).collect()}
    assert got == {("A", 1), ("B", 2), ("C", 2), ("D", 2)}


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from pyspark.sql import functions as F

    from dualmode.plans import reports as R

    tables = f"{data_dir}/sf0.01"

    def snap(name):
        df = getattr(R, name)(spark, tables)
        cols = [
            F.unix_micros(f.name).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name).cast("string")
            for f in df.schema.fields
        ]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    names = ["parse_lines_typed", "daily_key_rank", "key_activity_sessions", "readings_to_text_lines", "daily_arrival_counts"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: snap(n) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = {n: snap(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
