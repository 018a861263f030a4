"""Edge cases of counts, estimates and streams, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from conftest import write_files

from dualmode.operators.counts import key_value_stats, sum_by_key
from dualmode.operators.sketches import approx_distinct_keys
from dualmode.operators.timeseries import hourly_anomalies
from dualmode.sources.text import stream_text_lines
from dualmode.streaming.jobs import start_lines_capture
from dualmode.streaming.runner import read_batches


def test_only_the_total_has_to_fit(spark):
    rows = spark.createDataFrame([("k", 2**63 - 1), ("k", 5), ("k", -10)], "key string, val long").coalesce(1)
    assert sum_by_key(rows).first().total == 2**63 - 6
    assert key_value_stats(rows).first().sum_val == 2**63 - 6


def test_the_empty_key_counts_as_a_key(spark):
    rows = spark.createDataFrame([("", 60), ("a", 60), (None, 60)], "key string, val long")
    assert approx_distinct_keys(rows).first().est_valid_keys == 2


def test_files_much_older_than_the_newest_are_streamed(spark, scratch):
    def run():
        start_lines_capture(stream_text_lines(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()

    write_files(f"{scratch}/in", {"new.csv": "t,k,60\n"}, {"new.csv": 1_900_000_000})
    run()
    write_files(f"{scratch}/in", {"late.csv": "t,late,70\n"}, {"late.csv": 1_900_000_000 - 10 * 86400})
    run()
    lines = read_batches(spark, f"{scratch}/out", "file string, line_no int, line string").collect()
    assert sorted((os.path.basename(r.file), r.line) for r in lines) == [("late.csv", "t,late,70"), ("new.csv", "t,k,60")]


def test_anomalies_with_huge_counts_and_a_gap_of_centuries(spark):
    start = dt.datetime(2031, 3, 1)
    rows = [(dt.datetime(1700, 1, 1), "k", 7)]
    rows += [(start + dt.timedelta(hours=h), "k", 200_000_000 + h % 2) for h in range(48)]
    rows += [(start + dt.timedelta(hours=48), "k", 900_000_000)]
    found = hourly_anomalies(spark.createDataFrame(rows, "window_start timestamp, key string, cnt long")).collect()
    assert 900_000_000 in {r.cnt for r in found}
    assert next(r for r in found if r.cnt == 900_000_000).sd == 0.5
