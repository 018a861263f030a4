"""Tables that grow with arrivals: equal to SQL, and the same however the arrivals are cut into runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from dualmode.operators.clean import read_clean_records, refresh_clean_records
from dualmode.operators.history import extend_history, read_history, result_at
from dualmode.plans import growing as G
from oracle import assert_same

START = dt.datetime(2031, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(G.batch_result_history(spark, tables), G.BATCH_RESULT_HISTORY_SQL, tables)


def test_clean_records_equal_sql(spark, data_dir):
    tables = f"{data_dir}/odd"
    assert_same(G.clean_records_table(spark, tables), G.CLEAN_RECORDS_TABLE_SQL, tables)


def test_history_gives_every_past_report_and_keeps_what_it_wrote(spark, scratch):
    rng = random.Random(4)
    rows = sorted({(rng.choice("aab"), START + dt.timedelta(minutes=rng.randint(0, 300))) for _ in range(60)}, key=lambda r: r[1])
    rows = [(key, at, rng.randint(1, 3)) for key, at in rows]
    schema = "key string, arrived_at timestamp, n bigint"
    written = set()
    for run, upto in enumerate([20, 20, 45, len(rows)]):  # the second run is given nothing new
        upto = max(i for i, r in enumerate(rows) if r[1] == rows[upto - 1][1]) + 1
        for _ in range(2):  # every run is retried once
            extend_history(spark, scratch + "/h", spark.createDataFrame(rows[:upto], schema), run)
        now = {(r.key, r.valid_from, r.cnt) for r in read_history(spark, scratch + "/h").collect()}
        assert written <= now and len(now) == upto
        written = now
    history = read_history(spark, scratch + "/h").cache()
    for minutes in (-1, 0, 59, 60, 137, 299, 1000):
        at, want = START + dt.timedelta(minutes=minutes), Counter()
        for key, arrived, n in rows:
            want[key] += n * (arrived <= at)
        assert dict(map(tuple, result_at(history, at).collect())) == {k: n for k, n in want.items() if n}


def test_refreshing_by_day_or_at_once_gives_the_same_records(spark, scratch):
    def at(day, hour=0):
        return START + dt.timedelta(days=day, hours=hour)

    # Made up: file 3 repeats file 1 a day later; a correction comes before its line; line 5 is never corrected.
    texts = {1: ["t,k,1", "bad"], 2: ["2031-03-01 00:00:00,k,2", "t,k,n/a", "no"], 3: ["t,k,1", "bad"], 4: ["t,k,x"]}
    arrived = {1: 0, 2: 0, 3: 1, 4: 2}
    lines, line_id = [], 0
    for file_id, parts in texts.items():
        for no, text in enumerate(parts, 1):
            line_id += 1
            lines.append((line_id, file_id, no, text, at(arrived[file_id]), arrived[file_id]))
    fixes = [(1, 2, "still bad", at(0, 2), 0), (2, 2, "t,fixed,20", at(1), 1), (3, 2, "t,late,30", at(2), 2), (4, 8, "t,early,80", at(1), 1),
             (5, 7, "t,copy,70", at(2), 2), (6, 1, "t,valid,9", at(1), 1), (7, 4, "t,b,2", at(1, 3), 1), (8, 4, "t,a,1", at(1, 2), 1)]
    readings = [(1, None, "k", 5, at(0), 0), (1, None, "k", 6, at(1), 1), (2, None, None, 7, at(0), 0), (2, None, "k", 7, at(1), 1), (3, at(0), "k", 8, at(2), 2), (3, at(0), "k", 8, at(2), 2)]
    schemas = {
        "lines": "line_id bigint, file_id bigint, line_no int, line string, arrived_at timestamp, day int",
        "fixes": "fix_id bigint, line_id bigint, line string, arrived_at timestamp, day int",
        "readings": "reading_id bigint, ts timestamp, key string, val bigint, arrived_at timestamp, day int",
    }
    first = (START - dt.datetime(1970, 1, 1)).days
    want = {("line", 1, "k", 1), ("line", 3, "k", 2), ("line", 2, "fixed", 20), ("line", 4, "a", 1), ("line", 8, "early", 80), ("reading", 1, "k", 5), ("reading", 3, "k", 8)}

    def tables(one_day):
        rows = {"lines": lines, "fixes": fixes, "readings": readings}
        return {n: spark.createDataFrame([(*r[:-1], first + (2 if one_day else r[-1])) for r in rows[n]], schemas[n]) for n in rows}

    for name, one_day, days in [("daily", False, [0, 1, 1, 2, 2]), ("once", True, [2])]:
        for day in days:
            refresh_clean_records(spark, f"{scratch}/{name}", first + day, **tables(one_day))
        got = [(r.source, r.id, r.key, r.val) for r in read_clean_records(spark, f"{scratch}/{name}").collect()]
        assert len(got) == len(want) and set(got) == want
