"""Reports that compare lines and readings, against SQL and against trying everything on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from math import log

import numpy as np
import pytest

from dualmode.operators.asof import join_latest
from dualmode.operators.shifts import key_level_shifts, level_starts
from dualmode.plans import comparisons as C
from oracle import assert_same, duck

CASES = {
    "nearest_reading_before_line": C.NEAREST_READING_BEFORE_LINE_SQL,
    "readings_in_line_sessions": C.READINGS_IN_LINE_SESSIONS_SQL,
    "feed_readings_difference": C.FEED_READINGS_DIFFERENCE_SQL,
    "count_cube": C.COUNT_CUBE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    assert_same(getattr(C, name)(spark, tables), CASES[name], tables)


def test_latest_fact_with_ties_and_a_hot_key(spark):
    rng, start = random.Random(3), dt.datetime(2031, 3, 1)
    events = [(i, rng.choice("aaaaab"), start + dt.timedelta(seconds=rng.randint(0, 500))) for i in range(3000)] + [(9000, "c", start)]
    facts = [("a" if rng.random() < 0.9 else "b", start + dt.timedelta(seconds=rng.randint(50, 90) * 5), rng.randint(0, 9), i) for i in range(60)]
    found = join_latest(spark.createDataFrame(events, "id long, k string, t timestamp"), spark.createDataFrame(facts + facts, "k string, t timestamp, rank long, val long"), "k", "t", latest_by=["rank", "val"])
    assert found.columns == ["id", "k", "t", "latest"]
    got = {r.id: r.latest and (r.latest.t, r.latest.rank, r.latest.val) for r in found.collect()}
    assert got == {i: max(((ft, rank, val) for fk, ft, rank, val in facts if fk == k and ft <= t), default=None) for i, k, t in events}


def test_hot_key_is_dealt_over_tasks_without_cross_join(spark, data_dir):
    plan = C.readings_in_line_sessions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_shared_keys_are_within_their_bound(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    exact = {(r.sender_a, r.sender_b): r for r in duck(C.SHARED_KEYS_SQL, tables).itertuples()}
    got = {(r.sender_a, r.sender_b): r.est_shared for r in C.shared_keys_from_sketches(spark, tables, f"{scratch}/keys").collect()}
    assert set(got) == set(exact)
    assert all(abs(got[pair] - r.shared) <= 0.05 * r.either for pair, r in exact.items())


def cheapest_by_trying_all(series, shortest, fee):
    n, best = len(series), None
    fixed = fee * np.var(series) * log(n)
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            starts = [0, *cuts]
            parts = [series[a:b] for a, b in zip(starts, [*cuts, n])]
            if min(map(len, parts)) < shortest:
                continue
            cost = sum(len(p) * np.var(p) + fixed for p in parts)
            if best is None or cost < best[0] * (1 - 1e-9):
                best = cost, starts
    return best[1]


def test_level_starts_equal_trying_every_cut():
    rng = np.random.default_rng(8)
    for _ in range(150):
        series = rng.integers(0, 4, rng.integers(6, 13))
        series[len(series) // 2 :] += rng.integers(0, 8)
        if series.var():
            assert level_starts(series, 3, 0.3) == cheapest_by_trying_all(series, 3, 0.3)
    assert level_starts(np.array([5] * 30)) == [0] and level_starts(np.arange(13)) == [0]


def test_planted_shift_is_found(spark):
    days = [dt.datetime(2031, 3, 1) + dt.timedelta(days=d) for d in range(30)]
    rows = [("moved", day) for i, day in enumerate(days) for _ in range(3 if i < 12 else 20)] + [("steady", day) for day in days for _ in range(5)] + [("moved", None)]
    got = key_level_shifts(spark.createDataFrame(rows, "key string, ts timestamp")).collect()
    assert [tuple(r) for r in got] == [("moved", dt.date(2031, 3, 13), 3.0, 20.0)]
    assert key_level_shifts(spark.createDataFrame([], "key string, ts timestamp")).count() == 0
