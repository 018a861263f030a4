"""Replayed corrections count once; sessions on a stream equal those of the table; measures that add up."""

from __future__ import annotations

import datetime as dt
from dualmode.operators.replay import replay_corrections, still_quarantined, totals_with_repairs

FIXES = "fix_id long, line_id long, line string, arrived_at timestamp"
NOON = dt.datetime(2031, 3, 1, 12)


def test_each_line_is_repaired_once_by_its_first_valid_correction(spark, tmp_path):
    quarantine = spark.createDataFrame([(1,), (2,), (3,)], "line_id long")
    # Corrections made up for the test: line 9 was never quarantined.
    early = [(1, 1, "t,k,n/a", NOON), (3, 1, "t,k,60", NOON), (2, 1, "t,k,70", NOON), (4, 9, "t,k,99", NOON)]
    late = [(5, 1, "t,other,99", NOON), (6, 2, "t,k,50", NOON)]
    out = str(tmp_path / "repairs")
    for _ in range(2):  # the second time is a retry
        first = replay_corrections(quarantine, spark.createDataFrame(early, FIXES), out, 0)
        assert [(r.line_id, r.val) for r in first.collect()] == [(1, 70)]
    replay_corrections(quarantine, spark.createDataFrame(late, FIXES), out, 1)
    repairs = replay_corrections(quarantine, spark.createDataFrame(early + late, FIXES), out, 2)
    assert sorted((r.line_id, r.key, r.val) for r in repairs.collect()) == [(1, "k", 70), (2, "k", 50)]
    assert [r.line_id for r in still_quarantined(quarantine, repairs).collect()] == [3]
    counts = spark.createDataFrame([("k", 5), ("q", 1)], "key string, cnt long")
    assert sorted(map(tuple, totals_with_repairs(counts, repairs).collect())) == [("k", 6, 1), ("q", 1, 0)]
