"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dualmode.operators.sketches import heavy_hitter_keys
from dualmode.plans import reports as R


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_keys_within_five_percent(spark, tables):
    exact = R.distinct_key_count(spark, tables).first()
    est = R.approx_distinct_keys(spark, tables).first()
    assert abs(est.est_valid_keys - exact.n_valid_keys) <= 0.05 * exact.n_valid_keys
    assert abs(est.est_pass_keys - exact.n_pass_keys) <= 0.05 * exact.n_pass_keys


def test_heavy_hitters_bounds(spark, tables):
    counts = {r.key: r.cnt for r in R.filtered_count_by_key(spark, tables).collect()}
    total = sum(counts.values())
    got = {r.key: r.est_cnt for r in R.approx_heavy_hitter_keys(spark, tables).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total


def test_heavy_hitters_with_few_counters_still_bounded(spark):
    # Made-up skewed input: one key holds a third of the rows, the rest is a long tail.
    rows = [("hot", 60)] * 3000 + [(f"k{i % 2500}", 70) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, val long").repartition(7)
    got = {r.key: r.est_cnt for r in heavy_hitter_keys(df, counters=50, share=0.05).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 9000 / 51
    assert len(got) == 1


def test_approx_quantiles_within_rank_error(spark, tables):
    recs = R._records(spark, tables)
    values: dict[str, list[int]] = {}
    for r in recs.select("key", "val").collect():
        values.setdefault(r.key, []).append(r.val)
    got = {r.key: r for r in R.approx_val_quantiles_by_key(spark, tables).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * n)
            v = got[key][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (key, col, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_sampled_estimate_is_scaled_sample(spark, tables):
    est = R.sampled_pass_count_estimate(spark, tables)
    rows = est.collect()
    assert rows and all(r.est_cnt % 100 == 0 for r in rows)
    exact = {r.key: r.cnt for r in R.filtered_count_by_key(spark, tables).collect()}
    assert sum(r.est_cnt for r in rows) == pytest.approx(sum(exact.values()), rel=0.15)


def test_hourly_anomalies_against_direct_computation(spark, tables):
    hourly = R.hourly_pass_counts(spark, tables).collect()
    per_key: dict[str, dict] = {}
    for r in hourly:
        per_key.setdefault(r.key, {})[r.window_start] = r.cnt
    want = set()
    import datetime as dt

    for key, hours in per_key.items():
        lo, hi = min(hours), max(hours)
        seq = []
        h = lo
        while h <= hi:
            seq.append((h, hours.get(h, 0)))
            h += dt.timedelta(hours=1)
        for i in range(24, len(seq)):
            past = [c for _, c in seq[i - 24 : i]]
            mu = sum(past) / 24
            sd = math.sqrt(sum((c - mu) ** 2 for c in past) / 24)
            if sd > 0 and abs((seq[i][1] - mu) / sd) > 3:
                want.add((key, seq[i][0]))
    got = {(r.key, r.hour) for r in R.hourly_count_anomalies(spark, tables).collect()}
    assert got == want


def test_clusters_cover_every_key_once(spark, tables):
    out = R.key_value_profile_clusters(spark, tables)
    keys = R._records(spark, tables).select("key").distinct().count()
    assert out.count() == keys == out.select("key").distinct().count()
    assert out.where(F.col("distance") < 0).count() == 0


def test_forecast_learns_from_earlier_days(spark, tables):
    fc = R.pass_count_forecast(spark, tables)
    assert fc.where(F.col("forecast_cnt") < 0).count() == 0
    per_key = fc.groupBy("key").count().collect()
    assert per_key and all(r["count"] == 24 for r in per_key)
