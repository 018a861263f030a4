"""Exact quantiles against a brute force, with one key spread over many partitions."""

from __future__ import annotations

import math
import random

from dualmode.operators.quantiles import approx_quantiles_by_key, exact_quantiles_by_key


def test_exact_quantiles_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up values: one hot key with thousands of distinct values, a few
    # small keys, repeats and negative values.
    rows = [("hot", rng.randint(-500, 20_000)) for _ in range(30_000)]
    rows += [("small", v) for v in (5, 5, 5, 1, 99)] + [("one", 42)] + [("neg", -3), ("neg", -1)]
    df = spark.createDataFrame(rows, "key string, val long")
    got = {r.key: (r.q50, r.q90, r.q99) for r in exact_quantiles_by_key(df).collect()}
    by_key: dict[str, list[int]] = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    want = {}
    for k, vals in by_key.items():
        vals.sort()
        n = len(vals)
        want[k] = tuple(vals[math.ceil(q * n) - 1] for q in (0.5, 0.9, 0.99))
    assert got == want


def test_approximate_quantiles_are_values_of_the_key(spark):
    big = 2**53 + 1  # not a double
    rows = [("big", big)] + [("many", v * v) for v in range(20_000)]
    got = {r.key: r for r in approx_quantiles_by_key(spark.createDataFrame(rows, "key string, val long")).collect()}
    assert got["big"].q50 == got["big"].q99 == big
    for q, found in ((0.5, got["many"].q50), (0.9, got["many"].q90), (0.99, got["many"].q99)):
        root = math.isqrt(found)
        assert root * root == found and abs(root + 1 - math.ceil(q * 20_000)) <= 200
