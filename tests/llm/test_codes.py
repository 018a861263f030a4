"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from dualmode.llm import codes


def plain(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = distance.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]) if not last else ():
            if (code[:, p] == e).any():
                books[p, e] = cut[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread", [1.0, 0.002])
def test_codes_equal_full_comparison(spark, spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 24)) * spread
    vectors[300:330] = vectors[3]
    rows = [(i, v.tolist(), i % 4 or None, "x") for i, v in enumerate(vectors)]
    # Made-up faults: none of these can be coded.
    rows += [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [None] * 24, 1, "x"), (-4, [float("inf")] * 24, 1, "x"), (2000, [1.0, 2.0], 1, "x")]
    table = spark.createDataFrame(rows, "id long, vector array<double>, code int, error string")
    coded, books = codes.with_codes(table, "vector", "id")
    code, error, entries = plain(np.floor(vectors * 4096).astype(np.int64), 8, 16, 6)
    got = sorted(coded.collect(), key=lambda r: r.row.id)
    assert [r.row.id for r in got] == list(range(700)) and got[5].row.code == 1 and got[5].row.error == "x"
    assert [list(r.code) for r in got] == code.tolist() and [r.error for r in got] == error.tolist()
    assert (books.entries == entries).all()


def test_few_vectors_and_none(spark):
    schema = "id long, vector array<float>"
    coded, books = codes.with_codes(spark.createDataFrame([(1, [0.5, 1e30, -1.0]), (1, [0.5, 1e30, -1.0])], schema), "vector", "id")
    assert [(r.error, r.code) for r in coded.collect()] == [(0, bytearray(8))] * 2 and books.entries.shape == (8, 2, 1)
    coded, books = codes.with_codes(spark.createDataFrame([], schema), "vector", "id")
    assert coded.count() == 0 and books is None
