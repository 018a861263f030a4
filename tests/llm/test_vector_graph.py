"""The graph of a shard on vectors without any links, where only planted queries can tell what it misses."""

from __future__ import annotations

import numpy as np

from dualmode.llm import vectors


def test_graph_is_used_and_finds_links_where_hardly_any_exist(monkeypatch):
    rng = np.random.default_rng(4)
    nodes = rng.normal(size=(3000, 32))
    nodes /= np.linalg.norm(nodes, axis=1, keepdims=True)
    queries = np.concatenate([nodes[:1500], vectors.turned_away(nodes[:300], 0.9, rng)])
    own = np.append(np.arange(1500), np.full(300, -1))
    built, compared = [], []
    build, exact = vectors.SmallWorld._build, vectors.exact_matches
    monkeypatch.setattr(vectors.SmallWorld, "_build", lambda self, chosen: (built.append(len(chosen)), build(self, chosen))[1])
    monkeypatch.setattr(vectors, "exact_matches", lambda n, q, least: (compared.append(len(q)), exact(n, q, least))[1])
    found = {(int(a), int(b)) for rows, ids in vectors.audited_matches(nodes, queries, own, 0.9) for a, b in zip(rows, ids)}
    true = set(zip(*map(np.ndarray.tolist, np.nonzero(queries @ nodes.T >= 0.9))))
    assert found <= true and len(found) >= 0.97 * len(true)
    assert built and sum(compared) <= 2 * vectors.AUDITED
