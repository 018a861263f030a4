"""The Merkle manifest against trees built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dualmode.llm import merkle


def parent(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def levels(leaves):
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append([parent(tree[-1][i : i + 16]) for i in range(0, len(tree[-1]), 16)])
    return tree


def sides(tree, i):
    steps = []
    for nodes in tree[:-1]:
        first = i - i % 16
        steps.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])))
        i //= 16
    return steps


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096])
def test_log_is_in_order_of_completion(n):
    leaves, height = [f"{i:064x}" for i in range(n)], merkle.height_of(n)
    log, tree = merkle.append_log(leaves, height), levels(leaves)
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[p] for p in merkle.log_positions(n, height, level)] == nodes
    assert merkle.leaf_proofs(log, n, height) == [sides(tree, i) for i in range(n)]


def test_manifest(spark):
    sizes = {None: 1, "": 17, "a": 5000, "ä": 16, "b": 3}
    rows = [(tree, i * 7 % n, f"text {i * 7 % n}" if i else None) for tree, n in sizes.items() for i in range(n)] + [("a", 3, "text 3"), ("b", None, "no id")]
    table = spark.createDataFrame(rows, "tree string, id long, text string")
    leaves = table.select("tree", F.struct("id").alias("item"), merkle.digest_of(F.col("id"), F.col("text")).alias("digest"))
    manifest = merkle.build_manifest(leaves)
    got = merkle.manifest_proofs(manifest).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()

    def leaf(i, text):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)).encode()).hexdigest()

    trees = {}
    for tree in sorted(sizes, key=lambda t: (t is not None, (t or "").encode())):
        own = sorted(((i is not None, i or 0, leaf(i, text)) for t, i, text in rows if t == tree))
        trees[tree] = levels([digest for *_, digest in own])
    top = levels([tree[-1][0] for tree in trees.values()])
    want = [(t, x, tree[-1][0], sides(tree, i) + sides(top, k)) for k, (t, tree) in enumerate(trees.items()) for i, x in enumerate(tree[0])]
    assert sorted(((r.tree, r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in got), key=str) == sorted(want, key=str)
    assert manifest.root == top[-1][0] and {r.again for r in got} == {manifest.root}


def test_manifest_of_nothing(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], "tree string, item long, digest string"))
    assert manifest.root is None and merkle.manifest_proofs(manifest).count() == 0
