"""Merkle manifest of a table: one tree per group of rows, kept as a postorder append log.

Every run of ``FANOUT`` neighbouring nodes has a parent, up to a single node. The
leaves of a tree are dealt into aligned blocks of ``BLOCK`` leaves. The builder of
a block appends each node when it is complete, so a block's log is in postorder,
its subtree's root comes last, and the place of any node follows from the number
of leaves and nodes complete before it. Roots of blocks are the leaves of the next
tier, until every tree has one node left.

A proof lists, from the leaf up, the digests on both sides of a node in its run.
Digests are hexadecimal text in lower case, and so are the inputs of a parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dualmode.llm.stored import stored

FANOUT = 16
#: Levels that one builder completes, and the leaves below them.
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: One level of a proof: what stands before and after the node in its run.
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def digest_of(*columns: Column) -> Column:
    """SHA-256 of columns in order: UTF-8 length, colon and value of each, or ``-`` for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height_of(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node remains."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height`` levels in the order of their completion."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < height and (len(waiting[level]) == FANOUT or i == len(leaves) - 1):
            node = sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            level += 1
            log.append(node)
            waiting[level].append(node)
    return log


def log_positions(leaves: int, height: int, level: int) -> np.ndarray:
    """Where the nodes of ``level`` stand in the log of a tree.

    A node is complete with its last leaf. Before it come all leaves so far, the
    lower nodes complete with the same leaf, and the higher ones complete earlier.
    """
    last = np.minimum(np.arange(1, -(-leaves // FANOUT**level) + 1) * FANOUT**level, leaves) - 1
    below = sum((last // FANOUT**m + 1 for m in range(1, level + 1)), last + 1)
    return below + sum(last // FANOUT**m for m in range(level + 1, height + 1)) - 1


def leaf_proofs(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For every leaf of a log, the digests before and after its ancestor on each level."""
    steps: list[list[tuple[str, str]]] = [[]]
    for level in reversed(range(height)):
        nodes = [log[p] for p in log_positions(leaves, height, level)]
        sides = []
        for i in range(len(nodes)):
            first = i - i % FANOUT
            sides.append([("".join(nodes[first:i]), "".join(nodes[i + 1 : first + FANOUT])), *steps[i // FANOUT]])
        steps = sides
    return steps


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def numbered(nodes: DataFrame) -> DataFrame:
    """``tree, item, digest`` with ``at``, the place within the tree by item and digest, and ``size``, the tree's leaves.

    Nodes are sorted over all tasks, so that a large tree spans many of them. A
    task knows the places within its own range; the counts of the ranges before
    give the rest.
    """
    order = ["tree", "item", "digest"]
    ranged = nodes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    ranged = ranged.withColumn("part", F.shiftright("row", 33))
    counts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = W.partitionBy("tree").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before, size = F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.sum("n").over(W.partitionBy("tree"))
    ranges = stored(counts.select("tree", "part", (before - F.col("first")).alias("shift"), size.alias("size")), "merkle-ranges")
    same = ranged["tree"].eqNullSafe(ranges["tree"]) & (ranged["part"] == ranges["part"])
    return ranged.join(ranges, same).select(*(ranged[c] for c in order), (F.col("row") + F.col("shift")).alias("at"), "size")


def _build(digests: pa.Array, size: pa.Array) -> pa.Array:
    logs = [append_log(leaves.as_py(), min(LEVELS, height_of(n))) for leaves, n in zip(digests, size.to_pylist())]
    return pa.array(logs, pa.list_(pa.string()))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The log of all trees, tier by tier: ``tree, block, size, items, log`` with one row for each block.

    ``nodes`` is ``tree, at, size, item, digest``. A tier holds the trees that
    have more than one node left after the tier before it.
    """
    tiers = []
    while True:
        blocks = (
            nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
            .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("rows"))
            .select("tree", "block", "size", "rows.item", F.arrow_udf(_build, "array<string>")(F.col("rows.digest"), F.col("size")).alias("log"))
        )
        tiers.append(stored(blocks.withColumnRenamed("item", "items"), "merkle-log"))
        rest = tiers[-1].where(F.col("size") > BLOCK)
        if rest.isEmpty():
            return tiers
        left = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = rest.select("tree", F.col("block").alias("at"), left, F.col("block").alias("item"), F.element_at("log", -1).alias("digest"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, root``: the last node that was completed in each tree."""
    done = [t.where(F.col("size") <= BLOCK).select("tree", F.element_at("log", -1).alias("root")) for t in tiers]
    return reduce(DataFrame.unionByName, done)


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            log, size, above = (batch[c][row].as_py() for c in ("log", "size", "above"))
            items = batch["items"].slice(row, 1).flatten()
            height, above = min(LEVELS, height_of(size)), [(s["before"], s["after"]) for s in above]
            steps = [[*proof, *above] for proof in leaf_proofs(log, len(items), height)]
            flat = [side for proof in steps for side in proof]
            sides = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["before", "after"])
            ends = pa.array(np.cumsum([0, *map(len, steps)]), pa.int32())
            leaves = pa.array([log[p] for p in log_positions(len(items), height, 0)], pa.string())
            same = pa.array(np.zeros(len(items), np.int64))
            columns = [batch["tree"].slice(row, 1).take(same), items, leaves, batch["root"].slice(row, 1).take(same), pa.ListArray.from_arrays(ends, sides)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "item", "leaf", "root", "proof"])


def prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, item, leaf, root, proof`` for every leaf, read off the log from the top tier down.

    ``above`` is ``tree, root, above``: for each tree, how its proofs go on beyond its own root.
    """
    lower = None
    for tier in reversed(tiers):
        done = tier.where(F.col("size") <= BLOCK)
        blocks = done.join(above, done["tree"].eqNullSafe(above["tree"])).drop(above["tree"])
        if lower is not None:
            rest = tier.where(F.col("size") > BLOCK)
            same = rest["tree"].eqNullSafe(lower["tree"]) & (rest["block"] == lower["item"])
            blocks = blocks.unionByName(rest.join(lower.withColumnRenamed("proof", "above"), same).drop(lower["tree"], lower["item"], lower["leaf"]))
        schema = T.StructType(
            [
                T.StructField("tree", tier.schema["tree"].dataType),
                T.StructField("item", tier.schema["items"].dataType.elementType),
                T.StructField("leaf", T.StringType()),
                T.StructField("root", T.StringType()),
                T.StructField("proof", T.ArrayType(STEP)),
            ]
        )
        lower = blocks.select("tree", "size", "items", "log", "root", "above").mapInArrow(_prove, schema)
    return lower


@dataclass
class Manifest:
    """The logs of the trees and of the tree over their roots, and its root (None without rows)."""

    trees: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build_manifest(leaves: DataFrame) -> Manifest:
    """One tree for each value of ``tree`` (null is one), and a tree over their roots in that order.

    ``leaves`` is ``tree, item, digest``; a tree's leaves stand in the order of
    ``item``, nulls first, and equal items in that of their digests.
    """
    trees = grow(numbered(stored(leaves, "merkle-digests")))
    subroots = tree_roots(trees).select(F.lit(0).alias("tree"), F.struct(F.col("tree").alias("of")).alias("item"), F.col("root").alias("digest"))
    top = grow(numbered(subroots))
    root = tree_roots(top).first()
    return Manifest(trees, top, root and root["root"])


def manifest_proofs(manifest: Manifest) -> DataFrame:
    """``tree, item, leaf, subroot, proof`` for each leaf; its proof leads through its tree's root to the manifest's."""
    start = tree_roots(manifest.top).withColumn("above", F.array().cast(T.ArrayType(STEP)))
    subroots = prove(manifest.top, start).select(F.col("item.of").alias("tree"), F.col("leaf").alias("root"), F.col("proof").alias("above"))
    return prove(manifest.trees, stored(subroots, "merkle-subroots")).withColumnRenamed("root", "subroot")
