"""Linking of near-duplicate vectors through small-world graphs, one per shard.

Distinct vectors are dealt into shards by hash. A task indexes one shard as a
hierarchical navigable small-world graph and runs a block of all vectors
through it. Searches widen their beam while it is full of matches, and for all
queries when an audit misses too many; where no beam passes, the shard is
searched exactly. The audit asks for nodes that were turned away as far as a link
allows, so it works however few links there are, and checks a sample of the
queries against exact search. Every match is verified by its cosine. Tasks return
counts and a spanning forest of the links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.llm.components import connected_components
from dualmode.work import checkpoint_root

SHARDS, SHARD_ROWS = 8, 100_000
LINKS, BATCH, STEP = 16, 256, 4
AUDITED, RECALL, BLOCK = 256, 0.98, 64
#: Error of a cosine in single precision, which the graph works with.
ROUGH = 1e-5


class SmallWorld:
    """Layers of a small-world graph over unit vectors; each layer has a sixteenth of the nodes below."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.vectors, self.rough = vectors, vectors.astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 4 * BATCH:
            sizes.append(sizes[-1] // 16)
        #: From the top: the nodes of each layer and their neighbours (-1: none), by node.
        self.layers: list[np.ndarray] = []
        self.entry = order[: sizes[-1]][:1]
        for size in reversed(sizes):
            self._build(order[:size])

    def _build(self, nodes: np.ndarray) -> None:
        links = np.full((len(self.vectors), LINKS), -1)
        self.layers.append(links)
        done = min(len(nodes), BATCH)
        self._join(links, nodes[:done], np.tile(nodes[:done], (done, 1)))
        while done < len(nodes):
            new = nodes[done : done + min(BATCH, done)]
            found, _ = self.search(self.rough[new], 2 * LINKS)
            peers = np.tile(new, (len(new), 1))
            self._join(links, new, np.concatenate([found, peers], axis=1))
            done += len(new)

    def _join(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Link new nodes to varied near candidates, and those back to them."""
        links[new] = chosen = self._choose(new, candidates)
        source, target = np.repeat(new, LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(source):
            return
        near = np.einsum("ij,ij->i", self.rough[source], self.rough[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(first), LINKS), -1)
        row = np.searchsorted(target[first], target[rank < LINKS])
        back[row, rank[rank < LINKS]] = source[rank < LINKS]
        for a in range(0, len(first), BATCH):
            to = target[first[a : a + BATCH]]
            links[to] = self._choose(to, np.concatenate([links[to], back[a : a + BATCH]], axis=1))

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to LINKS candidates of each node: those nearer to it than to a chosen one, then the nearest others."""
        near = np.einsum("id,ijd->ij", self.rough[nodes], self.rough[candidates])
        near[(candidates < 0) | (candidates == nodes[:, None])] = -9
        top = np.argsort(-near, axis=1, kind="stable")[:, : 2 * LINKS]
        ids, near = np.take_along_axis(candidates, top, 1), np.take_along_axis(near, top, 1)
        again = np.zeros(ids.shape, bool)
        order = np.argsort(ids, axis=1, kind="stable")
        in_order = np.take_along_axis(ids, order, 1)
        np.put_along_axis(again, order[:, 1:], in_order[:, 1:] == in_order[:, :-1], 1)
        near[again] = -9
        among = self.rough[ids]
        among = among @ among.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            closest = np.where(kept, among[:, c], -9).max(axis=1)
            kept[:, c] = (near[:, c] > -9) & (near[:, c] > closest) & (kept.sum(axis=1) < LINKS // 2 + LINKS // 4)
        rank = np.argsort(np.where(near <= -9, 2, np.where(kept, 0, 1)), axis=1, kind="stable")[:, :LINKS]
        ids = np.where(np.take_along_axis(near, rank, 1) > -9, np.take_along_axis(ids, rank, 1), -1)
        return np.pad(ids, ((0, 0), (0, LINKS - ids.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query, nearest first, and their cosines (-9: none)."""
        start = np.tile(self.entry, (len(queries), 1))
        for links in self.layers[:-1]:
            start = self._walk(links, queries, start, 4)[0]
        return self._walk(self.layers[-1], queries, start, width)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for no node
        seen[:, -1] = True
        ids = np.full((len(queries), max(width, start.shape[1])), -1)
        ids[:, : start.shape[1]] = start
        near = np.where(ids >= 0, np.einsum("id,ijd->ij", queries, self.rough[ids]), -9)
        seen[rows, ids] = True
        open_ = ids >= 0
        active = np.arange(len(queries))
        while len(active):
            part = np.argsort(np.where(open_[active], -near[active], 9), axis=1)[:, :STEP]
            use = np.take_along_axis(open_[active], part, 1)
            open_[active[:, None], part] = False
            following = np.where(use[..., None], links[np.take_along_axis(ids[active], part, 1)], -1).reshape(len(active), -1)
            following[seen[active[:, None], following]] = -1
            following.sort(axis=1)
            following[:, 1:][following[:, 1:] == following[:, :-1]] = -1
            seen[active[:, None], following] = True
            fresh = np.where(following >= 0, np.einsum("id,ijd->ij", queries[active], self.rough[following]), -9)
            all_near = np.concatenate([near[active], fresh], axis=1)
            best = np.argpartition(-all_near, width - 1, axis=1)[:, : ids.shape[1]]
            near[active] = np.take_along_axis(all_near, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], following], axis=1), best, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], following >= 0], axis=1), best, 1)
            active = active[open_[active].any(axis=1)]
        order = np.argsort(-near, axis=1)[:, :width]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def exact_matches(nodes: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query and node of every match with a cosine of at least ``least``, by blocks of queries."""
    for a in range(0, len(queries), BLOCK):
        row, node = np.nonzero(queries[a : a + BLOCK] @ nodes.T >= least)
        yield a + row, node


def matches(graph: SmallWorld, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query and node of every match found, by blocks; full beams are widened until comparing with all nodes is cheaper."""
    waiting, rough = np.arange(len(queries)), queries.astype(np.float32)
    while len(waiting) and width * LINKS < len(graph.vectors):
        full = []
        for a in range(0, len(waiting), BATCH):
            part = waiting[a : a + BATCH]
            ids, near = graph.search(rough[part], width)
            hit = (near >= least - ROUGH) & (ids >= 0)
            more = hit.all(axis=1)
            row, column = np.nonzero(hit & ~more[:, None])
            row, node = part[row], ids[row, column]
            true = np.einsum("ij,ij->i", queries[row], graph.vectors[node]) >= least
            yield row[true], node[true]
            full.append(part[more])
        waiting, width = np.concatenate(full), 2 * width
    for row, node in exact_matches(graph.vectors, queries[waiting], least):
        yield waiting[row], node


def turned_away(nodes: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """For each node, a unit vector in a random direction whose cosine with it is just enough for a link."""
    aside = rng.normal(size=nodes.shape)
    aside -= np.einsum("ij,ij->i", aside, nodes)[:, None] * nodes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = min(least + 1e-3, 1.0)
    return cosine * nodes + np.sqrt(1 - cosine**2) * aside


def audited_matches(nodes: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Matches with the first beam width that passes both audits, or exact ones if none does.

    ``own`` is the place of each query among the nodes (-1: none); a vector's
    match with itself proves nothing. Of the sampled queries with other matches,
    each is weighed by the inverse of their number too, so that a large group of
    near copies can't hide what single vectors miss.
    """
    width = 16
    if width * LINKS >= len(nodes):
        return exact_matches(nodes, queries, least)

    def others(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        n = np.zeros(len(asked), np.int64)
        for row, node in found:
            n += np.bincount(row[node != own[asked[row]]], minlength=len(asked))
        return n

    rng = np.random.default_rng(5)
    sources = rng.permutation(len(nodes))[:AUDITED]
    planted = turned_away(nodes[sources], least, rng)
    asked = rng.permutation(len(queries))[:AUDITED]
    wanted = others(exact_matches(nodes, queries[asked], least))
    asked, wanted = asked[wanted > 0], wanted[wanted > 0]
    graph = SmallWorld(nodes)
    while width * LINKS < len(nodes):
        recall = [sum(int((node == sources[row]).sum()) for row, node in matches(graph, planted, least, width)) / len(sources)]
        if len(asked):
            share = others(matches(graph, queries[asked], least, width)) / wanted
            recall += [share.mean(), np.average(share, weights=1 / wanted)]
        if min(recall) >= RECALL:
            return matches(graph, queries, least, width)
        width *= 2
    return exact_matches(nodes, queries, least)


def _join(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links that join parts not joined before; ``part`` names the part of each node and is updated."""
    x, y = part[a], part[b]
    new = x != y
    new[1:] &= (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    chosen, at = [], np.flatnonzero(new)
    for i, p, q in zip(at.tolist(), x[at].tolist(), y[at].tolist()):
        p, q = root(p), root(q)
        if p != q:
            parent[p] = q
            chosen.append(i)
    if chosen:
        name = np.arange(len(part))
        name[list(parent)] = [root(p) for p in list(parent)]
        part[:] = name[part]
    return chosen


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Rows link when the cosine of their vectors is at least ``least``. Equal
    vectors form one node of the graph, and count as linked to each other.
    Vectors that are null, empty, zero or hold null or non-finite components,
    and vectors of another length, link with nothing. A component is named by
    its smallest id; a null id names none.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col("v")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.withColumn("node", F.when(finite, F.xxhash64("v")))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("n"), F.min("vec_id").alias("least_id"))
    nodes = nodes.withColumn("dim", F.size("v")).checkpoint()
    count = nodes.count()
    shards, parts = max(SHARDS, -(-count // SHARD_ROWS)), max(1, -(-count // SHARD_ROWS))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = nodes.select("dim", F.pmod("node", F.lit(shards)).cast("int").alias("shard"), every(parts).alias("part"), "node", "v", "n", F.lit(True).alias("indexed"))
    asked = nodes.select("dim", every(shards).alias("shard"), F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"), "node", "v", "n", F.lit(False).alias("indexed"))

    def link(group: pa.Table) -> pa.Table:
        side = group["indexed"].to_numpy()
        index, query = group.filter(pa.array(side)), group.filter(pa.array(~side))
        keys, of = index["node"].to_numpy(), query["node"].to_numpy()
        found, met = np.zeros(len(of), np.int64), np.zeros(len(keys), np.int64)
        tree_of, tree_key = [of[:0]], [keys[:0]]
        if len(keys) and len(of):
            names, place = np.unique(np.concatenate([keys, of]), return_inverse=True)
            at, part = np.full(len(names), -1), np.arange(len(names))
            at[place[: len(keys)]] = np.arange(len(keys))
            own, copies, askers = at[place[len(keys) :]], index["n"].to_numpy(), query["n"].to_numpy()
            for a, b in audited_matches(_unit(index["v"]), _unit(query["v"]), own, least):
                a, b = a[own[a] != b], b[own[a] != b]
                found += np.bincount(a, copies[b], minlength=len(of)).astype(np.int64)
                met += np.bincount(b, askers[a], minlength=len(keys)).astype(np.int64)
                tree = _join(part, place[len(keys) + a], place[b])
                tree_of.append(of[a[tree]])
                tree_key.append(keys[b[tree]])
        tree_of, tree_key = np.concatenate(tree_of), np.concatenate(tree_key)
        node = np.concatenate([of[found > 0], keys[met > 0], tree_of])
        zeros = [np.zeros(k, np.int64) for k in ((found > 0).sum(), (met > 0).sum(), len(tree_of))]
        peer = pa.array(np.concatenate([zeros[0], zeros[1], tree_key]), mask=np.arange(len(node)) < len(node) - len(tree_of))
        return pa.table(
            {
                "node": node,
                "found": np.concatenate([found[found > 0], zeros[1], zeros[2]]),
                "met": np.concatenate([zeros[0], met[met > 0], zeros[2]]),
                "peer": peer,
            }
        )

    links = indexed.unionByName(asked).groupBy("dim", "shard", "part").applyInArrow(link, "node long, found long, met long, peer long").checkpoint()
    # A link is found from either end; the larger count has missed fewer.
    counts = links.groupBy("node").agg(F.greatest(F.sum("found"), F.sum("met")).alias("links"))
    groups = connected_components(links.where("peer IS NOT NULL"), "node", "peer")
    named = nodes.select("node", "n", "least_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = named.join(smallest, "component").join(counts, "node", "left").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        rows.drop("v")
        .join(classes, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
