"""Mixing documents of several sources to target weights.

Every source is cut into blocks of documents by hash, and the blocks are put
in a random order. A source is drawn from the start of that order until its
target is reached, twice through at most. How many of its blocks each output
shard gets is decided by a splitting tree: the draws of all sources are
halved again and again between two groups of shards, each time by an exact
multivariate hypergeometric draw. Shards then take disjoint runs of blocks and
order their documents at random. Only sums per source and block counts per
shard pass through the driver. The same input and seed give the same mix.

All but one block of a source are taken whole or not at all, and the number of
blocks is bounded, so the table of blocks is broadcast and the documents are
not shuffled to find out what is taken of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dualmode.llm.text import WORD_PATTERN
from dualmode.work import checkpoint_root

#: Words in a shard of a large mix, and the bounds of the number of shards.
SHARD_WORDS, LEAST_SHARDS, MOST_SHARDS = 1 << 25, 64, 1 << 14
BLOCK_WORDS = 1 << 14
#: Blocks of all sources together, besides one for each source.
MAX_BLOCKS = 1 << 16
SPACE = r"\x20\x09-\x0D"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float) -> list[float]:
    """How much to take of each source: ``share`` of all, by weight, at most ``max_epochs`` times a source.

    What a full source can't take is shared again among the others by weight.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    rest = [i for i, size in enumerate(sizes) if size > 0]
    while rest:
        unit = left / sum(weights[i] for i in rest)
        full = [i for i in rest if unit * weights[i] > max_epochs * sizes[i]]
        for i in full or rest:
            targets[i] = float(max_epochs * sizes[i] if full else unit * weights[i])
            left -= targets[i]
        rest = [i for i in rest if i not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks of each source to ``shards``: an array of shards by sources with exact sums."""
    if shards == 1:
        return quotas[None, :]
    half, total = shards // 2, int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals") if total else quotas * 0
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def word_count(text: Column) -> Column:
    """Words of a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_sizes(documents: DataFrame, size: str, source: str = "source") -> list[tuple[str | None, int]]:
    """Every source with its size, in code point order, null last."""
    totals = documents.groupBy(F.col(source).cast("string").alias("source")).agg(F.sum(size).alias("size")).collect()
    return sorted(((r["source"], int(r["size"] or 0)) for r in totals), key=lambda t: (t[0] is None, t[0] or ""))


def shards_for(words: float) -> int:
    """Shards for a mix of so many words, so that each stays within a task."""
    return int(min(max(words // SHARD_WORDS, LEAST_SHARDS), MOST_SHARDS))


def draw_mix(
    documents: DataFrame,
    size: str,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    shards: int = LEAST_SHARDS,
    seed: int = 17,
    totals: list[tuple[str | None, int]] | None = None,
) -> DataFrame:
    """Each row of ``documents`` as ``row`` with what the mix takes of it.

    Adds ``source_size``, ``target`` and ``copies``, an array of
    ``(words, shard)`` for each time that the row is drawn. Sources in code
    point order, null last, take the ``weights`` in turn. ``identity`` names
    the columns that decide the random order; rows equal in them and in size
    are interchangeable. The last document of a source may be taken in part.
    Rows repeated exactly there are taken alike, which may pass the target.
    ``totals`` saves counting the sources again where their sizes are known.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    totals = source_sizes(documents, size, source) if totals is None else totals
    sizes = [s for _, s in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, max_epochs)
    blocks = [min(max(-(-s // BLOCK_WORDS), 1), MAX_BLOCKS // len(sizes) + 1) for s in sizes]
    draws = np.array([-(-t * b // max(s, 1)) for t, b, s in zip(targets, blocks, sizes)], np.int64)
    dealt = np.cumsum(split_quotas(draws, shards, np.random.default_rng(seed)), axis=0) if len(sizes) else np.zeros((shards, 0))
    plan = spark.createDataFrame(
        [(name, s, t, b, dealt[:, i].tolist()) for i, ((name, s), t, b) in enumerate(zip(totals, targets, blocks))],
        "name string, source_size long, target double, blocks long, shard_ends array<long>",
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("source"),
        F.col(size).alias("size"),
        F.xxhash64(F.lit(seed), *identity).alias("order"),
    )
    in_source = F.col("source").eqNullSafe(F.col("name"))
    cut = rows.join(F.broadcast(plan.select("name", "blocks")), in_source).withColumn("block", F.pmod(F.xxhash64("order"), "blocks"))
    sequence = W.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    start = F.coalesce(F.sum("words").over(sequence.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # What is left of the target when a block is reached, the first time through and later ones.
    left = [F.round("target").cast("long") - epoch * F.col("source_size") - F.col("start") for epoch in range(max_epochs)]
    draws = [F.col("rank") + epoch * F.col("blocks") for epoch in range(max_epochs)]
    shards_of = F.transform(F.array(*draws), lambda draw: F.least(F.size(F.filter("shard_ends", lambda end: end <= draw)), F.lit(shards - 1)))
    table = (
        cut.groupBy("source", "block")
        .agg(F.sum("size").alias("words"))
        .select("source", "block", "words", (F.row_number().over(sequence) - 1).alias("rank"), start.alias("start"))
        .join(F.broadcast(plan), in_source)
        .select(
            F.col("source").alias("of"),
            F.col("block").alias("nr"),
            "words",
            "source_size",
            "target",
            F.array(*left).alias("left"),
            shards_of.alias("shards"),
        )
        .checkpoint()
    )
    # The one block of each source in which the target is reached, and the document at which that happens.
    last = table.select("of", "nr", F.explode("left").alias("need"), "words").where("need > 0 AND need < words")
    before = F.coalesce(F.sum("size").over(W.partitionBy("source").orderBy("order", "size").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    in_block = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nr"))
    ends = (
        cut.select("source", "block", "size", "order")
        .join(F.broadcast(last), in_block)
        .select("source", "order", (F.col("need") - before).alias("rest"))
        .where("rest > 0")
        .groupBy(F.col("source").alias("ended"))
        .agg(F.max("order").alias("end_order"), F.min("rest").alias("rest"))
    )
    copies = []
    for epoch in range(max_epochs):
        need = F.col("left")[epoch]
        at_end = F.when(F.col("order") < F.col("end_order"), F.col("size")).when(F.col("order") == F.col("end_order"), F.least("size", "rest"))
        words = F.when(need >= F.col("words"), F.col("size")).when(need > 0, F.coalesce(at_end, F.lit(0))).otherwise(0)
        copies.append(F.struct(words.cast("long").alias("words"), F.col("shards")[epoch].alias("shard")))
    return (
        cut.join(F.broadcast(table), in_block)
        .join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("ended")), "left")
        .select("row", "source_size", "target", F.filter(F.array(*copies), lambda c: c["words"] > 0).alias("copies"))
    )


def mix_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", shards: int | None = None, seed: int = 17, share: float = 1.5, **mixing) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``: one row for each time that a document is drawn.

    Rows lie in ``shards`` groups, by default as many as the mix needs, each in random order. A document taken in
    part keeps its first words. Texts without words count nothing and are not
    drawn; an empty table gives an empty mix.
    """
    content = F.col(text).cast("string")
    sized = documents.select(F.struct("*").alias("doc"), word_count(content).alias("size"), F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), F.xxhash64(content).alias("text_key"))
    totals = source_sizes(sized, "size")
    shards = shards or shards_for(share * sum(size for _, size in totals))
    drawn = draw_mix(sized, "size", identity=("doc_id", "text_key"), shards=shards, seed=seed, share=share, totals=totals, **mixing)
    rows = drawn.select("row.doc", "row.size", "row.doc_id", F.posexplode("copies").alias("epoch", "copy"))
    body = F.col("doc")[text]
    leading = F.regexp_like(body, F.lit(f"^[{SPACE}]")).cast("int")
    pieces = F.split(body, f"(?<=[{SPACE}])(?=[^{SPACE}])")
    part = F.array_join(F.slice(pieces, F.lit(1), F.col("copy.words").cast("int") + leading), "")
    taken = F.when(F.col("copy.words") < F.col("size"), part).otherwise(body)
    return (
        rows.repartition(shards, "copy.shard")
        .sortWithinPartitions("copy.shard", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .select([taken.alias(c) if c == text else F.col("doc")[c].alias(c) for c in documents.columns])
    )
