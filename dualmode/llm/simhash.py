"""SimHash fingerprints of word shingles, and linking of fingerprints that differ in few bits.

Fingerprints are compared by multi-index hashing. A 64-bit fingerprint is
cut into segments; two fingerprints within the allowed distance agree in at
least one segment up to a small number of bits, so each fingerprint looks up
the small Hamming ball around each of its segments in a table of segments,
and the whole distance of every match is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dualmode.llm.components import connected_components
from dualmode.work import checkpoint_root

SEED = 42
BLOCK = 1 << 16
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, every occurrence of a shingle counts, and a text
    with fewer words than a shingle is one shingle. A bit is set when more
    than half of the shingle hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    total, n = np.zeros(64, np.int64), len(words) - shingle + 1
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        part = words[at : min(at + BLOCK, n) + shingle - 1]
        hashes = [digest(s, SEED) for s in map(b" ".join, zip(*(part[k:] for k in range(shingle))))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * total > n).tolist())


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, text_key, fp`` per document: a hash of the text and its SimHash as a signed long."""

    @F.pandas_udf("long")
    def simhash(column):
        import pandas as pd

        return pd.Series(np.array([fingerprint(t, shingle) for t in column], np.uint64).view(np.int64))

    content = F.col(text).cast("string")
    return documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(content).alias("text_key"), simhash(content).alias("fp"))


def near_pairs(fps: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """``src, dst``: distinct fingerprints (column ``fp``) that differ in 1 to ``max_distance`` bits.

    Each segment has ``64 / segments`` bits. A match at most
    ``max_distance // segments`` bits away is certain in one of them. Of the
    two directions of a match only the one towards the larger segment is
    looked up.
    """
    width, radius = 64 // segments, max_distance // segments
    flips = [sum(1 << k for k in c) for r in range(radius + 1) for c in combinations(range(width), r)]
    masks = F.array(*(F.lit(m).cast("long") for m in flips))
    values = [F.shiftrightunsigned("fp", s * width).bitwiseAND((1 << width) - 1) for s in range(segments)]
    pieces = F.explode(F.array(*(F.struct(F.lit(s).alias("part"), v.alias("value")) for s, v in enumerate(values))))
    cut = fps.select("fp").distinct().select("fp", pieces.alias("piece")).select("fp", "piece.part", "piece.value")
    ball = F.filter(F.transform(masks, lambda m: F.col("value").bitwiseXOR(m)), lambda v: v >= F.col("value"))
    probes = cut.select(F.col("fp").alias("src"), "part", F.explode(ball).alias("value"))
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("fp")))
    return (
        probes.join(cut, ["part", "value"])
        .where((distance > 0) & (distance <= max_distance))
        .select("src", F.col("fp").alias("dst"))
    )


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """``doc_id, text_key, fp, component_id, root`` per document row; ``root`` is a fingerprint that stands for the group.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable by links. Equal
    fingerprints are one node of the graph, so a large group of copies costs
    no pairs. A row with a null id is linked like any other but never names a
    component; a component of such rows alone has a null ``component_id``.
    Null and word-less texts have fingerprint 0. Repeated rows stay repeated.
    """
    checkpoint_root(documents.sparkSession)
    rows = fingerprints(documents, doc_id, text, shingle).checkpoint()
    groups = connected_components(near_pairs(rows, max_distance)).withColumnRenamed("node", "fp")
    classes = (
        rows.groupBy("fp")
        .agg(F.min("doc_id").alias("least"))
        .join(groups, "fp", "left")
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    )
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(classes.join(smallest, "component").select("fp", "component_id", F.col("component").alias("root")), "fp")


def keep_one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **linking: int) -> DataFrame:
    """``documents`` reduced to one row of each group of near duplicates: the one with the smallest id.

    A group whose ids are all null keeps one of its rows. Of rows repeated
    with the same id and text, one stays. Columns are unchanged.
    """
    groups = near_duplicate_groups(documents, doc_id, text, **linking)
    chosen = (
        groups.where("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("component_id").alias("id"), F.min("text_key").alias("text_key"))
        .select("id", "text_key")
        .distinct()
    )
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(F.col(text).cast("string")).alias("row_key"))
    kept = rows.join(chosen, F.col(f"row.{doc_id}").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")))
    first = F.row_number().over(W.partitionBy("id", "text_key").orderBy("row_key"))
    return kept.select("row", first.alias("copy")).where("copy = 1").select("row.*")
