"""Perplexity of documents under a Kneser-Ney model of trusted text.

The model interpolates character n-grams with modified Kneser-Ney discounts.
It is a Spark table with a row for every n-gram of the trusted text, so it
grows with that text. Documents are scored in slices: the distinct n-grams of
a slice are joined to the model, and what was found returns to the slice. An
n-gram thus takes part once for each slice, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dualmode.llm.text import blocks
from dualmode.work import checkpoint_root

ORDER = 6
#: Characters of the documents in a slice, and of those a task works on at once.
SLICE, BLOCK = 1 << 23, 1 << 20
UNSEEN = np.float32(np.log(1e-7))


def _hashed(texts: list[str | None], block: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Range of texts, characters, 64-bit hashes of the n-grams by order and start, scored places and their texts.

    Texts are lower-cased, with blanks before them for the first character's
    n-gram and one behind. NUL, which would end an n-gram early, reads as a blank.
    """
    texts = [" " * (ORDER - 1) + t.lower().replace("\0", " ") + " " if t else "" for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    for i, j in blocks(offsets, block):
        codes = np.frombuffer("".join(texts[i:j]).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(j - i), np.diff(offsets[i : j + 1]))
        place = np.flatnonzero(np.arange(len(codes)) - (offsets[i:j] - offsets[i])[owner] >= ORDER - 1)
        hashes = [np.full(len(codes) + 1, 0x51ED270B, np.uint64)]
        for n in range(1, ORDER + 1 if len(codes) else 1):
            h = (hashes[-1][:-1] ^ codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            hashes.append(h ^ (h >> np.uint64(32)))
        if len(place):
            yield i, j, codes, [h.view(np.int64) for h in hashes], place, owner[place]


def _strings(codes: np.ndarray, start: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.ascontiguousarray(codes[start[:, None] + np.arange(n)]).view(f"<U{n}").ravel(), pa.string())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram, n``: how often each of the longest n-grams occurs."""
    for batch in batches:
        for _, _, codes, hashes, place, _ in _hashed(batch["text"].to_pylist()):
            start = place - ORDER + 1
            _, first, count = np.unique(hashes[ORDER][start], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_strings(codes, start[first], ORDER), pa.array(count.astype(np.int64))], ["gram", "n"])


def train_model(trusted: DataFrame, text: str = "text") -> DataFrame:
    """``gram, log_p, log_back``: log probability of each n-gram, and log weight of backing off from it as a context.

    All rows with a text are counted. Either value is null where it is not defined.
    """
    checkpoint_root(trusted.sparkSession)
    counts = trusted.select(F.col(text).cast("string").alias("text")).where(F.length("text") > 0).mapInArrow(_count_grams, "gram string, n long")
    levels = {ORDER: counts.groupBy("gram").agg(F.sum("n").alias("c")).checkpoint()}
    for n in range(ORDER - 1, 0, -1):  # lower orders count the characters seen before an n-gram, not its occurrences
        levels[n] = levels[n + 1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("c")).checkpoint()
    lower, parts = None, []
    for n in range(1, ORDER + 1):
        grams = levels[n].withColumn("context", F.substring("gram", 1, n - 1)).withColumn("suffix", F.expr("substring(gram, 2)"))
        of = {r.c: r["count"] for r in grams.where("c <= 4").groupBy("c").count().collect()}
        n1, n2, n3, n4 = (of.get(k, 0) for k in (1, 2, 3, 4))
        y = n1 / max(n1 + 2 * n2, 1)
        d1, d2, d3 = (min(max(k - (k + 1) * y * b / max(a, 1), 0.1), k) if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        discount = F.when(F.col("c") == 1, d1).when(F.col("c") == 2, d2).otherwise(d3)
        contexts = grams.groupBy("context").agg(F.sum("c").alias("total"), F.sum(discount).alias("taken"))
        found = grams.join(contexts, "context")
        found = found.withColumn("below", F.lit(1.0 / (1 << 16))) if lower is None else found.join(lower, "suffix")
        p = (F.col("c") - discount) / F.col("total") + F.col("taken") / F.col("total") * F.col("below")
        level = found.select("gram", p.alias("p")).checkpoint()
        lower = level.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        none = F.lit(None).cast("float")
        parts.append(level.select("gram", F.log("p").cast("float").alias("log_p"), none.alias("log_back")))
        if n > 1:
            parts.append(contexts.select(F.col("context").alias("gram"), none.alias("log_p"), F.log(F.col("taken") / F.col("total")).cast("float").alias("log_back")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return model.groupBy("gram").agg(F.max("log_p").alias("log_p"), F.max("log_back").alias("log_back")).checkpoint()


def _slice_grams(group: pa.Table) -> pa.Table:
    """``slice, key, gram``: the distinct n-grams of a slice that its scores may need."""
    keys: list[np.ndarray] = [np.zeros(0, np.int64)] * (ORDER + 1)
    grams: dict[int, list[pa.Array]] = {n: [] for n in range(1, ORDER + 1)}
    for _, _, codes, hashes, place, _ in _hashed(group["text"].to_pylist()):
        for n in grams:
            # The character before a scored one ends its context.
            start = (place if n == ORDER else np.union1d(place, place - 1)) - n + 1
            key, first = np.unique(hashes[n][start], return_index=True)
            new = ~np.isin(key, keys[n], assume_unique=True)
            keys[n] = np.concatenate([keys[n], key[new]])
            grams[n].append(_strings(codes, start[first[new]], n))
    key = np.concatenate(keys)
    gram = pa.chunked_array([a for n in grams for a in grams[n]], pa.string())
    return pa.table({"slice": pa.array(np.full(len(key), group["slice"][0].as_py() if len(group) else 0), pa.int64()), "key": key, "gram": gram})


def perplexities(texts: list[str | None], key: np.ndarray, log_p: np.ndarray, log_back: np.ndarray) -> np.ndarray:
    """Perplexity per character of each text; NaN for an empty one. ``key`` has the hashes of known n-grams; NaN marks no value."""
    out = np.full(len(texts), np.nan)
    order = np.argsort(key)
    key, log_p, log_back = (np.append(a[order], last) for a, last in ((key, 0), (log_p, np.nan), (log_back, np.nan)))

    def at(hashes: np.ndarray) -> np.ndarray:
        row = np.searchsorted(key[:-1], hashes)
        return np.where(key[row] == hashes, row, len(key) - 1)

    for i, j, _, hashes, place, owner in _hashed(texts):
        below = log_p[at(hashes[1][place])]
        below = np.where(np.isnan(below), UNSEEN, np.maximum(below, UNSEEN))
        for n in range(2, ORDER + 1):
            start = place - n + 1
            seen, back = log_p[at(hashes[n][start])], log_back[at(hashes[n - 1][start])]
            below = np.where(np.isnan(seen), np.nan_to_num(back) + below, seen)
        count, total = np.bincount(owner, minlength=j - i), np.bincount(owner, below, minlength=j - i)
        out[i:j] = np.where(count > 0, np.exp(-total / np.maximum(count, 1)), np.nan)
    return out


def with_perplexity(documents: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` but the text, and ``perplexity``; null for texts that are null or empty."""
    others = [c for c in documents.columns if c != text]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text).cast("string").alias("text"))
    slices = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE
    dealt = rows.withColumn("slice", F.pmod(F.xxhash64("row", "text"), F.lit(slices))).repartition("slice")
    known = dealt.select("slice", "text").groupBy("slice").applyInArrow(_slice_grams, "slice long, key long, gram string").join(model, "gram").drop("gram")

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        values = [found[c].to_numpy() for c in ("key", "log_p", "log_back")]
        result = perplexities(texts["text"].to_pylist(), *values)
        return pa.table({"row": texts["row"], "perplexity": pa.array(result, from_pandas=True)})

    schema = T.StructType([rows.schema["row"], T.StructField("perplexity", T.DoubleType())])
    return dealt.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(score, schema).select("row.*", "perplexity")


def keep_fluent(scored: DataFrame, trusted: str, lang: str = "lang", quantile: float = 0.99) -> DataFrame:
    """``scored`` with ``threshold`` and ``kept``: a perplexity no higher than most trusted texts of its language.

    ``trusted`` names a boolean column. A language without trusted texts takes
    the threshold of all trusted texts. Without any trusted text there is no
    threshold, and every text with a perplexity is kept. Texts without a perplexity are not.
    """
    limit = F.percentile_approx(F.when(F.col(trusted), F.col("perplexity")), quantile, 1000)
    limits = scored.groupBy(F.col(lang).alias("of_lang")).agg(limit.alias("own"))
    overall = scored.agg(limit.alias("any"))
    return (
        scored.join(limits, F.col(lang).eqNullSafe(F.col("of_lang")), "left")
        .join(F.broadcast(overall))
        .withColumn("threshold", F.coalesce("own", "any"))
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.col("perplexity").isNotNull()))
        .drop("of_lang", "own", "any")
    )
