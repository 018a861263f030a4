"""Toxicity scores of texts after undoing disguised spellings.

Words may hide behind digits and signs for letters, letters set apart, and
repeated letters. A noisy-channel decoder restores them: every sign of a
suspicious word has a few readings, and the Viterbi algorithm picks the
readings that a character model of the corpus finds likeliest. The restored
words are scored by how strongly labelled documents tie them to toxicity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.llm.stored import stored
from dualmode.llm.text import char_grams, gram_slot

SLOTS = 1 << 18
#: Letters that a sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: Costs of reading a sign as a letter, and of dropping punctuation at an end of the word.
SIGN_COST, DROP_COST = 1.0, 5.0
SIGNS = re.escape("".join(READINGS))
WORD = re.compile(rf"[^\W_{SIGNS}][^\W_]*(?:[{SIGNS}]+[^\W_]*)*|[{SIGNS}]+[^\W\d_][^\W_]*(?:[{SIGNS}]+[^\W_]*)*")
APART = re.compile(rf"(?<![^\W_])(?:[^\W_]|[{SIGNS}])([ ._\-])(?:[^\W_]|[{SIGNS}])(?:\1(?:[^\W_]|[{SIGNS}]))*(?![^\W_])")
SUSPICIOUS = re.compile(rf"[{SIGNS}]|(.)\1\1")
RUN = re.compile(r"(.)\1*", re.DOTALL)
STEMS = (4, 5, 6)
#: Toxic documents that a marker has to explain for each other document that has it.
FALSE_COST = 4
MEMORY = 1 << 18


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((4, SLOTS), np.int64)
    for batch in batches:
        for _, _, slot, _ in char_grams(batch["text"].to_pylist(), (2, 3), SLOTS):
            for n in (2, 3):
                counts[n] += np.bincount(slot[n], minlength=SLOTS)
    size, slot = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (size, slot, counts[size, slot])], ["size", "slot", "n"])


def train_character_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of hashed character pairs and triples over all documents."""
    rows = (
        documents.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
        .mapInArrow(_count_characters, "size long, slot long, n long")
        .groupBy("size", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros((4, SLOTS), np.int64)
    counts[rows["size"].to_numpy(int), rows["slot"].to_numpy(int)] = rows["n"]
    return counts


class Restorer:
    """Restores disguised words under a character model, remembering those it has met."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.known: dict[str, str] = {}
        self.costs: dict[str, float] = {}

    def _cost(self, triple: str) -> float:
        if triple not in self.costs:
            whole, pair = self.counts[3][gram_slot(triple, SLOTS)], self.counts[2][gram_slot(triple[:2], SLOTS)]
            self.costs[triple] = -log((whole + 0.01) / (pair + 1))
        return self.costs[triple]

    def word(self, word: str) -> str:
        """The likeliest reading of a lower-case word; ordinary words are their own."""
        return self._known(word) if SUSPICIOUS.search(word) else word

    def _known(self, word: str) -> str:
        if not any(map(str.isalpha, word)):
            return word
        if len(self.known) > MEMORY:
            self.known.clear()
        if word not in self.known:
            self.known[word] = self._decode(word)
        return self.known[word]

    def _decode(self, word: str) -> str:
        # A path is known by its last two characters; the best one for each pair goes on.
        best: dict[str, tuple[float, str]] = {"  ": (0.0, "")}
        for run in RUN.finditer(word):
            sign, n = run[1], len(run[0])
            at_end = run.start() == 0 or run.end() == len(word)
            if sign == " ":  # between letters set apart: nothing, or the end of a word
                choices = [("", 0.0), (" ", 0.0)]
            elif sign in READINGS:
                choices = [(r * k, SIGN_COST) for r in READINGS[sign] for k in range(1, min(n, 2) + 1)]
                if at_end and not sign.isdigit():
                    choices = [("", 0.0)] if sign == "*" else [*choices, ("", DROP_COST)]
            else:
                choices = [(sign * k, 0.0) for k in ((n,) if n < 3 else (1, 2))]
            step: dict[str, tuple[float, str]] = {}
            for last, (cost, text) in best.items():
                for letters, extra in choices:
                    total, tail = cost + extra, last
                    for c in letters:
                        total += self._cost(tail + c)
                        tail = tail[1] + c
                    if tail not in step or total < step[tail][0]:
                        step[tail] = (total, text + letters)
            best = step
        return min((cost + self._cost(last + " "), text) for last, (cost, text) in best.items())[1]

    def features(self, text: str) -> set[str]:
        """Words of the restored text, and their stems of a few letters (ending in a hyphen)."""
        text = APART.sub(lambda m: self._known(m[0].replace(m[1], " ")), text.lower())
        words = {self.word(w) for w in set(WORD.findall(text))}
        return words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n}


def _map_features(spark: SparkSession, counts: np.ndarray, collect: Callable[[Iterator[tuple[set[str], int]]], Iterator[pa.RecordBatch]]):
    """A function for ``mapInArrow`` that hands ``collect`` the features and the label of each text."""
    shared = spark.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        return collect((restorer.features(t or ""), label) for batch in batches for t, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()))

    return run


def _count_features(texts: Iterator[tuple[set[str], int]]) -> Iterator[pa.RecordBatch]:
    seen, toxic = Counter(), Counter()
    for found, label in texts:
        seen.update(found)
        if label:
            toxic.update(found)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(seen, pa.string()), "seen": pa.array(seen.values(), pa.int64()), "toxic": pa.array([toxic[f] for f in seen], pa.int64())})


def train_markers(sample: DataFrame, counts: np.ndarray, weight: float = 10.0, support: int = 3) -> dict[str, float]:
    """A few features that give toxic documents away, with the share of toxic documents among theirs.

    ``sample`` has ``text`` and ``toxic``. Equal texts count once. Each share is
    drawn towards the base rate as by ``weight`` more documents. Features are
    chosen one by one, each for the toxic documents that no earlier one explains,
    so that the chance words of much-copied documents stay out. The empty feature
    holds the base rate. Spark counts the features; the driver sees only those
    that most of their documents make toxic, and for each toxic document which of
    them it has, so the size of the sample bounds what it gathers.
    """
    spark = sample.sparkSession
    rows = stored(sample.select("text", F.col("toxic").cast("int").alias("toxic")).distinct(), "labelled-texts")
    base = rows.agg(F.avg("toxic")).first()[0] or 0.0
    share = (F.col("toxic") + weight * base) / (F.col("seen") + weight)
    counted = (
        rows.mapInArrow(_map_features(spark, counts, _count_features), "feature string, seen long, toxic long")
        .groupBy("feature")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .withColumn("share", share)
        .where((F.col("toxic") >= support) & (F.col("share") >= max(0.5, base)) & (F.col("toxic") > FALSE_COST * (F.col("seen") - F.col("toxic"))))
        .orderBy("feature")
        .toPandas()
    )
    place = {name: i for i, name in enumerate(counted["feature"])}

    def own_features(texts: Iterator[tuple[set[str], int]]) -> Iterator[pa.RecordBatch]:
        for text, (found, _) in enumerate(texts):
            own = [place[f] for f in found if f in place]
            yield pa.RecordBatch.from_pydict({"text": pa.array([text] * len(own), pa.int64()), "feature": pa.array(own, pa.int64())})

    explained = rows.where("toxic = 1").mapInArrow(_map_features(spark, counts, own_features), "text long, feature long")
    links = explained.select((F.spark_partition_id() * F.lit(1 << 40) + F.col("text")).alias("text"), "feature").toPandas()
    text, feature = links["text"].to_numpy(), links["feature"].to_numpy()
    wrong, share, markers = (counted["seen"] - counted["toxic"]).to_numpy(), counted["share"].to_numpy(), {"": base}
    while len(text):
        left = np.bincount(feature, minlength=len(place))
        best = np.lexsort((share, left - FALSE_COST * wrong, left > 0))[-1]
        if left[best] < support:
            break
        markers[counted["feature"][best]] = float(share[best])
        rest = ~np.isin(text, text[feature == best])
        text, feature = text[rest], feature[rest]
    return markers


def with_toxicity(documents: DataFrame, counts: np.ndarray, markers: dict[str, float], text: str = "text") -> DataFrame:
    """``documents`` with ``score``: the highest share among a text's features, or the base rate."""
    shared = documents.sparkSession.sparkContext.broadcast((counts, markers))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts, markers = shared.value
        restorer, known = Restorer(counts), markers.keys()
        for texts in batches:
            yield pd.Series([max((markers[f] for f in restorer.features(t) & known), default=min(markers[""], 0.49)) for t in texts.fillna("")])

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return documents.withColumn("score", F.pandas_udf(score, "double")(F.col(text).cast("string")))
