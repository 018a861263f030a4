"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled document, one matrix of
languages by hash slots per task, summed by Spark. The matrix of log
probabilities has ``SLOTS`` columns and one row per language, whatever the
corpus size, so it is broadcast and each task scores its documents in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dualmode.llm.text import char_grams

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
SLOTS = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, their log priors and log probabilities per hash slot."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _gram_slots(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The slots of all n-grams of a range of texts, and each one's text within the range."""
    for i, j, slot, owner in char_grams(texts, ORDERS, SLOTS):
        yield i, j, np.concatenate(list(slot.values())), np.concatenate(list(owner.values()))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS, np.int64))
    documents: dict[str, int] = defaultdict(int)
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for i, j, slots, owner in _gram_slots(batch["text"].to_pylist()):
            names, code = np.unique(langs[i:j].astype(str), return_inverse=True)
            for k, name in enumerate(names):
                counts[name] += np.bincount(slots[code[owner] == k], minlength=SLOTS)
        for name in langs:
            documents[name] += 1
    for name, n in documents.items():
        used = np.flatnonzero(counts[name])
        yield pa.RecordBatch.from_pydict(
            {
                "lang": [name] * (len(used) + 1),
                "slot": pa.array(np.append(used, -1), pa.int32()),
                "n": pa.array(np.append(counts[name][used], n), pa.int64()),
            }
        )


def train_language_model(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count every labelled document; rows without a text or a language teach nothing."""
    labelled = documents.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    rows = (
        labelled.mapInArrow(_count_slots, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), SLOTS + 1))
    counts[rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int), rows["slot"].to_numpy(int)] = rows["n"]
    grams, docs = counts[:, :SLOTS] + 0.5, counts[:, SLOTS]
    return LanguageModel(
        languages,
        np.log(np.maximum(docs, 1) / max(docs.sum(), 1)),
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_language(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability.

    A text that is null or has no letter is ``und`` with probability 0, and
    so is every text when the model knows no language.
    """
    names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, score
    for i, j, slots, owner in _gram_slots([t if t and any(map(str.isalpha, t)) else "" for t in texts]):
        logs = np.stack([np.bincount(owner, row[slots], minlength=j - i) for row in model.log_prob], axis=1) + model.log_prior
        best = logs.argmax(axis=1)
        share = 1 / np.exp(np.minimum(logs - logs.max(axis=1, keepdims=True), 0)).sum(axis=1)
        for k in np.unique(owner):
            names[i + k], score[i + k] = model.languages[best[k]], share[k]
    return names, score


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with a column ``language``: a struct of ``lang`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_prior, model.log_prob))

    @F.pandas_udf("lang string, score double")
    def predict(column):
        import pandas as pd

        names, score = identify_language(column.tolist(), LanguageModel(*shared.value))
        return pd.DataFrame({"lang": names, "score": score})

    return documents.withColumn("language", predict(F.col(text).cast("string")))


def is_known_language(language: Column, min_score: float = 0.5) -> Column:
    """Whether a prediction names a language with at least the given probability."""
    return (language["lang"] != UNDETERMINED) & (language["score"] >= min_score)
