"""Quality rules, and line labelling with a linear-chain conditional random field.

A document first has to pass rules on its words. The lines of the others are
marked content or boilerplate together: the random field weighs features of
each line and how states follow one another, and the Viterbi algorithm finds
the likeliest sequence. A document stays when enough of its words are in
content lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 50, 50
WINDOW = 3
#: Upper ends of the ranges into which the shares of a line are sorted.
RANGES = np.array([0.02, 0.1, 0.3, 0.6])
SHARES = ("symbols", "capitals", "digits", "repeated words", "ends of sentences")
FEATURES = 1 + (len(RANGES) + 1) * len(SHARES) + 4
TRAINING_LINES = 40


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines with a word, and words in repeated windows of three."""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeated = 0
    if len(words) > WINDOW:
        windows = list(zip(*(words[k:] for k in range(WINDOW))))
        counts = Counter(windows)
        if len(counts) < len(windows):
            end = 0  # words before it are counted
            for i, window in enumerate(windows):
                if counts[window] > 1:
                    repeated += i + WINDOW - max(i, end)
                    end = i + WINDOW
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word: its features (0 or 1), and its number of words."""
    seen: set[str] = set()
    shares, sizes, flags = [], [], []
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        letters = sum(map(str.isalpha, line)) or 1
        n = len(words)
        shares.append(
            (
                sum(map(line.count, SYMBOLS)) / n,
                sum(map(str.isupper, line)) / letters,
                sum(map(str.isdigit, line)) / len(line),
                1 - len(set(words)) / n if n > 4 else 0.0,
                sum(map(line.count, ".!?")) / n,
            )
        )
        flags.append((line in seen, n < 4, n > 40, line.rstrip()[-1] in ".!?"))
        seen.add(line)
        sizes.append(n)
    if not sizes:
        return np.zeros((0, FEATURES)), np.zeros(0)
    place = np.searchsorted(RANGES, np.array(shares)) + np.arange(len(SHARES)) * (len(RANGES) + 1) + 1
    out = np.zeros((len(sizes), FEATURES))
    out[:, 0] = 1
    np.put_along_axis(out, place, 1, axis=1)
    out[:, -4:] = flags
    return out, np.array(sizes, float)


def train_field(sample: DataFrame, steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features for a line being content, and of each state (row) before each other.

    ``sample`` has ``text`` and ``good``, the label that all lines of a
    document take. It is collected; its size is the caller's bound. A long
    text teaches in runs of ``TRAINING_LINES`` lines. The likelihood of the labels rises by
    gradient steps over forward and backward sums.
    """
    texts = [(line_features(t or "")[0], bool(g)) for t, g in sample.select("text", "good").toPandas().itertuples(index=False)]
    rows = [(x[a : a + TRAINING_LINES], g, len(x)) for x, g in texts for a in range(0, len(x), TRAINING_LINES)]
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    if not rows:
        return weights, moves
    lengths, whole = np.array([(len(x), n) for x, _, n in rows]).T
    x = np.zeros((len(rows), lengths.max(), FEATURES))
    for k, (lines, _, _) in enumerate(rows):
        x[k, : len(lines)] = lines
    live = np.arange(lengths.max()) < lengths[:, None]
    good = np.array([g for _, g, _ in rows])
    n_good, n_bad = (sum(len(x) > 0 and g == label for x, g in texts) for label in (True, False))
    # Both labels weigh the same in total.
    share = np.where(good, 0.5 / max(n_good, 1), 0.5 / max(n_bad, 1)) / whole
    label = np.stack([~good, good], axis=1).astype(float)
    for _ in range(steps):
        emit = np.stack([np.zeros(live.shape), x @ weights], axis=2)
        emit -= emit.max(axis=2, keepdims=True)
        emit, move = np.where(live[..., None], np.exp(emit), 1.0), np.exp(moves - moves.max())
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, emit.shape[1]):
            step = np.where(live[:, t, None], (ahead[:, t - 1] @ move) * emit[:, t], ahead[:, t - 1])
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(emit.shape[1] - 2, -1, -1):
            step = np.where(live[:, t + 1, None], (back[:, t + 1] * emit[:, t + 1]) @ move.T, 1.0)
            back[:, t] = step / step.sum(axis=1, keepdims=True)
        state = ahead * back
        state /= state.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (emit[:, 1:] * back[:, 1:])[:, :, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        weights += rate * (np.einsum("k,kt,ktf->f", share, np.where(live, label[:, None, 1] - state[..., 1], 0), x) - decay * weights)
        wanted = label[:, None, :, None] * label[:, None, None, :]
        moves += rate * (np.einsum("k,kt,ktab->ab", share, live[:, 1:].astype(float), wanted - pair) - decay * moves)
    return weights, moves


def content_share(text: str, weights: np.ndarray, moves: np.ndarray) -> float:
    """The share of words that stand in lines decoded as content; 0 without words."""
    features, sizes = line_features(text)
    if not len(sizes):
        return 0.0
    scores = (features @ weights).tolist()
    (bb, bc), (cb, cc) = moves.tolist()
    boiler, content, back = 0.0, scores[0], []
    for score in scores[1:]:
        back.append((boiler + bb < content + cb, boiler + bc < content + cc))
        boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc) + score
    state = content >= boiler
    states = [state]
    for choice in reversed(back):
        state = choice[state]
        states.append(state)
    return float(sizes[np.array(states[::-1], bool)].sum() / sizes.sum())


def with_quality(documents: DataFrame, field: tuple[np.ndarray, np.ndarray], text: str = "text", min_content: float = 0.5) -> DataFrame:
    """``documents`` with a struct ``quality`` of the counts, ``base_failed``, ``content`` and ``kept``.

    A null text has no words. ``base_failed`` marks fewer than 50 words, or
    more than half of them in repeated windows; such documents are not kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content", "kept"]
    kinds = ["long"] * 5 + ["boolean", "double", "boolean"]

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts.fillna(""):
                counts = text_counts(t)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED * counts[0]
                content = content_share(t, *shared.value)
                rows.append((*counts, failed, content, not failed and content >= min_content))
            yield pd.DataFrame(rows, columns=names)

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    kind = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return documents.withColumn("quality", F.pandas_udf(judge, kind)(F.col(text).cast("string")))
