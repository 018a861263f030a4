"""Byte-level BPE: texts to token ids by ranked merges, and back.

A vocabulary is a file of base64 tokens with their ranks, which are also the
ids. A split pattern cuts a text into pieces; the bytes of a piece are its
first parts, and the neighbouring parts whose joined bytes have the lowest
rank merge, leftmost first, until no pair has a rank. Each task encodes every
distinct word once, all new words of a batch together: one numpy round merges
one pair in each word. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

#: Characters with Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: No piece of the split pattern goes on past the end of a word. Letters and digits part from a closing
#: punctuation mark, so that fewer distinct words have to be encoded.
WORD = re.compile(rf"[{SPACE}]*+(?:[^\W_]++(?=[,.;:!?)])|[^{SPACE}]++)|[{SPACE}]++")
#: Characters encoded together, words that a task remembers before it starts anew, bytes of a long piece.
BLOCK_CHARS, MEMORY, LONG = 1 << 19, 1 << 17, 64
NO_RANK = np.int64(1 << 40)
SLICE_ROWS = 256


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file; every single byte has to be a token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path} lacks tokens for some single bytes")
    return ranks


class Encoder:
    """Encodes and decodes with one vocabulary, remembering the words that it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens, self.names = np.full((2, max(ranks.values()) + 1), None, object)  # bytes and decimals of each id
        for token, rank in ranks.items():
            self.tokens[rank], self.names[rank] = token, str(rank)
        self.whole = dict(zip(ranks, (np.int32(rank).tobytes() for rank in ranks.values())))
        self.split = regex.compile(SPLIT_PATTERN)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) <= BLOCK_CHARS):
                size += len(texts[stop])
                stop += 1
            words = [WORD.findall(t) for t in texts[start:stop]]
            if len(self.known) > MEMORY:
                self.known.clear()
            self._learn(list(set(chain.from_iterable(words)).difference(self.known)))
            for w in words:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32)
            start = stop

    def decode(self, ids: Sequence[int] | np.ndarray) -> bytes:
        """The bytes of the ids, joined."""
        return b"".join(self.tokens[np.asarray(ids, np.uint32)].tolist())

    def listed(self, ids: Sequence[int] | np.ndarray) -> str:
        """The ids as decimals joined by commas."""
        return ",".join(self.names[np.asarray(ids, np.uint32)].tolist())

    def _learn(self, words: list[str]) -> None:
        """Encode new words; most are one run of letters, so one piece."""
        single = [w for w in words if w[1:].isalpha() and (w[0] == " " or w[0].isalpha())]
        split = self.split.findall
        others = [(w, split(w)) for w in set(words).difference(single)]
        texts = single + list(set(chain.from_iterable(p for _, p in others)).difference(single))
        pieces = [text.encode() for text in texts]
        ids = list(map(self.whole.get, pieces))
        open_ones = [i for i, found in enumerate(ids) if found is None]
        short = [i for i in open_ones if len(pieces[i]) <= LONG]
        for i, merged in zip(short, self._merge([pieces[i] for i in short])):
            ids[i] = merged
        for i in open_ones:
            if len(pieces[i]) > LONG:
                ids[i] = self._merge_long(pieces[i])
        self.known.update(zip(single, ids))
        if others:
            of = dict(zip(texts, ids))
            self.known.update((word, b"".join(map(of.__getitem__, parts))) for word, parts in others)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joined bytes, or NO_RANK."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_RANK) if len(self.pairs) else np.full(len(left), NO_RANK)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge all pieces at once, one pair of each in a round; each piece's ids as bytes of int32."""
        part = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(part), NO_RANK)
        rank[:-1] = np.where(of[:-1] == of[1:], self._rank(part[:-1], part[1:]), NO_RANK)
        done = [(of[:0], part[:0])]
        while len(part):
            start = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            size = np.diff(np.append(start, len(of)))
            low = np.minimum.reduceat(rank, start)
            stay = np.repeat(low < NO_RANK, size)
            done.append((of[~stay], part[~stay]))
            part, of, rank, size, low = part[stay], of[stay], rank[stay], size[low < NO_RANK], low[low < NO_RANK]
            if not len(part):
                break
            at = np.flatnonzero(rank == np.repeat(low, size))
            at = at[np.append(True, of[at[1:]] != of[at[:-1]])]
            part[at] = low
            keep = np.ones(len(part), bool)
            keep[at + 1] = False
            part, of, rank = part[keep], of[keep], rank[keep]
            at -= np.arange(len(at))
            for i in (at[at > 0] - 1, at):
                j = np.minimum(i + 1, len(part) - 1)
                rank[i] = np.where((of[i] == of[j]) & (i != j), self._rank(part[i], part[j]), NO_RANK)
        of, part = (np.concatenate(c) for c in zip(*done))
        ids = part[np.argsort(of, kind="stable")].astype(np.int32).tobytes()
        ends = np.append(0, 4 * np.cumsum(np.bincount(of, minlength=len(pieces)))).tolist()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges with a heap of pairs, so that a long piece takes n log n steps."""
        n, ranks = len(piece), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at an index
        heap = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, i, j, stop = heappop(heap)
            if end[i] != j or end[j] != stop:
                continue  # one of the two parts has merged since
            end[i], end[j] = stop, -1
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i : end[stop]])) is not None:
                    heappush(heap, (rank, i, stop, end[stop]))
            if before[i] >= 0 and (rank := ranks.get(piece[before[i] : stop])) is not None:
                heappush(heap, (rank, before[i], i, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return np.array(ids, np.int32).tobytes()


def _with_encoder(spark: SparkSession, ranks_path: str, kind: str, row: Callable[[Encoder, np.ndarray], object]) -> Callable[[Column], Column]:
    """A column function that encodes texts (null: empty) and maps each one's ids with ``row``."""
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))

    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for texts in batches:
            yield pd.Series([row(encoder, ids) for ids in encoder.encode(texts.fillna("").tolist())], dtype=object)

    column.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return lambda text: F.pandas_udf(column, kind)(text.cast("string"))


def with_token_ids(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``documents`` with the token ids of ``text`` in its place, as ``token_ids``; a null text has none.

    Ids leave a task a few rows at a time, so they never pile up in its memory.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    others = [c for c in documents.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = list(encoder.encode([t or "" for t in part[text].to_pylist()]))
                ends = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), column], [*others, "token_ids"])

    kept = documents.select(*others, F.col(text).cast("string").alias(text))
    shape = StructType([kept.schema[c] for c in others]).add("token_ids", ArrayType(IntegerType()))
    return kept.mapInArrow(encode, shape)


def token_count(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens."""
    return _with_encoder(spark, ranks_path, "long", lambda _, ids: len(ids))


def round_trip_digest(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A function from a text column to ``count,ids,decoded``: the number of tokens and two SHA-256 digests.

    The first is of the ids as decimals joined by commas, the second of the
    bytes that they decode to.
    """

    def digest(encoder: Encoder, ids: np.ndarray) -> str:
        names, decoded = encoder.listed(ids).encode(), encoder.decode(ids)
        return f"{len(ids)},{hashlib.sha256(names).hexdigest()},{hashlib.sha256(decoded).hexdigest()}"

    return _with_encoder(spark, ranks_path, "string", digest)
