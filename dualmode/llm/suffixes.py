"""Removal of byte strings that already occurred earlier in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further left in the same one.

Only suffixes that can repeat are indexed. The smallest hash among the
16-byte grams of a window of ``length`` bytes is its *anchor*: equal windows
have equal anchors. Neighbouring windows with the same anchor form a region,
a fiftieth of all positions. Spark counts the anchors; a region whose anchor
occurs once repeats nothing, and one that a smaller id has too repeats as a
whole. The suffixes of the remaining regions are dealt out by anchor. Each task takes them in document order, batch by batch: a
batch gets a suffix array (sorted by a 64-bit hash of the first ``length``
bytes), which is matched against a logarithmic family of earlier arrays and
then joins it; arrays of like size merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dualmode.llm.text import blocks, utf8_bytes

Batches = Iterator[pa.RecordBatch]

GRAM = 16
BLOCK_BYTES = 1 << 17
#: Regions under one anchor from which their windows are dealt out singly, by content.
CROWD = 4096
#: In place of the number of regions to compare: a smaller id has the region, or its anchor has no other.
OLD, ALONE = -2, -1
LAST_ID = (1 << 63) - 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _B
    return h ^ (h >> np.uint64(29))


class Regions(NamedTuple):
    """Windows of some texts (``at``: byte position, ``key``: hash of the window) and their regions.

    ``first`` has each region's first window, ``anchor`` its anchor, ``owner``
    its text and ``loops`` whether its anchor stands in it more than once.
    """

    at: np.ndarray
    key: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray
    loops: np.ndarray


def window_keys(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position the hash of the next ``length`` bytes, and of the next ``GRAM`` bytes."""
    n = max(len(data) - length + 1, 0)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    h, step = (data.astype(np.uint64) + np.uint64(1)) * _A, 1
    while 2 * step <= length:
        h = h[:-step] * _B + h[step:]
        h ^= h >> np.uint64(31)
        step *= 2
        if step == GRAM:
            grams = _mix(h)
    return _mix(h[:n] * _A + h[length - step : length - step + n]), grams


def regions(data: np.ndarray, offsets: np.ndarray, length: int) -> Regions:
    """The regions of neighbouring texts that lie in ``data`` one after another."""
    key, gram = window_keys(data, length)
    n = len(key)
    if not n:
        none = np.zeros(0, np.int64)
        return Regions(none, key, none, key, none, none.astype(bool))
    span, low, step = length - GRAM + 1, gram, 1
    while 2 * step <= span:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:n], low[span - step : span - step + n])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(owner[:n] == owner[length - 1 :])
    anchor, owner = low[at], owner[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    # A window that starts with its anchor, followed by one with the same anchor: it stands there twice.
    again = np.zeros(len(at), bool)
    again[:-1] = (gram[at[:-1]] == anchor[:-1]) & ~new[1:]
    loops = np.logical_or.reduceat(again, first) if len(first) else np.zeros(0, bool)
    return Regions(at, key[at], first, anchor[first], owner[first], loops)


def _segments(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Ranges of texts with the byte ranges to scan for them.

    Short texts share one range. A long text has several, overlapping so that
    each window lies whole in exactly one.
    """
    for i, j in blocks(offsets, BLOCK_BYTES):
        a, b = int(offsets[i]), int(offsets[j])
        yield i, j, [(s, min(s + BLOCK_BYTES + length - 1, b)) for s in range(a, max(b - length + 1, a + 1), BLOCK_BYTES)] if j == i + 1 else [(a, b)]


def _regions_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, list[tuple[int, Regions]]]]:
    for i, j, parts in _segments(offsets, length):
        found = []
        for a, b in parts:
            r = regions(data[a:b], np.clip(offsets[i : j + 1], a, b) - a, length)
            if len(r.first):
                found.append((a, r))
        if found:
            yield i, j, found


def _digests(r: Regions) -> np.ndarray:
    """A hash of each region's windows, which tells different regions under one anchor apart."""
    return np.add.reduceat(r.key, r.first)


def _region_rows(length: int) -> Callable[[Batches], Batches]:
    """``anchor, digest, id, doc_key`` of a text's regions, twice for those that repeat in it or themselves."""

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            ids, keys = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "doc_key"))
            for i, _, found in _regions_of(data, offsets, length):
                for _, r in found:
                    digest = _digests(r)
                    order = np.lexsort((digest, r.anchor, r.owner))
                    anchor, digest, owner = r.anchor[order], digest[order], r.owner[order]
                    new = np.ones(len(order), bool)
                    new[1:] = (digest[1:] != digest[:-1]) | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                    first = np.flatnonzero(new)
                    twice = (np.diff(np.append(first, len(order))) > 1) | np.logical_or.reduceat(r.loops[order], first)
                    at = np.append(first, first[twice])
                    columns = anchor[at].view(np.int64), digest[at].view(np.int64), ids[i + owner[at]], keys[i + owner[at]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "id", "doc_key"])

    return rows


def _cover(owner: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of the byte runs covered by windows, given in order of owner and position."""
    if not len(at):
        return owner, at, at
    cut = np.flatnonzero((owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + length)) + 1
    a, b = np.append(0, cut), np.append(cut, len(at)) - 1
    return owner[a], at[a], at[b] + length


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """``data[start : start + size]`` for each row, as one Arrow column."""
    offsets = np.append(0, np.cumsum(size))
    index = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[index])]
    ).cast(pa.binary())


PIECES = "route long, id long, doc_key long, start long, stop long, piece binary"


def _piece_batch(*columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
    n = len(columns[0])
    arrays = [pa.nulls(n, pa.binary()) if c is None else c if isinstance(c, pa.Array) else pa.array(np.asarray(c, np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in PIECES.split(", ")])


def _open_pieces(length: int, doc_id: str) -> Callable[[Batches], Batches]:
    """Byte runs that a document's recurring anchors settle, and the pieces of text left to compare.

    Settled are windows seen further left in the document and regions that a
    smaller id has too. Where other regions share the anchor, only the smallest
    id with a region hands on its text: it stands for all later copies.
    """

    def pieces(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            ids = batch["row"].field(doc_id).cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)
            doc_keys = batch["doc_key"].to_numpy(zero_copy_only=False)
            marks = batch["marks"]
            marked = np.repeat(np.arange(len(ids)), np.diff(marks.offsets.to_numpy()))
            name, crowd = (marks.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("name", "crowd"))
            mark_key = name.view(np.uint64) + marked.astype(np.uint64) * _A
            order = np.argsort(mark_key)
            mark_key, crowd = mark_key[order], crowd[order]
            for i, _, found in _regions_of(data, offsets, length):
                windows = []
                for base, r in found:
                    text = i + r.owner
                    wanted = (r.anchor ^ _digests(r)) + text.astype(np.uint64) * _A
                    mark = np.minimum(np.searchsorted(mark_key, wanted), len(mark_key) - 1)
                    count = np.diff(np.append(r.first, len(r.at)))
                    hit = np.flatnonzero(mark_key[mark] == wanted)
                    text, mark, count, start = text[hit], mark[hit], count[hit], r.first[hit]
                    at = np.arange(count.sum()) + np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count)
                    whole, old = crowd[mark] < 0, crowd[mark] == OLD
                    windows.append((np.repeat(text, count), base + r.at[at], r.key[at], np.repeat(old, count)))
                    route, begin = r.anchor[hit], base + r.at[start]
                    few = ~whole & (crowd[mark] < CROWD)
                    many = np.repeat(~whole & ~few, count)
                    for to, of, b, n in (
                        (route[few], text[few], begin[few], count[few]),
                        (r.key[at][many], np.repeat(text, count)[many], (base + r.at[at])[many], np.ones(many.sum(), np.int64)),
                    ):
                        yield _piece_batch(
                            to.view(np.int64), ids[of], doc_keys[of], b - offsets[of], b - offsets[of], _slices(data, b, n + length - 1)
                        )
                text, at, key, old = (np.concatenate(c) for c in zip(*windows))
                again = np.ones(len(key), bool)
                again[np.unique(key + text.astype(np.uint64) * _B, return_index=True)[1]] = False
                again |= old
                of, start, stop = _cover(text[again], at[again] - offsets[text[again]], length)
                yield _piece_batch(doc_keys[of], ids[of], doc_keys[of], start, stop, None)

    return pieces


class SuffixFamily:
    """Sorted suffix arrays of growing size, each with the smallest document id of every suffix."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def first_ids(self, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For a sorted suffix array, the smallest id among it and all levels."""
        for keys, owners in self.levels:
            at = np.minimum(np.searchsorted(keys, suffixes), len(keys) - 1)
            ids = np.where(keys[at] == suffixes, np.minimum(ids, owners[at]), ids)
        return ids

    def add(self, suffixes: np.ndarray, ids: np.ndarray) -> None:
        """Add a sorted array; levels no larger than what joins them merge into it."""
        while self.levels and len(self.levels[-1][0]) <= len(suffixes):
            keys, owners = self.levels.pop()
            keys, owners = np.append(keys, suffixes), np.append(owners, ids)
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            suffixes, ids = keys[new], owners[new]
        self.levels.append((suffixes, ids))


def _compare_pieces(length: int) -> Callable[[Batches], Batches]:
    """``doc_key, start, stop`` of the byte runs that a smaller id has too; pieces arrive in order of id."""

    def spans(batches: Batches) -> Batches:
        family = SuffixFamily()
        for batch in batches:
            ids, doc_keys, start, stop = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "doc_key", "start", "stop"))
            settled = batch["piece"].is_null().to_numpy(zero_copy_only=False)
            out = [(doc_keys[settled], start[settled], stop[settled])]
            data, offsets = utf8_bytes(batch["piece"])
            rows, ats, keys = [], [], []
            for i, j in blocks(offsets, BLOCK_BYTES):
                part = data[offsets[i] : offsets[j]]
                key = window_keys(part, length)[0]
                row = np.repeat(np.arange(i, j), np.diff(offsets[i : j + 1]))
                at = np.flatnonzero(row[: len(key)] == row[length - 1 :]) if len(key) else np.zeros(0, np.int64)
                rows.append(row[at])
                ats.append(at + offsets[i] - offsets[row[at]] + start[row[at]])
                keys.append(key[at])
            if rows:
                row, at, key = np.concatenate(rows), np.concatenate(ats), np.concatenate(keys)
                suffixes, index, inverse = np.unique(key, return_index=True, return_inverse=True)
                first = family.first_ids(suffixes, ids[row[index]])
                family.add(suffixes, first)
                old = first[inverse] < ids[row]
                piece, a, b = _cover(row[old], at[old], length)
                out.append((doc_keys[piece], a, b))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["doc_key", "start", "stop"])

    return spans


def repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``doc_key, row, text, spans`` for each document; spans are (start, stop) of repeated bytes, or null.

    ``row`` holds the other columns, whatever their names. A null id counts as
    the largest. Rows that share an id do not remove text from each other.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    body = F.col(text).cast("string")
    key = F.xxhash64(F.col(doc_id), F.coalesce(body, F.lit(""))).alias("doc_key")
    # Two joins below need the texts by document. They take the same columns, so Spark shuffles the texts once.
    rows = documents.select(key, F.struct(*(c for c in documents.columns if c != text)).alias("row"), body.alias("text"))
    long_enough = documents.select(key, F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id"), body.alias("text")).where(
        F.octet_length("text") >= length
    )
    # One shuffle by anchor tells which anchors recur and which regions a smaller id has too.
    same_anchor, same_region = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    marks = (
        long_enough.select("text", "id", "doc_key")
        .mapInArrow(_region_rows(length), "anchor long, digest long, id long, doc_key long")
        .select("*", F.count("*").over(same_anchor).alias("n"), (F.min("digest").over(same_anchor) == F.max("digest").over(same_anchor)).alias("alone"))
        .where("n > 1")
        .withColumn("old", F.min("id").over(same_region) < F.col("id"))
        .withColumn("open", F.count_if(~F.col("old")).over(same_anchor))
        .withColumn("crowd", F.when(F.col("old"), OLD).when(F.col("alone"), ALONE).otherwise(F.col("open")))
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct(F.col("anchor").bitwiseXOR(F.col("digest")).alias("name"), F.col("crowd").cast("long").alias("crowd"))).alias("marks"))
    )
    spans = (
        rows.join(marks, "doc_key")
        .mapInArrow(_open_pieces(length, doc_id), PIECES)
        .repartition("route")
        .sortWithinPartitions("id")
        .mapInArrow(_compare_pieces(length), "doc_key long, start long, stop long")
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return rows.join(spans, "doc_key", "left")


def _kept(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row the bytes of its text, and which of them stay."""
    data, offsets = utf8_bytes(batch["text"])
    ends, spans = batch["spans"].offsets.to_numpy(), batch["spans"].values
    start, stop = (spans.field(c).to_numpy(zero_copy_only=False) for c in ("start", "stop"))
    for k in range(len(batch)):
        part = slice(ends[k], ends[k + 1])
        change = np.zeros(offsets[k + 1] - offsets[k] + 1, np.int64)
        np.add.at(change, start[part], 1)
        np.add.at(change, stop[part], -1)
        yield data[offsets[k] : offsets[k + 1]], np.cumsum(change[:-1]) == 0


def removal_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``documents``.

    Null texts are empty. Spans are maximal runs of removed bytes; the hash
    is of the remaining bytes together.
    """

    def report(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for data, keep in _kept(batch):
                runs = np.count_nonzero(np.diff(keep, prepend=True) & ~keep) if len(data) else 0
                rows.append((len(data), int(len(data) - keep.sum()), int(runs), hashlib.sha256(data[keep].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["row"].field(doc_id), *(pa.array(c) for c in zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    kind = documents.schema[doc_id].dataType.simpleString()
    found = repeated_spans(documents.select(doc_id, text), doc_id, text, length)
    return found.mapInArrow(report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``documents`` with repeated bytes cut out of ``text``; a character that loses a byte goes whole.

    A text of which nothing remains becomes empty; its row stays, as do null texts.
    """

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            texts = []
            for (data, keep), known in zip(_kept(batch), batch["text"].is_valid().to_pylist()):
                if not keep.all():
                    char = np.cumsum((data & 0xC0) != 0x80) - 1
                    broken = np.zeros(char[-1] + 1, bool)
                    broken[char[~keep]] = True
                    data = data[~broken[char]]
                texts.append(data.tobytes().decode() if known else None)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    found = repeated_spans(documents, doc_id, text, length)
    shape = StructType([found.schema["row"], found.schema["text"]])
    return found.mapInArrow(cut, shape).select([F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
