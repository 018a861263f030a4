"""Small helpers that the text operators share.

A *word* is a run of characters other than space and the ASCII controls tab
to carriage return, which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for evaluation (false when its id is null)."""
    return F.coalesce(id_fold(doc_id, folds) == fold, F.lit(False))


def id_fold(doc_id: str, folds: int) -> Column:
    """``crc32`` of the id written as text, modulo ``folds``; null when the id is null."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array and ``n + 1`` offsets; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` units together; a longer text is a block of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def char_grams(texts: list[str], orders: tuple[int, ...], slots: int, block: int = 1 << 17) -> Iterator[tuple[int, int, dict[int, np.ndarray], dict[int, np.ndarray]]]:
    """Hash slots of the character n-grams of lower-cased texts, block by block.

    Yields the range of texts, and by order the slot of each n-gram and its
    text within the range. Texts get a blank on both sides; empty ones have
    no n-grams.
    """
    texts = [f" {t.lower()} " if t else "" for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    for i, j in blocks(offsets, block):
        codes = np.frombuffer("".join(texts[i:j]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(j - i), np.diff(offsets[i : j + 1]))
        slot, of = {}, {}
        for n in orders:
            m = max(len(codes) - n + 1, 0)
            h = np.full(m, n, np.uint64)
            for k in range(n):
                h = (h ^ codes[k : k + m]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(32)
            inside = owner[:m] == owner[n - 1 :] if m else np.zeros(0, bool)
            slot[n], of[n] = (h % np.uint64(slots)).astype(np.int64)[inside], owner[:m][inside]
        yield i, j, slot, of


def gram_slot(gram: str, slots: int) -> int:
    """The slot of one n-gram, as ``char_grams`` gives it."""
    h = len(gram)
    for c in gram:
        h = ((h ^ ord(c)) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        h ^= h >> 32
    return h % slots
