"""Short codes for vectors: each vector is cut into parts, each part is replaced by the nearest entry of a codebook.

The codebooks are refined in rounds by Lloyd's method on whole numbers, so that
results don't depend on the order of additions. Every part keeps its entry and the
exact distance to it. If that entry stayed where it was, no other resting entry can
have come closer, and the part is compared only with the entries that moved. Parts
whose entry moved are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dualmode.llm.stored import stored

#: Larger components count as this, which keeps distances within 64 bits.
LARGEST = 2**26
#: Vectors compared at a time.
ROWS = 1 << 13


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]``, and which of them moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers in order, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each part, the first of equally near ones, and its squared distance."""
    distance = np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best]


def reassign(vectors: np.ndarray, code: np.ndarray, distance: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """New codes and distances of ``vectors[row, part]``, given those from before the last move."""
    code, distance = code.copy(), distance.copy()
    for p, (entries, moved) in enumerate(zip(books.entries, books.moved)):
        resting = ~moved[code[:, p]]
        again = np.flatnonzero(~resting)
        code[again, p], distance[again, p] = nearest(vectors[again, p], entries)
        rows = np.flatnonzero(resting)
        if moved.any() and len(rows):
            best, d = nearest(vectors[rows, p], entries[moved])
            best = np.flatnonzero(moved)[best]
            closer = (d < distance[rows, p]) | (d == distance[rows, p]) & (best < code[rows, p])
            code[rows[closer], p], distance[rows[closer], p] = best[closer], d[closer]
    return code, distance


def _matrix(column: pa.Array, dtype: str, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), parts, -1).astype(np.int64)


def _binary(rows: np.ndarray, dtype: str) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows, dtype)], pa.binary())


def _whole_numbers(scale: int, parts: int):
    """Turn finite vectors into whole numbers, padded by zeros to equal parts; others go."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = [], []
            for i, vector in enumerate(batch["vector"]):
                values = np.array(vector.as_py() or [np.nan], np.float64)
                if np.isfinite(values).all():
                    values = np.clip(np.floor(np.clip(values, -LARGEST, LARGEST) * scale), -LARGEST, LARGEST)
                    kept.append(i)
                    whole.append(np.pad(values, (0, -len(values) % parts)).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(kept, pa.int64())), pa.array(whole, pa.binary())], ["row", "whole"])

    return convert


def _assign(books: Codebooks):
    parts = len(books.entries)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, len(whole), ROWS)):
                vectors = _matrix(batch["whole"], "<i4", parts)
                if "code" in batch.schema.names:
                    code, distance = (_matrix(batch[c], t, parts)[:, :, 0] for c, t in (("code", "u1"), ("distance", "<i8")))
                else:
                    code = distance = np.zeros(vectors.shape[:2], np.int64)
                code, distance = reassign(vectors, code, distance, books)
                columns = [batch["row"], batch["whole"], _binary(code, "u1"), _binary(distance, "<i8"), pa.array(distance.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "whole", "code", "distance", "error"])

    return assign


def _add_up(parts: int, entries: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = None, np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors, code = _matrix(batch["whole"], "<i4", parts), _matrix(batch["code"], "u1", parts)[:, :, 0]
            sums = np.zeros((parts, entries, vectors.shape[2]), np.int64) if sums is None else sums
            for p in range(parts):
                np.add.at(sums[p], code[:, p], vectors[:, p])
                counts[p] += np.bincount(code[:, p], minlength=entries)
        if sums is not None:
            p, e = np.nonzero(counts)
            columns = [pa.array(p), pa.array(e), pa.array(counts[p, e]), pa.array(list(sums[p, e]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    return add_up


def _moved(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """Every used entry goes to the mean of its parts, rounded down. One number per component reaches the driver."""
    parts, size = books.entries.shape[:2]
    totals = (
        assigned.select("whole", "code")
        .mapInArrow(_add_up(parts, size), "part long, entry long, n long, sums array<long>")
        .select("part", "entry", "n", F.posexplode("sums").alias("at", "sum"))
        .groupBy("part", "entry", "at")
        .agg(F.sum(F.col("sum").cast("decimal(20,0)")).alias("sum"), F.sum("n").alias("n"))
    )
    entries = books.entries.copy()
    for r in totals.collect():
        entries[r["part"], r["entry"], r["at"]] = int(r["sum"]) // r["n"]
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def with_codes(vectors: DataFrame, vector: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks | None]:
    """``row, code, error`` for each usable vector, and the codebooks (None without vectors).

    ``row`` holds the columns of ``vectors``, whatever their names, less the
    vector itself. ``code`` has one byte for each part, at most 256 ``entries``;
    ``error`` is the squared distance between the vector and its code, in units
    of ``1 / scale``. Each codebook starts from the vectors that come first by
    ``order`` (nulls last). Vectors that are null or empty, have null or infinite
    components or another length than the first one are left out.
    """
    rest = [c for c in vectors.columns if c != vector]
    chosen = vectors.select(F.struct(*rest).alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    fields = [T.StructField("row", chosen.schema["row"].dataType), T.StructField("whole", T.BinaryType())]
    whole = chosen.where("NOT exists(vector, x -> x IS NULL)").mapInArrow(_whole_numbers(scale, parts), T.StructType(fields))
    whole = stored(whole, "whole-vectors")
    by = [F.col("row")[order].asc_nulls_last(), F.col("whole")]
    first = whole.orderBy(*by).first()
    fields += [T.StructField(c, t) for c, t in (("code", T.BinaryType()), ("distance", T.BinaryType()), ("error", T.LongType()))]
    if first is None:
        return vectors.sparkSession.createDataFrame([], T.StructType(fields)).select("row", "code", "error"), None
    whole = whole.where(F.octet_length("whole") == len(first["whole"]))
    start = np.stack([np.frombuffer(r["whole"], "<i4").reshape(parts, -1) for r in whole.orderBy(*by).limit(entries).collect()], axis=1).astype(np.int64)
    books, state = Codebooks(start, np.ones(start.shape[:2], bool)), whole
    for _ in range(rounds):
        # A lost partition is computed again from the stored vectors.
        assigned = state.mapInArrow(_assign(books), T.StructType(fields)).persist()
        books = _moved(assigned, books)
        if state is not whole:
            state.unpersist()
        state = assigned
    coded = stored(state.mapInArrow(_assign(books), T.StructType(fields)).select("row", "code", "error"), "vector-codes")
    if state is not whole:
        state.unpersist()
    return coded, books
