"""Streaming jobs over a landing folder of text files.

Each job is a batch transformation plus a way to keep its result: per-batch
outputs written under the batch id (stateless jobs), or a keyed totals
table that a stateful aggregation keeps current (running totals). The
streams come from ``dualmode.sources.text.stream_text_lines``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.operators.counts import distinct_pass_values, filter_threshold
from dualmode.operators.files import per_file_counts
from dualmode.operators.parse import classify_lines, valid_records
from dualmode.sources.keyed import SnapshotTable
from dualmode.sources.sinks import emit_rows, write_batch_lines
from dualmode.streaming.runner import AVAILABLE_NOW, batch_writer, run_as_stream, run_together, start_stream, write_batch

#: Rows of the per-batch key counts.
FILE_KEY_COUNTS_SCHEMA = "file string, key string, cnt bigint"


def passing_records(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The passing lines of a table or stream: ``file, key``."""
    return filter_threshold(valid_records(lines), threshold).select("file", "key")


def count_by_file_and_key(records: DataFrame) -> DataFrame:
    """Records per source file and key: ``file, key, cnt``."""
    return records.groupBy("file", "key").agg(F.count(F.lit(1)).alias("cnt"))


def file_key_counts(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Passing lines per source file and key: ``file, key, cnt``.

    Written for a table of lines; on a stream it runs on each micro-batch
    alone, so counts never carry over from one batch to the next.
    """
    return count_by_file_and_key(passing_records(lines, threshold))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Lines read per source file: ``file, n_lines``."""
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))


def file_key_distinct_values(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct passing values per source file and key: ``file, key, n_vals``."""
    return distinct_pass_values(valid_records(lines), threshold, by=["file"])


def start_per_batch_key_counts(
    lines_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    trigger: str | None = AVAILABLE_NOW,
    emit: Callable[[int, Iterable[str]], None] | None = None,
    lines_dir: str | None = None,
) -> StreamingQuery:
    """Count passing lines per file and key in each micro-batch, with no carry-over.

    Each batch's rows go to ``out_dir/batch_id=<n>`` (replaced on a retry)
    and are emitted as tuple-text lines by the executors that hold them:
    ``emit(batch_id, lines)`` is called once per partition (printing is the
    default). With ``lines_dir``, the lines are written there under the batch id
    instead.

    Lines are parsed on the stream: its plan is made once, that of a micro-batch each time.
    """
    handler = per_batch_key_counts_handler(out_dir, emit=emit, lines_dir=lines_dir)
    return start_stream(passing_records(lines_stream, threshold), handler, checkpoint, trigger=trigger)


def per_batch_key_counts_handler(
    out_dir: str,
    *,
    emit: Callable[[int, Iterable[str]], None] | None = None,
    lines_dir: str | None = None,
):
    """The micro-batch handler of ``start_per_batch_key_counts``, for a stream of ``passing_records``."""

    def emit_batch(result: DataFrame, batch_id: int) -> None:
        if lines_dir is not None:
            write_batch_lines(result.select("key", "cnt"), lines_dir, batch_id)
        elif emit is None:
            emit_rows(result.select("key", "cnt"))
        else:
            emit_rows(result.select("key", "cnt"), functools.partial(emit, batch_id))

    return batch_writer(count_by_file_and_key, out_dir, emit_batch)


def start_lines_capture(lines_stream: DataFrame, out_dir: str, checkpoint: str, *, trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Keep every streamed line (``file, line_no, line``) under its batch id."""
    return run_as_stream(lambda b: b.select("file", "line_no", "line"), lines_stream, out_dir, checkpoint, trigger=trigger)


def start_file_line_counts(lines_stream: DataFrame, out_dir: str, checkpoint: str, *, trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Record, per micro-batch, each file read and its number of lines."""
    return run_as_stream(file_line_counts, lines_stream, out_dir, checkpoint, trigger=trigger)


def start_per_file_audit(
    lines_stream: DataFrame,
    audit_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    trigger: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Per micro-batch, append each file's audit row and quarantine its invalid lines.

    Both outputs are written under the batch id with overwrite, so a retried
    batch leaves no duplicates. Lines are classified on the stream, and a batch
    is kept in memory for the two writes.
    """

    def handler(classified: DataFrame, batch_id: int) -> None:
        run_together(
            classified,
            lambda lines: write_batch(per_file_counts(lines, threshold, "file"), audit_dir, batch_id),
            lambda lines: write_batch(
                lines.where(~F.col("valid")).select("file", "line_no", "line", "reason"),
                quarantine_dir,
                batch_id,
            ),
        )

    return start_stream(classify_lines(lines_stream), handler, checkpoint, trigger=trigger)


def start_running_totals(
    lines_stream: DataFrame,
    totals_root: str,
    checkpoint: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    trigger: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep cumulative passing counts per key across micro-batches and restarts.

    The per-key counts are streaming state kept in the checkpoint; after
    each batch the keys it changed replace their rows in the totals table at
    ``totals_root`` (see ``SnapshotTable``). Read the totals with
    ``read_running_totals``.
    """
    counts = filter_threshold(valid_records(lines_stream), threshold).groupBy("key").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return start_keyed_table(counts, totals_root, ["key"], checkpoint, trigger=trigger)


def start_keyed_table(
    aggregated: DataFrame,
    table_root: str,
    keys: list[str],
    checkpoint: str,
    *,
    trigger: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep a keyed table equal to a streaming aggregation's current result.

    The aggregation runs in update mode, so each batch hands over only the
    keys it changed; those replace their rows in the table.
    """
    spark = aggregated.sparkSession
    table = SnapshotTable(spark, table_root, keys)

    def handler(updates: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch_id, updates)

    return start_stream(aggregated, handler, checkpoint, trigger=trigger, output_mode="update")


def read_keyed_table(spark, table_root: str, keys: list[str], schema: str) -> DataFrame:
    """The current rows of a table kept by ``start_keyed_table`` (empty if none yet)."""
    current = SnapshotTable(spark, table_root, keys).read()
    return current if current is not None else spark.createDataFrame([], schema)


def read_running_totals(spark, totals_root: str) -> DataFrame:
    """Current per-key totals kept by ``start_running_totals``: ``key, cnt``."""
    return read_keyed_table(spark, totals_root, ["key"], "key string, cnt bigint")
