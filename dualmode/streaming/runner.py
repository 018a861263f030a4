"""Running batch transformations on streams.

A transformation is a plain ``DataFrame -> DataFrame`` function; the same
function runs on a table and, through ``run_as_stream``, on every
micro-batch of a stream. Each micro-batch's result is written under its
batch id with overwrite, so a batch that Spark replays after a failure
replaces its own output instead of adding to it; the stream's checkpoint
records which files were read and which batches were committed.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dualmode.sources.fs import is_local, path_exists

AVAILABLE_NOW = "available_now"

BatchHandler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]


LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _log_writer(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Let a stream that starts meanwhile write its logs and state in the cheaper way if they are on a local disk.

    There, Spark's default way starts several processes for each file unless Hadoop's
    native library is installed. The files are the same. A session's own choice stays,
    as does the default on any other storage, where it keeps two writers apart.
    """
    known = isinstance(functools.reduce(getattr, LOCAL_LOG_WRITER.split("."), spark.sparkContext._jvm), JavaClass)
    if not known or spark.conf.get(LOG_WRITER, None) is not None or not is_local(spark, checkpoint):
        yield
        return
    spark.conf.set(LOG_WRITER, LOCAL_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER)


def _with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    *,
    trigger: str | None = AVAILABLE_NOW,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, batch_id)`` called on each micro-batch.

    ``trigger`` is ``"available_now"`` (process what is there, then stop),
    a processing-time interval such as ``"5 seconds"`` (run until stopped),
    or None for back-to-back micro-batches.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    with _log_writer(stream.sparkSession, checkpoint):
        return _with_trigger(writer, trigger).start()


def await_stream(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for ``query`` to end; a failed batch is raised here to the caller.

    If it is still running after ``timeout_s`` seconds it is stopped and a
    ``TimeoutError`` is raised.
    """
    if timeout_s is None:
        query.awaitTermination()
        return
    if not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s}s")


def batch_dir(out_dir: str, batch_id: int) -> str:
    """The folder that holds one micro-batch's output."""
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_dir(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None, *, as_declared: bool = False) -> DataFrame:
    """All per-batch outputs under ``out_dir`` with their ``batch_id`` (BIGINT).

    ``schema`` (a DDL string of the batch rows) gives the empty result when
    no batch has written anything yet. ``as_declared`` takes the written files to
    have exactly that schema, which saves a look into them.
    """
    if not path_exists(spark, out_dir):
        if schema is None:
            raise FileNotFoundError(out_dir)
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    df = (spark.read.schema(schema) if as_declared else spark.read).parquet(out_dir)
    return df.withColumn("batch_id", df["batch_id"].cast("bigint"))


def run_together(df: DataFrame, *actions: Callable[[DataFrame], None]) -> None:
    """Run each action on the rows of ``df`` at the same time, computing the rows once.

    A small micro-batch spends its time on starting and committing jobs, which
    thus overlap. All actions end before this returns; the first failure is raised.
    """
    kept, failures = df.persist(), []

    def attempt(action: Callable[[DataFrame], None]) -> None:
        try:
            action(kept)
        except Exception as error:
            failures.append(error)

    # Such threads pass on the stream's job group, so that stopping it also stops these jobs.
    threads = [InheritableThread(target=attempt, args=(action,), session=df.sparkSession) for action in actions]
    try:
        for thread in threads:
            thread.start()
        for thread in threads:
            thread.join()
    finally:
        kept.unpersist()
    if failures:
        raise failures[0]


def batch_writer(
    transform: Transform,
    out_dir: str,
    on_result: Callable[[DataFrame, int], None] | None = None,
) -> BatchHandler:
    """A micro-batch handler that writes ``transform(batch)`` under the batch id.

    ``on_result``, if given, also receives the result (for example to emit
    it) while it is written; the result is then kept in memory for the duration
    of the batch so the transform runs once.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch)
        if on_result is None:
            write_batch(result, out_dir, batch_id)
            return
        run_together(result, lambda rows: write_batch(rows, out_dir, batch_id), lambda rows: on_result(rows, batch_id))

    return handler


def run_as_stream(
    transform: Transform,
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    trigger: str | None = AVAILABLE_NOW,
    on_result: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Apply an unchanged batch ``transform`` to every micro-batch of ``stream``.

    Each batch's result goes to ``out_dir/batch_id=<n>``; see ``batch_writer``.
    """
    handler = batch_writer(transform, out_dir, on_result)
    return start_stream(stream, handler, checkpoint, trigger=trigger, name=name)
