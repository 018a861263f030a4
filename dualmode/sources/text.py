"""Readers for folders of delimited text files, as a table or as a stream.

Each file is read whole and cut at line feeds only, so that every line keeps
its exact text (a leading byte-order mark, carriage returns and blank lines
included) and its 1-based line number. A trailing line feed ends the last
line; an unterminated last line is still a line; an empty file has no lines.
Files are the unit of parallelism: one landed file is one record before it is
exploded into lines, which suits producer drops of up to some megabytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_lines(files: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per line of each file's text, with ``line_no`` from 1."""
    text = F.col(text_col)
    parts = F.split(text, "\n", -1)
    lines = (
        F.when(text == "", F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
    keep = [c for c in files.columns if c != text_col]
    return files.select(*keep, F.posexplode(lines).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def _file_columns(raw: DataFrame) -> DataFrame:
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        *extra,
        "value",
    )


def _since_filter(df: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    if since is None:
        return df
    bound: Column = F.lit(since).cast("timestamp") if isinstance(since, str) else F.lit(since)
    return df.where(F.col("file_modified_at") > bound)


#: An age limit that no file exceeds. Spark's own default ignores files a week older than the newest.
ANY_AGE = "36500d"


def read_text_lines(
    spark: SparkSession,
    path: str,
    *,
    recursive: bool = True,
    since: dt.datetime | str | None = None,
) -> DataFrame:
    """Lines of every file under ``path``: ``file, file_modified_at, line_no, line``.

    ``recursive`` reads nested dated folders; set it to False to read a
    ``name=value`` partitioned folder, whose partition columns then appear as
    columns. ``since`` keeps only files modified strictly after that instant.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = _since_filter(_file_columns(reader.text(path, wholetext=True)), since)
    return explode_lines(raw)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _limit_listing_tasks(spark: SparkSession) -> None:
    """Let a few tasks look up the files of a micro-batch, unless the session says how many.

    By default Spark starts a task for each file, up to 10,000.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def stream_text_lines(
    spark: SparkSession,
    path: str,
    *,
    max_files: int | None = None,
    since: dt.datetime | str | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Watch ``path`` and stream the lines of each new file exactly once.

    Files already present when the query first starts are read too. Files
    are taken oldest first by modification time; ``max_files`` caps how many
    one micro-batch takes (no cap by default). Producers must make a file
    appear whole, for example by writing elsewhere and renaming it in. The
    set of files read is kept in the query's checkpoint, so a restarted
    query never reads a file twice. ``max_file_age`` leaves out files that
    are older than the newest one by more than that; by default none are.
    The session's number of listing tasks is set if it has none of its own.
    """
    _limit_listing_tasks(spark)
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    raw = _since_filter(_file_columns(reader.text(path, wholetext=True)), since)
    # One file is one task anyway. Saying so lets Spark group its lines without a shuffle.
    return explode_lines(raw.coalesce(1) if max_files == 1 else raw)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a folder of text files: ``file, line`` only."""
    return read_text_lines(spark, path).select("file", "line")
