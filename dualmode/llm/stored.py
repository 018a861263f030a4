"""Results kept as Parquet under the checkpoint folder while a job goes on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dualmode.work import new_work_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written once and read back.

    Later steps start from the written files, also after an executor is lost, and
    Spark knows their size, by which it decides whether a join may broadcast them.
    """
    path = new_work_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
