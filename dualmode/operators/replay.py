"""Repairing quarantined lines with corrected texts, each line at most once.

Repairs are kept as one folder per replay, holding only the lines that this
replay repaired. They are the single record of what was repaired: both the lines
still in quarantine and the totals follow from them, so the two never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.operators.counts import filtered_count_by_key
from dualmode.operators.parse import valid_records
from dualmode.streaming.runner import read_batches, write_batch

REPAIRS_SCHEMA = "line_id bigint, key string, val bigint"


def still_quarantined(quarantine: DataFrame, repairs: DataFrame) -> DataFrame:
    """The quarantined lines that no replay has repaired yet."""
    return quarantine.join(repairs.select("line_id"), "line_id", "left_anti")


def replay_corrections(quarantine: DataFrame, fixes: DataFrame, repairs_dir: str, replay_id: int) -> DataFrame:
    """Repair quarantined lines by their first valid correction; returns all repairs so far.

    ``fixes`` is ``fix_id, line_id, line, arrived_at``. Lines repaired by an
    earlier replay are out of reach, so corrections given again add nothing. A
    retry under the same ``replay_id`` replaces its own output. Replays are
    numbered in the order of arrival of their corrections.
    """
    spark = quarantine.sparkSession
    earlier = read_batches(spark, repairs_dir, REPAIRS_SCHEMA).where(F.col("batch_id") < replay_id)
    waiting = still_quarantined(quarantine, earlier).select("line_id")
    usable = valid_records(fixes.join(waiting, "line_id", "left_semi"))
    first = F.min_by(F.struct("key", "val"), F.struct("arrived_at", "fix_id"))
    write_batch(usable.groupBy("line_id").agg(first.alias("r")).select("line_id", "r.key", "r.val"), repairs_dir, replay_id)
    return read_batches(spark, repairs_dir, REPAIRS_SCHEMA).where(F.col("batch_id") <= replay_id)


def totals_with_repairs(counts: DataFrame, repairs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``key, cnt, cnt_replayed``: stored counts per key plus the repaired lines that pass."""
    replayed = filtered_count_by_key(repairs, threshold).withColumnRenamed("cnt", "cnt_replayed")
    added = F.coalesce("cnt_replayed", F.lit(0))
    return counts.join(replayed, "key", "full_outer").select(
        "key", (F.coalesce("cnt", F.lit(0)) + added).cast("bigint").alias("cnt"), added.cast("bigint").alias("cnt_replayed")
    )
