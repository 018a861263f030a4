"""Exact and approximate per-key quantiles of integer values.

The exact quantile first counts each distinct ``(key, val)`` pair, so a hot
key costs one row per distinct value instead of one row per line; running
counts over those pairs, computed per range partition and offset by the
earlier partitions, then locate the value at 1-based position
``ceil(q * n)``. The approximate form uses a mergeable quantile sketch, one
bounded-size buffer per key and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualmode.work import checkpoint_root

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def _label(q: float) -> str:
    return "q" + f"{q * 100:g}".replace(".", "_")


def exact_quantiles_by_key(records: DataFrame, qs: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """Per key, the value at sorted 1-based position ``ceil(q * n)`` for each ``q``.

    Values are counted per ``(key, val)`` first. Those counts are then
    range-partitioned by ``(key, val)``, so a key with very many distinct
    values is spread over several partitions, and checkpointed so each row
    keeps its partition. A key's running count at a value is the running
    count inside its partition plus the totals of the key in the partitions
    before it; those totals form a table of at most one row per partition
    and key. No step orders more than one range partition of one key.
    """
    checkpoint_root(records.sparkSession)
    pairs = records.groupBy("key", "val").agg(F.count(F.lit(1)).alias("c"))
    ranged = (
        pairs.repartitionByRange("key", "val")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("key", "pid").agg(F.sum("c").alias("pc"))
    by_part = Window.partitionBy("key").orderBy("pid")
    offsets = per_part.select(
        "key",
        "pid",
        F.coalesce(F.sum("pc").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("pc").over(Window.partitionBy("key")).alias("n"),
    )
    in_part = Window.partitionBy("key", "pid").orderBy("val")
    local = ranged.withColumn(
        "upto_local", F.sum("c").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    ranked = local.join(offsets, ["key", "pid"]).withColumn("upto", F.col("upto_local") + F.col("off"))
    aggs = []
    for q in qs:
        pos = F.ceil(F.lit(q) * F.col("n"))
        # The first distinct value whose running count reaches the position.
        aggs.append(F.min(F.when(F.col("upto") >= pos, F.col("val"))).alias(_label(q)))
    return ranked.groupBy("key").agg(*aggs)


def approx_quantiles_by_key(records: DataFrame, qs: Sequence[float] = DEFAULT_QUANTILES, k: int = 2000) -> DataFrame:
    """Per key, one of its values within a small rank error of each quantile ``q``: about 0.2% for ``k`` = 2000.

    The sketch keeps whole numbers, so that large values come back unchanged.
    """
    out = records.groupBy("key").agg(F.kll_sketch_agg_bigint("val", F.lit(k)).alias("_sketch"))
    return out.select("key", *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).alias(_label(q)) for q in qs])
