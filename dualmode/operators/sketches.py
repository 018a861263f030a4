"""Bounded-memory estimates: distinct keys, heavy hitters, sampled counts.

These trade exactness for a fixed memory footprint per task, which is what
lets them run in one pass over data far larger than any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.functions.lines import DEFAULT_THRESHOLD
from dualmode.sources.keyed import SnapshotTable

#: Log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
DEFAULT_LG_K = 14


def distinct_estimate(col: F.Column | str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``col``, from a mergeable HLL sketch.

    The sketch (Apache DataSketches HLL) keeps exact hash coupons while the
    set is small, so small counts come out exact, and switches to a fixed
    ``2^lg_k``-bucket sketch as it grows: memory per group stays bounded.
    """
    col = F.col(col) if isinstance(col, str) else col
    # The sketch skips empty strings, so it gets hashes.
    hashed = F.when(col.isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("double")


def approx_distinct_keys(records: DataFrame, threshold: int = DEFAULT_THRESHOLD, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct keys among valid and among passing records, in one pass."""
    passing_key = F.when(F.col("val") > F.lit(threshold), F.col("key"))
    return records.agg(
        distinct_estimate("key", lg_k).alias("est_valid_keys"),
        distinct_estimate(passing_key, lg_k).alias("est_pass_keys"),
    )


def heavy_hitter_keys(
    records: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    share: float = 0.01,
    counters: int = 2000,
) -> DataFrame:
    """Keys holding at least ``share`` of all passing records, with estimated counts: ``key, est_cnt``.

    One pass keeps a mergeable sketch of frequent keys. It tracks five times
    ``counters`` keys, which holds its error below ``P / counters`` for ``P``
    passing records.
    """
    most = int(2 / share)
    top = F.expr(f"approx_top_k(key, {most}, {max(5 * counters, most)})")
    found = records.where(F.col("val") > F.lit(threshold)).agg(F.count("*").alias("total"), top.alias("top"))
    return (
        found.select("total", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("key"), F.col("t.count").cast("double").alias("est_cnt"), "total")
        .where(F.col("est_cnt") >= F.lit(share) * F.col("total"))
        .drop("total")
    )


def sampled_pass_counts(
    lines_records: DataFrame,
    fraction: float = 0.01,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per-key passing counts estimated from a Bernoulli sample of records.

    ``lines_records`` must already be the sampled rows (see
    ``sample_lines``); each kept passing record stands for ``1 / fraction``.
    """
    scale = 1.0 / fraction
    return (
        lines_records.where(F.col("val") > F.lit(threshold))
        .groupBy("key")
        .agg((F.count(F.lit(1)) * F.lit(scale)).cast("double").alias("est_cnt"))
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 20310301) -> DataFrame:
    """Keep each line independently with probability ``fraction`` (reproducible by ``seed``)."""
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)


#: Log2 of the entries of a key summary: exact up to 16,384 keys, then about 0.8% relative standard error.
SUMMARY_LG = 14
SUMMARY_SCHEMA = "sender string, keys binary"


def key_summaries(records: DataFrame) -> DataFrame:
    """``sender, keys``: a theta sketch of the distinct keys of each sender, of bounded size."""
    return records.where(F.col("sender").isNotNull()).groupBy("sender").agg(F.theta_sketch_agg(F.xxhash64("key"), SUMMARY_LG).alias("keys"))


def add_key_summaries(table: SnapshotTable, version: int, records: DataFrame) -> None:
    """Add later records to the stored summaries as version ``version`` of their table.

    Only summaries are read, never earlier records. Adding the same records again changes nothing.
    """
    before = table.latest(before=version)
    new = key_summaries(records)
    if before is not None:
        new = new.unionByName(table.read(before).join(new, "sender", "left_semi"))
        new = new.groupBy("sender").agg(F.theta_union_agg("keys", SUMMARY_LG).alias("keys"))
    table.replace_rows(version, new)


def shared_key_estimates(summaries: DataFrame, blocks: int = 8) -> DataFrame:
    """``sender_a, sender_b, est_shared`` for every two senders, from their summaries alone.

    Every pair is a row of the result. To spread the pairs, senders are dealt into
    blocks, and each pair of blocks is met in one place.
    """
    block = F.pmod(F.xxhash64("sender"), F.lit(blocks))
    own = summaries.select("sender", "keys", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    met = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    side = own.select("sender", "keys", "block", *met)
    a = side.withColumnsRenamed({"sender": "sender_a", "keys": "keys_a", "block": "block_a"})
    b = side.withColumnsRenamed({"sender": "sender_b", "keys": "keys_b", "block": "block_b"})
    # Within one block both sides stand in the same place; across blocks each side comes from its own.
    apart = (F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b"))
    both = a.join(b, ["low", "high"]).where(apart & (F.col("sender_a") < F.col("sender_b")))
    return both.select("sender_a", "sender_b", F.theta_sketch_estimate(F.theta_intersection("keys_a", "keys_b")).cast("double").alias("est_shared"))
