"""Keyed counts and summaries over valid records (``key``, ``val``).

Every aggregation here is a ``groupBy`` that Spark plans as a partial
aggregate before the shuffle and a final one after it, so a key that holds
a large share of the rows is combined on the map side and never reaches one
task as raw rows. Where a second step is needed (ranking, per-key curves,
key normalisation) it runs on the per-key results, whose size is the number
of keys, not the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualmode.functions.keys import normalize_keys
from dualmode.functions.lines import DEFAULT_THRESHOLD


def filter_threshold(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Records whose value is strictly above ``threshold``."""
    return records.where(F.col("val") > F.lit(threshold))


def key_value_pairs(records: DataFrame, threshold: int = DEFAULT_THRESHOLD, id_cols: list[str] | None = None) -> DataFrame:
    """Each passing record as its key and a unit weight ``n``."""
    ids = id_cols if id_cols is not None else []
    return filter_threshold(records, threshold).select(*ids, "key", F.lit(1).cast("bigint").alias("n"))


def exact_sum(value: str) -> Column:
    """Sum of a bigint column as bigint; only the total has to fit, not the sums on the way."""
    return F.sum(F.col(value).cast("decimal(20,0)")).cast("bigint")


def sum_by_key(records: DataFrame, value: str = "val") -> DataFrame:
    """Exact sum of ``value`` per key: ``key, total``."""
    return records.groupBy("key").agg(exact_sum(value).alias("total"))


def filtered_count_by_key(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Passing records per key: ``key, cnt``. Keys with no passing record are absent."""
    return filter_threshold(records, threshold).groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))


def key_value_stats(records: DataFrame) -> DataFrame:
    """Per key: ``n, min_val, max_val, sum_val, mean_val`` over all valid values."""
    return (
        records.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            exact_sum("val").alias("sum_val"),
        )
        .withColumn("mean_val", F.col("sum_val").cast("double") / F.col("n"))
    )


def pass_rate_by_key(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key: ``n_valid, n_pass, pass_rate``; keys that never pass are kept with 0."""
    return (
        records.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count(F.when(F.col("val") > F.lit(threshold), F.lit(1))).alias("n_pass"),
        )
        .withColumn("pass_rate", F.col("n_pass") / F.col("n_valid"))
    )


def keys_never_passing(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Keys with valid records but none above ``threshold``: ``key, n_valid``."""
    return pass_rate_by_key(records, threshold).where(F.col("n_pass") == 0).select("key", "n_valid")


def top_keys_by_count(counts: DataFrame, k: int = 10, cnt: str = "cnt") -> DataFrame:
    """Keys whose rank by ``cnt`` is at most ``k``; ties at the cut are all kept.

    ``rank`` is 1 + the number of keys with a larger count. Spark turns the
    ``rank <= k`` filter into a per-partition group limit before the single
    ranking partition, so only about ``k`` rows per partition move there.
    """
    w = Window.orderBy(F.col(cnt).desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def normalized_key_counts(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Passing records per normalised key: ``key_norm, cnt``.

    Counts are first taken per raw key, so the normalisation (which needs
    Unicode composition, done in Python) runs once per distinct raw key
    rather than once per line. Keys that normalise to empty are dropped.
    """
    raw = filtered_count_by_key(records, threshold)
    normed = normalize_keys(raw, "key", "key_norm")
    return (
        normed.where(F.col("key_norm") != "")
        .groupBy("key_norm")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def value_bucket(val: str = "val") -> F.Column:
    """Ten-wide bucket of a value: -1 below 1, 0 for 1-10 up to 9 for 91-99, 10 above 99."""
    v = F.col(val)
    return (
        F.when(v < 1, F.lit(-1))
        .when(v > 99, F.lit(10))
        .otherwise(F.floor((v - 1) / 10).cast("int"))
        .cast("int")
    )


def val_histogram_by_key(records: DataFrame) -> DataFrame:
    """Valid records per key and ten-wide value bucket: ``key, bucket, n``."""
    return records.groupBy("key", value_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def distinct_key_count(records: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Exact distinct keys among valid and among passing records, in one row.

    One aggregation per key first (does the key ever pass?), then a count
    over keys: one shuffle, sized by the number of keys.
    """
    per_key = records.groupBy("key").agg(F.max(F.col("val") > F.lit(threshold)).alias("any_pass"))
    return per_key.agg(
        F.count(F.lit(1)).alias("n_valid_keys"),
        F.count(F.when(F.col("any_pass"), F.lit(1))).alias("n_pass_keys"),
    )


def pass_count_curve(records: DataFrame, thresholds: range = range(0, 100)) -> DataFrame:
    """For every key and threshold ``t``: ``n_above``, its valid records with ``val > t``.

    Values are first counted per key and clamped position (everything at or
    below the lowest threshold, and everything above the highest, share a
    slot), which bounds the per-key state by the number of thresholds. The
    curve is then read off that small histogram with array functions.
    """
    lo, hi = thresholds.start, thresholds.stop - 1
    v = F.col("val")
    slot = F.when(v <= lo, F.lit(lo)).when(v > hi, F.lit(hi + 1)).otherwise(v).cast("int")
    hist = records.groupBy("key", slot.alias("slot")).agg(F.count(F.lit(1)).alias("c"))
    per_key = hist.groupBy("key").agg(F.collect_list(F.struct("slot", "c")).alias("h"))
    curve = per_key.select(
        "key", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("t"), "h"
    ).select(
        "key",
        F.col("t").cast("int").alias("t"),
        F.aggregate(
            F.filter("h", lambda e: e["slot"] > F.col("t")),
            F.lit(0).cast("bigint"),
            lambda acc, e: acc + e["c"],
        ).alias("n_above"),
    )
    return curve


def combined_source_counts(line_counts: DataFrame, reading_counts: DataFrame) -> DataFrame:
    """Per-key counts from two sources side by side, missing sides as 0.

    Both inputs are ``key, cnt``; the result is ``key, cnt_lines,
    cnt_readings, cnt`` with ``cnt`` their sum. Keys compare exactly.
    """
    a = line_counts.select("key", F.col("cnt").alias("cnt_lines"))
    b = reading_counts.select("key", F.col("cnt").alias("cnt_readings"))
    j = a.join(b, "key", "full_outer")
    return j.select(
        "key",
        F.coalesce("cnt_lines", F.lit(0)).cast("bigint").alias("cnt_lines"),
        F.coalesce("cnt_readings", F.lit(0)).cast("bigint").alias("cnt_readings"),
    ).withColumn("cnt", F.col("cnt_lines") + F.col("cnt_readings"))


def handover_counts(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """``key, cnt_batch, cnt_stream, cnt``: a stored batch result carried on by a stream's totals.

    Both inputs are ``key, cnt``. The batch result stays where it is and is
    added when read, so a restart of the stream can't add it again.
    """
    return combined_source_counts(batch, stream).withColumnsRenamed({"cnt_lines": "cnt_batch", "cnt_readings": "cnt_stream"})


def distinct_pass_values(records: DataFrame, threshold: int = DEFAULT_THRESHOLD, by: list[str] | None = None) -> DataFrame:
    """Number of distinct passing integer values per key (and ``by`` columns): ``n_vals``."""
    groups = (by or []) + ["key"]
    return (
        filter_threshold(records, threshold)
        .groupBy(*groups)
        .agg(F.count_distinct("val").alias("n_vals"))
    )


def count_cube(records: DataFrame, by: dict[str, str]) -> DataFrame:
    """Records counted by every combination of columns, from all of them to none, in one pass.

    ``by`` maps each column to the name of its flag. A flag is true where its
    column is added up and therefore null; a null that was counted on its own has
    a false flag. Records are counted by all columns first, so that only counts
    are repeated for the levels above.
    """
    counted = records.groupBy(*by).agg(F.count(F.lit(1)).alias("cnt"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in by.items()]
    named = [name for c, flag in by.items() for name in (flag, c)]
    return counted.cube(*by).agg(F.sum("cnt").cast("bigint").alias("cnt"), *flags).select(*named, "cnt").where("cnt > 0")


def multiset_difference(a: DataFrame, b: DataFrame, n_a: str = "n_a", n_b: str = "n_b") -> DataFrame:
    """Rows that two tables of the same columns hold in different numbers, with both numbers.

    Repeats count, and so do rows that only one side has. One shuffle of counts serves both sides.
    """
    sides = a.select("*", F.lit(1).alias(n_a), F.lit(0).alias(n_b)).unionByName(b.select("*", F.lit(0).alias(n_a), F.lit(1).alias(n_b)))
    return (
        sides.groupBy(*a.columns)
        .agg(F.sum(n_a).cast("bigint").alias(n_a), F.sum(n_b).cast("bigint").alias(n_b))
        .where(F.col(n_a) != F.col(n_b))
    )
