"""Token totals under every context limit, from an exact histogram of document lengths.

Documents are reduced to one row per length. Suffix sums over the histogram
then answer, for any limit, how many documents and tokens fit or are cut. The
sums run within ranges of lengths and over the totals of the ranges, so no
task sees the whole histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RANGE = 4096


def length_histogram(documents: DataFrame, length: str) -> DataFrame:
    """``length, n_docs``: how many documents have each length; null lengths count nowhere."""
    return documents.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("length")).agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each length would give as a context limit.

    ``context_limit, n_docs, docs_longer, share_fitting, total_tokens,
    truncated_tokens``: documents of exactly that length and longer ones, the
    share of documents that fit (so the first limit with a share of at least q
    is the q-quantile of the lengths), all tokens, and the tokens left when
    every document is cut at the limit. Between two lengths the truncated
    total grows by ``docs_longer`` per token of limit.
    """
    rows = histogram.select("length", "n_docs", F.floor(F.col("length") / RANGE).alias("range"), (F.col("length") * F.col("n_docs")).alias("tokens"))
    longer = W.partitionBy("range").orderBy(F.desc("length")).rowsBetween(W.unboundedPreceding, -1)
    above = W.orderBy(F.desc("range")).rowsBetween(W.unboundedPreceding, -1)
    every = W.orderBy(F.desc("range")).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    zero = F.lit(0).cast("long")
    ranges = rows.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum")).select(
        "range",
        F.coalesce(F.sum("docs").over(above), zero).alias("docs_above"),
        F.coalesce(F.sum("sum").over(above), zero).alias("tokens_above"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("sum").over(every).alias("total_tokens"),
    )
    sums = rows.withColumns(
        {
            "docs_in": F.coalesce(F.sum("n_docs").over(longer), zero),
            "tokens_in": F.coalesce(F.sum("tokens").over(longer), zero),
        }
    ).join(ranges, "range")
    docs_longer = F.col("docs_in") + F.col("docs_above")
    return sums.select(
        F.col("length").alias("context_limit"),
        "n_docs",
        docs_longer.alias("docs_longer"),
        (1 - docs_longer / F.col("all_docs")).alias("share_fitting"),
        "total_tokens",
        (F.col("total_tokens") - F.col("tokens_in") - F.col("tokens_above") + F.col("length") * docs_longer).alias("truncated_tokens"),
    )
