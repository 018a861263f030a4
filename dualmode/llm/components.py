"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.work import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for each node of an edge; the component is its smallest node.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Components
    end as stars around their smallest node after few rounds even when they
    are long chains. Every round groups with a partial aggregate and writes
    its edges under the checkpoint folder. Null ends and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = (
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .distinct()
        .checkpoint()
    )
    size = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(
                F.array(
                    F.struct(F.greatest("v", "m").alias("u"), F.col("m").alias("v")),
                    F.struct("u", F.col("m").alias("v")),
                )
            ).alias("e")
        )
        edges = small.select("e.u", "e.v").where("u != v").distinct().checkpoint()
        # Stars are stable: every node has one edge, and no centre points elsewhere.
        now = edges.agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.sum(F.hash("u", "v").cast("long")).alias("h")).first()
        if now == size:
            break
        size = now
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
