"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.session import checkpoint_dir


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end ``u`` has one link, to a node that is no larger end itself."""
    ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))))
    roles = ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("only_up"))
    return roles.agg(F.count_if(F.expr("links > 1 or links = 1 and only_up = 0"))).first()[0] == 0


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", most_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node with an edge to another.

    Each round links the neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until every component is a
    star around its smallest node.  Rounds grow with the logarithm of the
    longest path, edges never grow, and each round is checkpointed to the
    shared folder.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    for _ in range(most_rounds):
        if _are_stars(links):
            break
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    else:
        raise RuntimeError(f"no stable components after {most_rounds} rounds")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
