"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate: each hangs the neighbours of a node on the smallest one
known, first those above the node, then those below. Paths shrink by a factor each round, so long
chains need a number of rounds that grows with their logarithm, and the number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.plans.publish import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component, the smallest node reachable from it, for every node with a link.

    Links count both ways; repeated ones, loops and rows with a null change nothing. Rounds run until
    nothing changes, each saved to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges, state = _saved(edges.distinct())
    while True:
        edges, now = _saved(_small_star(_large_star(edges)))
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.checkpoint()
    wide = F.xxhash64("u", "v").cast("decimal(38,0)")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(wide)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node above u, of those linked with it, hangs on the smallest of u and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    # A node without smaller neighbours is itself the smallest.
    return (
        both.filter("v > u").join(least, "u", "left")
        .select(F.col("v").alias("u"), F.coalesce("m", "u").alias("v")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node below u, and u itself, hangs on the smallest node below u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.withColumnRenamed("m", "v").union(moved).distinct()
