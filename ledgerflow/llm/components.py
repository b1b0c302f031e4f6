"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut_lineage


def to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def to_least_parent(edges: DataFrame) -> DataFrame:
    """Hang a node and all nodes it hangs on, on the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    parents = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return parents.union(least)


def component_stars(edges: DataFrame) -> DataFrame:
    """Each node ``a`` that is not the least of its component, with that least node ``b``.

    ``edges`` has columns ``a`` > ``b``.  Both steps keep components whole and
    are repeated until nothing changes; the number of rounds grows with the
    logarithm of the number of nodes.
    """
    state = None
    while True:
        edges = cut_lineage(to_least_parent(to_least_neighbour(edges)).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges
        state = now
