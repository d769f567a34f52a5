"""Connected components of a graph kept in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultlake.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every node hands its larger, then its smaller neighbours to the smallest one
    it knows, until each component is a star.  Minima are summed up before they
    are shuffled, and a node with very many edges meets only one row in the join.
    """
    current = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        current = stage(_small_star(_large_star(current)), "edges")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == mark:
            break
        mark = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    others = edges.join(least, F.col("a") == F.col("u")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least).distinct()
