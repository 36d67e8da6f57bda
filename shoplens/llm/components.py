"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stage


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, and nothing hangs on a hanging node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")).distinct()
    )
    tangled = ends.groupBy("node").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("holds"))
    return tangled.where("n > 1 or (n = 1 and holds = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it is connected with.

    Returns ``node, component``.  Each round hangs a node's larger neighbours on
    its smallest neighbour, then its smaller ones, until every component is a
    star; the number of rounds grows with the logarithm of its width.  Rounds
    are written to the shared folder.
    """
    ordered = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stage(edges.where("a != b").select(ordered.alias("e")).select("e.*").distinct(), "edges")
    while not _all_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = _smallest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
