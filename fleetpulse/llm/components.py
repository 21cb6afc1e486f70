"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import written


def _low_neighbours(edges: DataFrame, low: Column) -> DataFrame:
    """``low`` of every node, written: in a join of two tables, Spark splits a node with very many links over tasks."""
    return written(edges.groupBy("a").agg(low.alias("low")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = _low_neighbours(both, F.least(F.min("b"), F.col("a")))
    return written(both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), "components")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = _low_neighbours(edges, F.min("b"))
    moved = edges.join(smallest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node -> component`` (the smallest node reachable) for every node that has an edge, except the smallest itself.

    ``edges`` has the columns ``a`` and ``b``, of an ordered type. Large-star and small-star steps alternate
    until the edges form stars; each step is written out, so that plans stay short and a lost executor costs one
    step. Self-links, repeated links and links with a null end change nothing.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = written(_small_star(_large_star(edges)), "components"), state
