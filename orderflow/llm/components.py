"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """The smallest node of each node's component: columns ``node``, ``component``.

    ``edges`` has the long columns ``a`` and ``b``. Every round points the
    neighbours of a node at the smallest of them, first those above it, then those
    below it, until the edges form stars. Hubs are never gathered: rounds are
    minimums and joins, whose skewed side Spark can split.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = space.store(edges, f"{name}-0")
    seen = _state(edges)
    for step in range(1, 100):
        both = edges.union(edges.select("b", "a"))
        low = space.store(_least_neighbour(both).select("a", F.least("a", "low").alias("low")), f"{name}-{step}-above")
        above = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = space.store(above.distinct(), f"{name}-{step}-stars")
        low = space.store(_least_neighbour(above), f"{name}-{step}-below")
        below = above.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = space.store(below.union(low).distinct(), f"{name}-{step}")
        state = _state(after)
        space.drop(f"{name}-{step - 1}", *(f"{name}-{step}-{part}" for part in ("above", "stars", "below")))
        edges = after
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
