"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The components of undirected ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``root``, the smallest node of its component, for
    every node that has a link to another one. Each round hangs the larger and
    then the smaller neighbours of every node on its smallest neighbour, until
    only stars are left. Neighbours are never gathered, only their minimum, so
    a node may have any number of them.
    """
    edges = stored(_downward(links).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        hung = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        hung = stored(hung, "links")
        least = stored(hung.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        low = hung.join(least, "a")
        edges = stored(_downward(low.select("b", "low").union(low.select("a", "low")).toDF("a", "b")).distinct(), "links")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
