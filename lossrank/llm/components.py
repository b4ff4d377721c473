"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from edges ``a``, ``b``.

    Union-find on tables: each round hangs every node's larger neighbours, then
    its smaller ones, under the smallest neighbour, until only stars are left.
    That takes about log(nodes) rounds.  Smallest neighbours are aggregated before
    they are shuffled, so a node with many edges fills no task.
    """
    graph = staged(_oriented(edges), "graph")
    state = _fingerprint(graph)
    while state[0]:
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outer = _oriented(outer)
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a")
        inner = inner.select("b", "low").where("b <> low").toDF("a", "b").unionByName(lowest.toDF("a", "b"))
        graph = staged(_oriented(inner), "graph")
        previous, state = state, _fingerprint(graph)
        if state == previous:
            break
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        graph.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(graph: DataFrame) -> tuple:
    return tuple(graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
