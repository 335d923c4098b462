"""Scalable connected components using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize


def connected_components(edges: DataFrame, scratch: Location) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of the undirected edges ``(a, b)``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    neighbour that ranks first in a new random order, which shrinks the graph by a constant factor
    even along chains. Iterations are checkpointed to ``scratch``, so losing an executor recomputes
    at most one of them.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges), scratch)
    while not edges.isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions)), scratch
        )
        contractions.append(representatives)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )
        edges = materialize(_normalize_edges(contracted_edges), scratch)

    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    for representatives in reversed(contractions):
        components = _relabel_nodes(representatives, "component", components)
    return components


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("first_end")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(
        F.min_by("first_end.id", "first_end.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("component").alias("leader")
    )
    relabeled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("leader", column)
    )
    return relabeled.select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
