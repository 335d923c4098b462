"""Connected components of an edge table, using repeated union-find within partitions.

Duplicate graphs are dense, so contracting each partition locally shrinks them far faster than a
round of joins does (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import splitmix64_mix
from skyledger.llm.frames import join_group_aggregates
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps an index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_connected_components(
    edges: DataFrame, scratch: Location, edges_per_task: int = 500_000, depth: int = 0
) -> DataFrame:
    """Return ``id`` and ``cluster`` (its component's minimum ID) for each node in edges ``(a, b)``.

    Each task contracts about ``edges_per_task`` edges. When tasks assign different roots to an ID,
    those roots are linked and the resulting smaller graph is solved recursively. Every level is
    materialized in ``scratch``, so losing an executor reruns only that executor's tasks.
    """
    edges = materialize(edges.select("a", "b"), scratch)
    n_tasks = edges.count() // edges_per_task + 1
    # Random roots shorten a chain by a constant factor; minimum IDs would shorten it by only one.
    contract = partial(_contract_edges, lot=depth if n_tasks > 1 else None)
    local_roots = edges.repartition(n_tasks).mapInArrow(
        contract, "id long, cluster long"
    )
    local_roots = materialize(local_roots, scratch)
    if n_tasks == 1:
        return local_roots

    random_rank = F.xxhash64(F.lit(depth), "cluster")
    leaders = materialize(
        local_roots.groupBy("id").agg(F.min_by("cluster", random_rank).alias("b")),
        scratch,
    )
    root_edges = (
        local_roots.join(leaders, "id")
        .select(F.col("cluster").alias("a"), "b")
        .filter("a != b")
    )
    root_components = find_connected_components(
        root_edges.distinct(), scratch, edges_per_task, depth + 1
    )
    global_roots = leaders.join(
        root_components.withColumnRenamed("id", "b"), "b", "left"
    )
    global_roots = materialize(
        global_roots.select("id", F.coalesce("cluster", "b").alias("root")), scratch
    )
    min_ids = global_roots.groupBy("root").agg(F.min("id").alias("cluster"))
    return materialize(
        join_group_aggregates(global_roots, min_ids, "root", scratch).drop("root"),
        scratch,
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], lot: int | None
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks = (
        endpoints
        if lot is None
        else splitmix64_mix(splitmix64_mix(endpoints.view(np.uint64)) + np.uint64(lot))
    )
    _, first_indexes, nodes = np.unique(ranks, return_index=True, return_inverse=True)
    ids = endpoints[first_indexes]
    roots = np.arange(len(first_indexes))
    union_sets(roots, *nodes.reshape(2, -1))
    yield pa.record_batch({"id": ids, "cluster": ids[roots]})
