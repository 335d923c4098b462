"""Pairwise comparison within groups of any size, without materializing the pairs as rows.

Each group is split into *blocks* of bounded weight. A *tile* is either a single block or a pair of
blocks to compare with each other, and is the unit a task must hold in memory.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    find_run_offsets,
    concat_ranges,
)
from skyledger.llm.clusters import find_connected_components, union_sets
from skyledger.llm.frames import join_group_aggregates
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize

# A matcher takes a batch and returns a predicate marking which pairs of row indices match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]

_TILE_KEYS = ("group", "low", "high")
_NUM_ANCHORS = 8
_PAIRS_PER_BATCH = 16_384
_BATCH_BYTES = 2 << 20


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    scratch: Location,
    block_size: int,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group matches.

    ``members`` has ``group``, ``id`` and ``weight``; ``payloads`` has the matcher's inputs per
    ``id``. The first pass compares within each block, including a few anchors replicated to every
    block of the group. This connects large sets of duplicates in linear time. The second pass
    compares only members outside the group's heaviest cluster against the other blocks, so no
    connection is missed.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _block_count(F.col("weight"), block_size).alias("blocks"),
    )
    members = join_group_aggregates(
        members, groups.filter("size > 1"), "group", scratch
    )
    members = materialize(members, scratch)

    is_anchor = F.pmod(F.xxhash64("id", "group"), F.col("size")) < _NUM_ANCHORS
    blocks = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = blocks.otherwise(F.array(_assign_block(F.col("blocks"))))
    diagonal_tiles = members.select("group", "id", F.explode(blocks).alias("block"))
    diagonal_tiles = diagonal_tiles.selectExpr(
        "*", "block AS low", "block AS high", "id AS cluster"
    )
    edges = _link_tiles(diagonal_tiles.join(payloads, "id"), matcher)

    multi_block = members.filter("blocks > 1").select("group", "id", "weight")
    if multi_block.isEmpty():
        return edges
    clusters = find_connected_components(edges, scratch)
    multi_block = multi_block.join(clusters, "id", "left")
    multi_block = materialize(
        multi_block.withColumn("cluster", F.coalesce("cluster", "id")), scratch
    )
    weights = multi_block.groupBy("group", "cluster").agg(
        F.sum("weight").alias("weight")
    )
    heaviest = F.max(F.struct("weight", "cluster"))["cluster"].alias("heaviest")
    multi_block = join_group_aggregates(
        multi_block, weights.groupBy("group").agg(heaviest), "group", scratch
    )
    multi_block = multi_block.withColumn(
        "is_settled", F.col("cluster") == F.col("heaviest")
    )
    cross_tiles = replicate_to_tiles(
        materialize(multi_block, scratch), block_size, scratch
    )
    cross_tiles = cross_tiles.select(*_TILE_KEYS, "block", "id", "cluster")
    cluster_edges = clusters.select(F.col("id").alias("a"), F.col("cluster").alias("b"))
    return cluster_edges.unionByName(
        _link_tiles(cross_tiles.join(payloads, "id"), matcher)
    )


def assign_comparison_groups(
    candidates: DataFrame, block_size: int, scratch: Location
) -> DataFrame:
    """Replace ``buckets`` in the materialized ``candidates`` with comparison ``groups``.

    A dense cluster is cheapest to compare as one group. A large, sparse one, such as a chain, is
    compared per bucket. Each ``cluster`` uses the strategy that replicates fewer rows into tiles.
    """
    bucket_or_null = F.explode(F.array_append("buckets", F.lit(None))).alias("bucket")
    sizes = (
        candidates.select("cluster", bucket_or_null)
        .groupBy("cluster", "bucket")
        .count()
    )
    n_replicas = F.col("count") * F.ceil(F.col("count") / block_size).cast("double")
    rows_saved = F.sum(
        F.when(F.col("bucket").isNull(), n_replicas).otherwise(-n_replicas)
    ).alias("saving")
    sparse_clusters = (
        sizes.filter("count > 1")
        .groupBy("cluster")
        .agg(rows_saved)
        .filter("saving > 0")
    )

    bucket_groups = F.array_sort(
        F.transform("buckets", lambda bucket: F.xxhash64("cluster", bucket))
    )
    groups = F.when(F.col("saving").isNull(), F.array("cluster")).otherwise(
        bucket_groups
    )
    joined = join_group_aggregates(
        candidates, sparse_clusters, "cluster", scratch, "left"
    )
    return joined.withColumn("groups", groups).drop("buckets", "saving")


def replicate_to_tiles(
    members: DataFrame, block_size: int, scratch: Location
) -> DataFrame:
    """Assign materialized members a ``block`` and replicate them to tiles ``(group, low, high)``.

    Each pair in a group is compared in exactly one tile, unless both members have ``is_settled``.
    """
    is_settled = F.col("is_settled")
    weight = F.col("weight")
    block_counts = members.groupBy("group").agg(
        _block_count(F.when(is_settled, 0).otherwise(weight), block_size).alias("open"),
        _block_count(F.when(is_settled, weight).otherwise(0), block_size).alias(
            "settled"
        ),
    )
    n_open = F.col("open")
    n_settled = F.col("settled")
    block = F.when(is_settled, n_open + _assign_block(n_settled)).otherwise(
        _assign_block(n_open)
    )
    last_partner = F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    return (
        join_group_aggregates(
            members, block_counts.filter(n_open > 0), "group", scratch
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("open", "settled", "partner")
    )


def map_tiles(
    rows: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles, each sorted by block, and their offsets."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield compare(batch, _tile_offsets(batch))

    partitioned = rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )
    return partitioned.mapInArrow(compare_tiles, schema)


def _block_count(weight: Column, block_size: int) -> Column:
    return F.ceil(F.sum(weight) / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), n_blocks)


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        chunk_size = batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1) + 1
        for start in range(0, batch.num_rows, chunk_size):
            rows = pa.concat_batches([*pending, batch.slice(start, chunk_size)])
            last_tile_start = _tile_offsets(rows)[-2]
            pending = [rows.slice(last_tile_start)]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
    yield from pending


def _link_tiles(rows: DataFrame, matcher: Matcher) -> DataFrame:
    return map_tiles(rows, partial(_find_spanning_links, matcher), "a long, b long")


def _find_spanning_links(
    matcher: Matcher, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> pa.RecordBatch:
    """Compare each tile's unconnected pairs and link every merged cluster to its union-find root."""
    row_indices = np.arange(rows.num_rows)
    tile_ids = segment_ids(tile_offsets)
    block_offsets = find_run_offsets(tile_ids, rows["block"].to_numpy())
    is_diagonal = rows["low"].to_numpy() == rows["high"].to_numpy()
    right_starts = np.where(
        is_diagonal, row_indices + 1, block_offsets[segment_ids(block_offsets) + 1]
    )
    n_pairs = tile_offsets[tile_ids + 1] - right_starts

    cluster_ids, cluster_indices = np.unique(
        rows["cluster"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(cluster_ids))
    match_pairs = matcher(rows)
    # Process each tile's leading rows first: they often connect the rest, so later pairs are skipped.
    row_order = np.argsort(row_indices - tile_offsets[tile_ids], kind="stable")
    chunk_offsets = find_run_offsets(
        lengths_to_offsets(n_pairs[row_order])[:-1] // _PAIRS_PER_BATCH
    )
    for chunk in np.split(row_order, chunk_offsets[1:-1]):
        left = np.repeat(chunk, n_pairs[chunk])
        right = concat_ranges(right_starts[chunk], n_pairs[chunk])
        is_unconnected = roots[cluster_indices[left]] != roots[cluster_indices[right]]
        left = left[is_unconnected]
        right = right[is_unconnected]
        is_match = match_pairs(left, right)
        union_sets(
            roots, cluster_indices[left[is_match]], cluster_indices[right[is_match]]
        )
    is_merged = roots != np.arange(len(cluster_ids))
    return pa.record_batch(
        {"a": cluster_ids[is_merged], "b": cluster_ids[roots[is_merged]]}
    )
