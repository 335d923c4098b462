"""Tests for batching, range partitioning, prefix sums, connected components and tiling."""

import random
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import frames
from skyledger.llm.arrays import rebatch
from skyledger.llm.clusters import find_connected_components
from skyledger.llm.frames import (
    KeyRanges,
    broadcast_if_small,
    with_exclusive_prefix_sum,
)
from skyledger.llm.tiles import (
    link_within_groups,
    replicate_to_tiles,
    assign_comparison_groups,
)
from tests.compare import values
from tests.llm.corpus import reference_connected_components, create_df


def test_rebatch_boundaries_are_independent_of_input_batch_size():
    batch = pa.record_batch(
        {"text": [None, *("x" * (n * 37 % 500) for n in range(200))]}
    )
    batch_sizes = [
        [
            len(b)
            for b in rebatch((batch[i : i + n] for i in range(0, 201, n)), "text", 2000)
        ]
        for n in (1, 7, 500)
    ]
    assert (
        batch_sizes[0] == batch_sizes[1] == batch_sizes[2]
        and sum(batch_sizes[0]) == 201
    )


def test_prefix_sum_carries_across_range_partitions(spark):
    df = spark.range(60_000).selectExpr(
        "59999 - id AS key", "id % 7 AS weight", "uuid() AS pad"
    )
    rows = values(
        with_exclusive_prefix_sum(df, ["key"], "weight"),
        "key",
        "weight",
        "total_before",
    )
    _, weights, prefix_sums = zip(*rows)
    assert list(prefix_sums) == [0, *accumulate(weights[:-1])]


def test_key_ranges_are_balanced_ordered_and_capped_at_max_ranges(spark, monkeypatch):
    df = create_df(
        spark, [(None, 1), *((n**3, 1) for n in range(99))], "key long, weight long"
    )
    monkeypatch.setattr(frames, "MAX_RANGES", 5)
    ranges = KeyRanges.measure(df, "key", "weight", range_weight=1)
    assignments = values(ranges.partition(df, "key"), "key", F.spark_partition_id())
    assert [partition_id for _, partition_id in assignments] == [
        n // 21 for n in range(100)
    ]
    assert ranges.weights_before.tolist() == [0, 21, 42, 63, 84]


def test_skips_broadcast_above_id_limit(spark, monkeypatch):
    ids = spark.range(10)
    assert broadcast_if_small(ids) is not ids
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 9)
    assert broadcast_if_small(ids) is ids


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_components_use_min_id_for_chain_star_and_random_graphs(
    spark, folder, links_per_task
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-100, 200)] + [
        (1300, n) for n in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = find_connected_components(
        create_df(spark, edges, "a long, b long"), folder, links_per_task
    )
    assert dict(values(components)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_cover_each_pair_once_except_settled_pairs(spark, folder):
    members = [(1, n, 1, n % 3 == 0) for n in range(40)]
    members = create_df(
        spark, members, "group long, id long, weight int, is_settled boolean"
    )
    tiles = {}
    for row in replicate_to_tiles(members, block_size=6, scratch=folder).collect():
        tiles.setdefault((row.low, row.high), []).append((row.id, row.block))
    compared_pairs = [
        (a, b)
        for (low, high), rows in tiles.items()
        for (a, block_a), (b, block_b) in combinations(sorted(rows), 2)
        if low == high or block_a != block_b
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a, b in combinations(range(40), 2) if a % 3 or b % 3
    ]


def test_compares_chains_by_bucket_and_dense_clusters_as_one_group(spark, folder):
    rows = [(0, n, [n, n + 1]) for n in range(100)] + [
        (1, n, [7, 8]) for n in range(100, 200)
    ]
    candidates = create_df(spark, rows, "cluster long, id long, buckets array<long>")
    grouped = assign_comparison_groups(candidates, block_size=8, scratch=folder)
    assert set(values(grouped, "cluster", F.size("groups"))) == {(0, 2), (1, 1)}


def test_sparse_edges_in_large_group_yield_correct_components(spark, folder):
    points = dict(enumerate(random.Random(2).sample(range(500), 200)))

    def build_matcher(rows):
        positions = rows["place"].to_numpy()
        return lambda left, right: np.abs(positions[left] - positions[right]) <= 3

    members = create_df(
        spark, [(0, n, 1) for n in points], "group long, id long, weight int"
    )
    payloads = create_df(spark, points.items(), "id long, place long")
    edges = values(
        link_within_groups(members, payloads, build_matcher, folder, block_size=16)
    )
    expected_edges = [
        (a, b) for a, b in combinations(points, 2) if abs(points[a] - points[b]) <= 3
    ]
    assert reference_connected_components(
        points, edges
    ) == reference_connected_components(points, expected_edges)
