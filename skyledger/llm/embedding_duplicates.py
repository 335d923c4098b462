"""Near-duplicate detection for embeddings by cosine similarity.

1. Each vector is list-decoded map-side to the spherical-cap filters that match it.
2. Exact duplicates are collapsed into one representative and a count.
3. Vectors that share a filter are compared after 8-bit quantization, with an error margin that
   prevents false negatives. Candidate pairs are merged into *candidate clusters*.
4. Within each cluster, links are verified and counted in double precision. Vectors within half the
   threshold angle of a cluster's centroid are all linked to each other, so those links are counted
   without pairwise comparison.

Only the candidates are materialized in full precision.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack_rows,
    splitmix64_mix,
    concat_ranges,
    unpack,
)
from skyledger.llm.cap_filters import ProductCodes
from skyledger.llm.clusters import find_connected_components, union_sets
from skyledger.llm.frames import broadcast_if_small, join_group_aggregates
from skyledger.llm.tiles import (
    PairPredicate,
    link_within_groups,
    map_tiles,
    replicate_to_tiles,
    assign_comparison_groups,
)
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder

_DECODED_SCHEMA = (
    "id long, fingerprint string, buckets array<long>, coarse binary, error double"
)
_ELEMENTS_PER_BATCH = 1 << 18
# Upper bound on the floating-point error of an angle, in radians.
_ANGLE_MARGIN = 1e-6


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.999,
    vectors_per_filter: int = 32,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ID in ``embeddings``.

    Vectors are linked if their cosine similarity is at least ``cosine``. Recall is ``recall`` for
    pairs exactly at the threshold and higher for closer pairs; pairs below it are never linked.
    The codes scale with the table so that a filter matches about ``vectors_per_filter`` unrelated
    vectors. ``component_id`` is the minimum ID in the connected component, and that vector is kept.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has no
    links. Vectors of different dimensions are never linked. Rows with the same ID are deduplicated
    to their maximum embedding; a null ID has no links and is kept. An empty input returns no rows.
    Other columns are ignored.
    """
    if not 0 < cosine <= 1 or not 0 < recall < 1:
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    max_angle = math.acos(cosine)
    with scratch_folder(embeddings.sparkSession, "embeddings") as scratch:
        vectors = _deduplicate_by_id(embeddings, scratch)
        codes = ProductCodes.design(
            vectors.count() / vectors_per_filter, cosine, recall, seed
        )
        valid_vectors = vectors.filter(_is_valid_embedding()).withColumn(
            "fingerprint", _fingerprint()
        )
        decoded = materialize(
            valid_vectors.mapInArrow(partial(_decode, codes), _DECODED_SCHEMA), scratch
        )
        exact_groups = _group_exact_duplicates(decoded, scratch)

        duplicate_ids = exact_groups.filter("vec_id != id").selectExpr("vec_id AS id")
        representatives = decoded.join(
            broadcast_if_small(duplicate_ids), "id", "left_anti"
        )
        bucket_members = representatives.selectExpr(
            "explode(buckets) AS `group`", "id", "1 AS weight"
        )
        quantized = decoded.select("id", "coarse", "error")
        build_filter = partial(_build_candidate_filter, max_angle)
        candidate_links = link_within_groups(
            bucket_members, quantized, build_filter, scratch, block_size
        )

        clusters = broadcast_if_small(
            find_connected_components(candidate_links, scratch)
        )
        candidates = (
            vectors.join(clusters, "id")
            .join(
                decoded.select("id", "buckets").join(clusters, "id", "left_semi"), "id"
            )
            .join(exact_groups.selectExpr("vec_id AS id", "copies"), "id")
        )
        candidates = materialize(candidates, scratch)
        verified = materialize(
            _verify_candidates(candidates, cosine, block_size, scratch), scratch
        )
        link_counts = verified.groupBy(F.col("a").alias("id")).agg(
            F.sum("links").alias("links")
        )
        linked = link_counts.join(find_connected_components(verified, scratch), "id")

        results = join_group_aggregates(exact_groups, linked, "id", scratch, "left")
        results = vectors.selectExpr("id AS vec_id").join(results, "vec_id", "left")
        component = F.coalesce("cluster", "id", "vec_id")
        groups = results.select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return materialize(groups)


def _deduplicate_by_id(embeddings: DataFrame, scratch: Location) -> DataFrame:
    """Keep the maximum ``embedding`` per ``id``. Vectors are shuffled only if an ID repeats."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    if vectors.groupBy("id").count().filter("count > 1").isEmpty():
        return vectors
    return materialize(
        vectors.groupBy("id").agg(F.max("embedding").alias("embedding")), scratch
    )


def _group_exact_duplicates(decoded: DataFrame, scratch: Location) -> DataFrame:
    """Map each ``vec_id`` to its exact-duplicate group's size (``copies``) and minimum ``id``."""
    fingerprints = decoded.selectExpr("id AS vec_id", "fingerprint")
    agg_exprs = F.min("vec_id").alias("id"), F.count("*").alias("copies")
    group_stats = fingerprints.groupBy("fingerprint").agg(*agg_exprs)
    exact_groups = join_group_aggregates(
        fingerprints, group_stats, "fingerprint", scratch
    )
    return materialize(exact_groups.drop("fingerprint"), scratch)


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return F.col("id").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding for exact deduplication."""
    hashes = [F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in (0, 1)]
    return F.concat_ws(":", *hashes)


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scale vectors by powers of two to avoid overflow; return flat doubles, offsets and norms."""
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    exponents = np.frexp(np.maximum.reduceat(np.abs(flat), offsets[:-1]))[1]
    flat = np.ldexp(flat, -np.repeat(exponents, lengths))
    return flat, offsets, np.sqrt(np.add.reduceat(flat * flat, offsets[:-1]))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    flat, _, norms = _scale_vectors(vectors)
    return flat.reshape(len(vectors), -1) / norms[:, None]


def _decode(
    codes: ProductCodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            chunk_size = _ELEMENTS_PER_BATCH // dimension + 1
            for start in range(0, rows.num_rows, chunk_size):
                yield _decode_same_dimension(codes, rows.slice(start, chunk_size))


def _decode_same_dimension(codes: ProductCodes, rows: pa.RecordBatch) -> pa.RecordBatch:
    unit_vectors = _normalize_vectors(rows["embedding"])
    row_indexes, filter_ids = codes.decode(unit_vectors)
    buckets = splitmix64_mix(
        filter_ids[np.argsort(row_indexes)].view(np.uint64)
    ) + np.uint64(unit_vectors.shape[1])
    offsets = lengths_to_offsets(
        np.bincount(row_indexes, minlength=len(unit_vectors))
    ).astype(np.int32)
    quantized = np.rint(
        unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True) * 127
    )
    cosines = (unit_vectors * quantized).sum(axis=1) / np.linalg.norm(quantized, axis=1)
    return pa.record_batch(
        {
            "id": rows["id"],
            "fingerprint": rows["fingerprint"],
            "buckets": pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
            "coarse": pack_rows(quantized.astype(np.int8)),
            "error": np.arccos(np.minimum(cosines, 1)),
        }
    )


def _build_candidate_filter(max_angle: float, rows: pa.RecordBatch) -> PairPredicate:
    """Build a predicate for 8-bit vector pairs within ``max_angle`` plus quantization errors."""
    flat, offsets = unpack(rows["coarse"], "i1")
    dimensions = np.diff(offsets)
    errors = rows["error"].to_numpy()
    quantized = np.zeros((rows.num_rows, dimensions.max()), np.int8)
    quantized[segment_ids(offsets), concat_ranges(0, dimensions)] = flat
    norms = np.sqrt(np.einsum("ij,ij->i", quantized, quantized, dtype=np.int64))

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.einsum(
            "ij,ij->i", quantized[left], quantized[right], dtype=np.int64
        )
        min_cosine = np.cos(max_angle + errors[left] + errors[right] + _ANGLE_MARGIN)
        is_similar = dot_products >= min_cosine * norms[left] * norms[right]
        return is_similar & (dimensions[left] == dimensions[right])

    return is_candidate_pair


def _verify_candidates(
    candidates: DataFrame, cosine: float, block_size: int, scratch: Location
) -> DataFrame:
    """Return partial ``links`` counts for each vector ``a``, with a vector ``b`` in its component."""
    members = _flag_core_vectors(candidates, math.acos(cosine), block_size, scratch)
    core_vectors = members.filter("is_settled").select("cluster", "id", "copies")
    totals = core_vectors.groupBy("cluster").agg(
        F.min("id").alias("b"), F.sum("copies").alias("total")
    )
    core_links = join_group_aggregates(core_vectors, totals, "cluster", scratch)
    core_links = core_links.selectExpr("id AS a", "b", "total - copies AS links")

    assignments = assign_comparison_groups(members, block_size, scratch)
    assignments = assignments.select("*", F.posexplode("groups").alias("turn", "group"))
    assignments = assignments.withColumns(
        {"earlier": F.slice("groups", 1, "turn"), "weight": F.lit(1)}
    )
    tiles = replicate_to_tiles(assignments.drop("groups"), block_size, scratch)
    pairwise_links = map_tiles(
        tiles, partial(_count_links, cosine), "a long, b long, links long"
    )
    return pairwise_links.unionByName(core_links)


def _flag_core_vectors(
    candidates: DataFrame, max_angle: float, block_size: int, scratch: Location
) -> DataFrame:
    """Set ``is_settled`` for vectors near the centroid of a cluster larger than one block.

    The result is correct for any centroid, so it is estimated from a sample of about one block.
    """
    large_clusters = (
        candidates.groupBy("cluster").count().filter(F.col("count") > block_size)
    )
    is_sampled = F.pmod(F.xxhash64("id"), F.col("count")) < block_size
    sample = join_group_aggregates(
        candidates, large_clusters, "cluster", scratch
    ).filter(is_sampled)
    sample = materialize(sample.select("cluster", "embedding"), scratch)

    def compute_centroid(rows: pa.Table) -> pa.Table:
        mean = _normalize_vectors(rows["embedding"].combine_chunks()).mean(axis=0)
        return pa.table({"cluster": rows["cluster"][:1], "centre": [mean]}).filter(
            [mean.any()]
        )

    @F.arrow_udf("double")
    def cosine_similarity(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        (left, offsets, left_norms), (right, _, right_norms) = _scale_vectors(
            left_vectors
        ), _scale_vectors(right_vectors)
        return pa.array(
            np.add.reduceat(left * right, offsets[:-1]) / (left_norms * right_norms)
        )

    centroids = sample.groupBy("cluster").applyInArrow(
        compute_centroid, "cluster long, centre array<double>"
    )
    target = F.coalesce("centre", F.col("embedding").cast("array<double>"))
    angle_to_centroid = F.acos(
        F.least(cosine_similarity("embedding", target), F.lit(1.0))
    )
    is_core = F.col("centre").isNotNull() & (
        angle_to_centroid <= max_angle / 2 - _ANGLE_MARGIN
    )
    with_centroids = join_group_aggregates(
        candidates, centroids, "cluster", scratch, "left"
    )
    return materialize(
        with_centroids.withColumn("is_settled", is_core).drop("centre"), scratch
    )


def _count_links(
    cosine: float, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> pa.RecordBatch:
    flat, offsets, norms = _scale_vectors(rows["embedding"])
    ids, copies, blocks = (rows[name].to_numpy() for name in ("id", "copies", "block"))
    low_blocks = rows["low"].to_numpy()
    high_blocks = rows["high"].to_numpy()
    earlier_groups = rows["earlier"].flatten().to_numpy()
    earlier_offsets = lengths_to_offsets(rows["earlier"].value_lengths().to_numpy())
    link_counts = np.zeros(rows.num_rows, np.int64)
    roots = np.arange(rows.num_rows)
    for start, end in zip(tile_offsets[:-1].tolist(), tile_offsets[1:].tolist()):
        tile = slice(start, end)
        vectors = flat[offsets[start] : offsets[end]].reshape(end - start, -1)
        low, high = (
            np.flatnonzero(blocks[tile] == side[start])
            for side in (low_blocks, high_blocks)
        )
        cosines = (
            vectors[low]
            @ vectors[high].T
            / np.outer(norms[tile][low], norms[tile][high])
        )
        is_link = (cosines >= cosine) & (low[:, None] < high)
        if earlier_offsets[start] < earlier_offsets[end]:
            is_link &= ~_share_earlier_group(
                earlier_groups, earlier_offsets[start : end + 1]
            )[np.ix_(low, high)]
        left, right = np.nonzero(is_link)
        left = low[left]
        right = high[right]
        tile_roots = np.arange(end - start)
        np.add.at(link_counts[tile], left, copies[tile][right])
        np.add.at(link_counts[tile], right, copies[tile][left])
        union_sets(tile_roots, left, right)
        roots[tile] = start + tile_roots
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "a": ids[has_links],
            "b": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _share_earlier_group(earlier_groups: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of row pairs that share an earlier group, to avoid double-counting links."""
    groups, group_indexes = np.unique(
        earlier_groups[offsets[0] : offsets[-1]], return_inverse=True
    )
    is_member = np.zeros((len(offsets) - 1, len(groups)), np.float32)
    is_member[segment_ids(offsets), group_indexes] = 1
    return is_member @ is_member.T > 0
