"""Tests for product-code filters and embedding deduplication, checked against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from skyledger.llm.cap_filters import ProductCodes
from skyledger.llm.embedding_duplicates import find_embedding_duplicate_groups
from tests.compare import values
from tests.llm.corpus import (
    reference_connected_components,
    create_df,
    add_conflicting_columns,
)

COLUMNS = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random vectors with exactly this cosine similarity to the given unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force():
    codes = ProductCodes(blocks=3, words=6, n_codes=2)
    vectors = units(np.random.default_rng(11).standard_normal((50, 70)))
    scores = [codes.word_scores(vectors, code) for code in range(2)]
    expected = [
        (row, filter_id)
        for row in range(50)
        for filter_id, (code, *codewords) in enumerate(
            product(range(2), *[range(6)] * 3)
        )
        if scores[code][range(3), row, codewords].sum() >= codes.height
    ]
    assert expected and sorted(zip(*codes.decode(vectors))) == expected


@pytest.mark.parametrize("filters, dimension", [(10, 3), (2000, 64), (1e8, 300)])
def test_pairs_at_threshold_share_a_filter_even_when_axis_aligned(filters, dimension):
    rng = np.random.default_rng(12)
    vectors = np.concatenate(
        [np.eye(dimension), units(rng.standard_normal((300, dimension)))]
    )
    codes = ProductCodes.design(filters, cosine=0.95, recall=0.999)
    filter_hits = [
        set(zip(*codes.decode(side)))
        for side in (vectors, rotate_to_cosine(rng, vectors, 0.95))
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 0.99 * len(
        vectors
    )
    assert len(filter_hits[0]) < 2 * codes.n_codes * len(vectors)


@pytest.mark.parametrize("block_size", [16, 512])
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, block_size
):
    rng = np.random.default_rng(13)
    base = units(rng.standard_normal((300, 64)))
    dense_cluster = rotate_to_cosine(
        rng, base[[0] * 200], rng.uniform(0.93, 1, (200, 1))
    )
    chain = [base[1:2]]
    for _ in range(600):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    above_threshold = rotate_to_cosine(rng, base[10:50], 0.96)
    below_threshold = rotate_to_cosine(rng, base[50:90], 0.9499)
    vectors = rng.permutation(
        np.concatenate(
            [
                base,
                dense_cluster,
                *chain,
                above_threshold,
                below_threshold,
                dense_cluster[[3] * 50],
            ]
        )
    )

    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), COLUMNS)
    assert values(
        find_embedding_duplicate_groups(embeddings, block_size=block_size)
    ) == [
        (vec_id, adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]


def test_handles_edge_case_rows_and_exact_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [(20, [1.0, 0, 0, 0, 0]), (21, [19.0, 5, 3, 2, 1]), (22, [1.0, 0, 0, 0])]
    rows += [
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (31, [1e-300, 1e-300]),
        (None, [1.0, 1]),
    ]
    embeddings = add_conflicting_columns(
        create_df(spark, rows, COLUMNS), "id", "group", "copies", "fingerprint"
    )
    assert values(find_embedding_duplicate_groups(embeddings)) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_handles_invalid_and_duplicate_vectors_with_unique_ids(spark):
    rows = [
        (None, [3.0, 4]),
        (0, None),
        (1, [0.0, 0]),
        (2, [3.0, 4]),
        (3, [3.0, 4]),
        (4, [6.0, 8]),
    ]
    assert values(find_embedding_duplicate_groups(create_df(spark, rows, COLUMNS))) == [
        (None, 0, None, True),
        (0, 0, 0, True),
        (1, 0, 1, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 2, 2, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicate_groups(create_df(spark, [], COLUMNS)).collect() == []
    )
