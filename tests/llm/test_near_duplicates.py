"""Tests for SetSketch and near-duplicate document detection, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import queries, queries_sql, setsketch
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import values
from tests.llm.corpus import (
    apply_random_edits,
    reference_connected_components,
    generate_text,
    run_sql,
    create_df,
    add_conflicting_columns,
)

ELEMENTS = np.random.default_rng(8).integers(0, 2**64, 30_000, np.uint64)


def sketches(*sets, n_registers=160):
    offsets = lengths_to_offsets(np.array([len(elements) for elements in sets]))
    return setsketch.build_sketches(np.concatenate(sets), offsets, n_registers)


def brute_force_duplicate_groups(rows, n=5):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize("split", [0, 1, 40, 15_000])
def test_merged_sketches_equal_sketch_of_union(split):
    left, right, union = sketches(ELEMENTS[:split], ELEMENTS[split:], ELEMENTS[::-1])
    assert (setsketch.merge(left, right) == union).all()


@pytest.mark.parametrize("size", [1, 50, 30_000])
def test_registers_are_truncated_exponential_minima(size):
    (registers,) = sketches(ELEMENTS[:size], n_registers=4096)
    minima = setsketch.BASE ** -registers.astype(float)
    assert 1 / (setsketch.RATE * minima.mean()) == pytest.approx(size, rel=0.06)


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (100, 1100), (0, 400), (700, 3000), (1000, 2000)]
)
def test_jaccard_estimate_maximizes_exact_likelihood(start, end):
    left, right = sketches(ELEMENTS[:1000], ELEMENTS[start:end], n_registers=1024)
    sizes = np.array([1000]), np.array([end - start])
    (estimate,) = setsketch.estimate_jaccard(left[None], right[None], *sizes)

    u, v = np.concatenate(sizes) / sum(sizes)
    jaccard_grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    p_higher, p_lower = (
        -np.log1p(-fraction * (1 - 1 / setsketch.BASE)) / np.log(setsketch.BASE)
        for fraction in (u - v * jaccard_grid, v - u * jaccard_grid)
    )
    counts = np.array(
        [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    )
    log_likelihood = counts @ np.log([p_higher, p_lower, 1 - p_higher - p_lower])
    assert estimate == pytest.approx(jaccard_grid[log_likelihood.argmax()], abs=0.002)
    assert estimate == pytest.approx(
        (min(end, 1000) - start) / max(end, 1000), abs=0.04
    )


@pytest.mark.parametrize("block_size", [16, 512])
def test_dense_clusters_near_threshold_match_brute_force(spark, block_size):
    rng = random.Random(9)
    base = generate_text(rng, 140)
    shared_prefix = generate_text(rng, 100)
    chain = [generate_text(rng, 200)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)]
        + chain
        + chain[:1] * 60
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    expected = brute_force_duplicate_groups(rows)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 200
    groups_df = find_near_duplicate_groups(
        create_df(spark, rows), NearDuplicateConfig(block_size=block_size)
    )
    assert values(groups_df) == expected


def test_long_revision_chain_splits_only_below_similarity_threshold(spark):
    words = [f"w{n}" for n in range(8000)]
    starts = [10 * n + 3 * (n >= 400) for n in range(700)]
    rows = [(n, " ".join(words[start : start + 104])) for n, start in enumerate(starts)]
    groups_df = find_near_duplicate_groups(
        create_df(spark, rows), NearDuplicateConfig(block_size=16)
    )
    assert values(groups_df, "doc_id", "component_id") == [
        (n, n // 400 * 400) for n in range(700)
    ]


def test_handles_edge_case_texts_and_exact_threshold(spark):
    rng = random.Random(10)
    long_text = generate_text(rng, 30_000)
    other_text = generate_text(rng, 30_000)
    texts = [None, None, "", " \n", "Two Words", "two\fwords ", "É", "é"]
    texts += ["a a a a a a", "a a a a"]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text} {other_text}",
    ]
    rows = list(enumerate(texts))
    documents = add_conflicting_columns(
        create_df(spark, rows), "id", "group", "cluster", "kept", "n_shingles"
    )
    actual = values(find_near_duplicate_groups(documents))
    assert actual == brute_force_duplicate_groups(rows)
    assert [
        doc_id for doc_id, *_, is_representative in actual if not is_representative
    ] == [5, 11, 15]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        ("same", 2),
        ("same", 1),
        ("same", 1),
        ("same", None),
        ("other", 3),
        (None, 4),
    ]
    documents = add_conflicting_columns(
        create_df(spark, rows, "text string, doc_id long"), "kept", "row", "count"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "same"),
        (1, "same"),
        (3, "other"),
        (4, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.DOCUMENT_DUPLICATES_SQL)
    assert values(queries.find_document_duplicates(spark, corpus_dir)) == expected
