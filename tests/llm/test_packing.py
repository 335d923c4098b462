"""Tests for split point selection and sequence packing."""

import random
from collections import Counter
from itertools import groupby

from skyledger.llm import queries
from skyledger.llm.packing import (
    TruncationCosts,
    assemble_sequences,
    find_optimal_splits,
    with_storage_position,
    pack_documents,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_mixed_documents,
    generate_text,
    create_df,
    unpack_token_ids,
    add_conflicting_columns,
)


def test_splits_minimize_cost_over_all_token_positions():
    rng = random.Random(5)
    for _ in range(400):
        n_tokens, window, default_cost = (
            rng.randint(1, 120),
            rng.randint(1, 25),
            rng.randint(0, 40),
        )
        boundaries = sorted(
            {
                n_tokens,
                *rng.sample(range(1, n_tokens + 1), rng.randint(0, n_tokens // 3)),
            }
        )
        boundary_costs = {
            boundary: rng.randint(0, default_cost) for boundary in boundaries
        }

        def sequence_cost(start, end):
            return window - (end - start) + boundary_costs.get(end, default_cost)

        min_costs = [0]
        for end in range(1, n_tokens + 1):
            min_costs.append(
                min(
                    min_costs[i] + sequence_cost(i, end)
                    for i in range(max(end - window, 0), end)
                )
            )
        splits = find_optimal_splits(
            boundaries, list(boundary_costs.values()), window, default_cost
        )
        assert all(0 < end - start <= window for start, end in zip(splits, splits[1:]))
        assert (splits[0], splits[-1], sum(map(sequence_cost, splits, splits[1:]))) == (
            0,
            n_tokens,
            min_costs[n_tokens],
        )


def test_splits_prefer_document_then_sentence_boundaries(spark, vocabulary):
    rows = [(1, "a a a a a a"), (2, "b b b b. b b b b b")]
    chunks = pack_documents(
        create_df(spark, rows), vocabulary, 1, window=8, costs=TruncationCosts(1, 20)
    )
    layout = values(chunks, "sequence_id", "doc_id", "start", "length")
    assert layout == [(0, 1, 0, 7), (1, 2, 0, 5), (2, 2, 5, 6)]


def test_packing_preserves_tokens_and_order_for_edge_case_rows(
    spark, vocabulary, ids_of
):
    rng = random.Random(6)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (8, "twice"),
        (8, "twice"),
        (9, "x" * 5000),
    ]
    rows += [(n, generate_text(rng, rng.randrange(300))) for n in range(10, 60)]
    rows += [(60, generate_text(rng, 20_000))]
    documents = add_conflicting_columns(
        create_df(spark, rows[::-1]), "position", "ids", "range", "bytes"
    )

    def pack(df):
        return pack_documents(df, vocabulary, 1, window=200, stretch_bytes=10_000)

    chunks = pack(documents).orderBy("sequence_id", "offset").collect()
    assert (
        chunks
        == pack(documents.repartition(5)).orderBy("sequence_id", "offset").collect()
    )
    token_ids = {doc_id: ids_of(text) + [1] for doc_id, text in rows}
    assert [n for chunk in chunks for n in unpack_token_ids(chunk.ids)] == [
        n for doc_id, _ in rows for n in token_ids[doc_id]
    ]
    for chunk in chunks:
        assert (
            unpack_token_ids(chunk.ids)
            == token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])

    sequences = assemble_sequences(pack(documents), pad_id=60_000, window=200)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids) for row in sequences.collect()
    }
    for sequence_id, sequence_chunks in groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        tokens = []
        for chunk in sequence_chunks:
            assert chunk.offset == len(tokens)
            tokens += unpack_token_ids(chunk.ids)
        padded_length = len(tokens) if len(tokens).bit_count() == 1 else 200
        assert len(tokens) <= 200
        assert sequences[sequence_id] == tokens + [60_000] * (
            padded_length - len(tokens)
        )


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(create_df(spark, []), vocabulary, 1).collect() == []


def test_storage_positions_preserve_order_and_distinguish_duplicates(spark):
    rows = [(9, "z"), (None, None), (1, "a"), (1, "a"), (0, "b"), (5, "")]
    actual = values(
        with_storage_position(create_df(spark, rows)), "position", "doc_id", "text"
    )
    assert [row[1:] for row in actual] == rows and len(
        {row[0] for row in actual}
    ) == len(rows)


def test_query_packs_all_tokens_with_low_padding(spark, corpus_dir, ids_of):
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in queries.pack_corpus(spark, corpus_dir).collect():
        doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text, *_ in generate_mixed_documents()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * (len(sequence_lengths) - 1)
