"""Tests that incrementally maintained token totals match a full recount of the corpus."""

import random

import pytest

from skyledger.llm.token_counts import (
    TOTALS_SCHEMA,
    TokenCountStore,
    compute_delete_deltas,
    compute_insert_deltas,
    compute_update_deltas,
)
from skyledger.llm.tokenizing import Vocabulary
from skyledger.storage.folders import Location
from tests.compare import values
from tests.faults import stopping
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_mixed_documents,
    generate_text,
    create_df,
    add_conflicting_columns,
)


def make_totals_delta(spark, n_documents, n_tokens):
    return create_df(
        spark, [("web", None, "v1", n_documents, n_tokens, 0)], TOTALS_SCHEMA.toDDL()
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, folder, vocabulary, ids_of):
    def make_documents_df(rows):
        return add_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "n_tokens", "tokenizer_version"
        )

    def recompute_totals(rows):
        groups = {}
        for _, text, lang, source, _ in rows:
            measures = (1, len(ids_of(text)), len((text or "").encode()))
            groups.setdefault((source, lang, vocabulary.version), []).append(measures)
        return {
            (*group, *map(sum, zip(*measures))) for group, measures in groups.items()
        }

    rows = generate_mixed_documents() + generate_mixed_documents()[-3:]
    updated = [
        (n, generate_text(random.Random(n), 9), "cc", "moved", 0) for n in range(20)
    ]
    deleted = [row for row in rows[20:] if row[3] == "Code"]
    store = TokenCountStore(folder)
    store.commit(compute_insert_deltas(make_documents_df(rows), vocabulary), "crawl/1")
    update_deltas = compute_update_deltas(
        make_documents_df(rows[:20]), make_documents_df(updated), vocabulary
    )
    store.commit(
        update_deltas.union(
            compute_delete_deltas(make_documents_df(deleted), vocabulary)
        ),
        2,
    )
    store.commit(compute_insert_deltas(make_documents_df([]), vocabulary), "nothing")

    assert store.batches() == ["crawl/1", "2", "nothing"]
    assert set(values(store.totals("crawl/1"))) == recompute_totals(rows)
    remaining = updated + [row for row in rows[20:] if row not in deleted]
    assert set(values(store.totals())) == recompute_totals(remaining)


def test_totals_are_tracked_per_tokenizer(spark, folder, vocabulary, tokenizer_dir):
    other_vocabulary = Vocabulary(spark, str(tokenizer_dir / "word_bpe_49k.json"))
    documents_df = create_df(spark, [(1, "a\n\n\nb", "aa", "web")], DOCUMENT_SCHEMA)
    store = TokenCountStore(folder)
    store.commit(
        compute_insert_deltas(documents_df, vocabulary).union(
            compute_insert_deltas(documents_df, other_vocabulary)
        ),
        0,
    )
    counts = values(store.totals(), "tokenizer_version", "n_tokens")
    assert counts == [(vocabulary.version, 4), (other_vocabulary.version, 2)]


@pytest.mark.parametrize("after", [False, True])
def test_retrying_interrupted_commit_applies_batch_exactly_once(spark, folder, after):
    store = TokenCountStore(folder)
    with stopping(Location, "move_to", after):
        store.commit(make_totals_delta(spark, 1, 10), "first")
    assert store.totals().count() == after
    assert store.commit(make_totals_delta(spark, 1, 10), "first") != after
    assert store.commit(make_totals_delta(spark, 1, 5), "second")
    assert not store.commit(make_totals_delta(spark, 1, 10), "first")
    assert values(store.totals(), "n_documents", "n_tokens") == [(2, 15)]


@pytest.mark.parametrize("impossible", [(-2, -10), (-1, -4), (0, -11)])
def test_rejects_invalid_delta_without_changing_totals(spark, folder, impossible):
    store = TokenCountStore(folder)
    store.commit(make_totals_delta(spark, 1, 10), 0)
    with pytest.raises(ValueError, match="would leave"):
        store.commit(make_totals_delta(spark, *impossible), 1)
    assert store.batches() == ["0"] and values(store.totals(), "n_tokens") == [(10,)]
