"""Tests for sharded BM25 search with pruning, checked against brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import queries, queries_sql, search
from skyledger.llm.search import SearchIndex
from skyledger.llm.wand import Bm25, ShardSearcher
from tests.compare import values
from tests.llm.corpus import (
    generate_mixed_documents,
    generate_text,
    run_sql,
    create_df,
    add_conflicting_columns,
)


def brute_force_search(documents, query_rows, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in documents if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in doc_term_counts) / len(
        doc_term_counts
    )

    def score(query, counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return math.fsum(
            math.log(
                1
                + (len(doc_term_counts) - doc_freqs[term] + 0.5)
                / (doc_freqs[term] + 0.5)
            )
            * (2.2 * counts[term] / (counts[term] + length_norm))
            for term in query.keys() & counts.keys()
        )

    for query_id, text in query_rows:
        query = count_terms(text)
        ranked = sorted(
            (-score(query, counts), doc_id) for doc_id, counts in doc_term_counts
        )
        for rank, (negated_score, doc_id) in enumerate(ranked[:k], 1):
            if negated_score:
                yield query_id, rank, doc_id, pytest.approx(-negated_score, abs=1e-5)


@pytest.mark.parametrize("shard_bytes, k", [(20_000, 3), (10**9, 25)])
def test_results_match_brute_force_with_sharding_and_query_batching(
    spark, tmp_path, monkeypatch, shard_bytes, k
):
    monkeypatch.setattr(search, "_QUERY_TERMS_AT_ONCE", 50)
    rng = random.Random(14)
    documents = [row[:2] for row in generate_mixed_documents()]
    tied_docs = [(doc_id, documents[0][1]) for doc_id in range(-40, 0)]
    documents = rng.sample(
        [*documents, *tied_docs, documents[5], (None, "no id")], len(documents) + 42
    )
    texts = [generate_text(rng, rng.randint(1, 4)) for _ in range(70)] + [
        None,
        "",
        "unheard",
        "IT’S—x",
    ]
    query_rows = list(
        enumerate(texts + [text for _, text in documents[:30]] + [tied_docs[0][1]])
    )

    documents_df = add_conflicting_columns(
        create_df(spark, documents), "id", "term", "score", "shard"
    )
    index = SearchIndex.build(documents_df, str(tmp_path), shard_bytes)
    queries_df = create_df(
        spark, [*query_rows, query_rows[0], (None, "the")], "query_id long, text string"
    )
    assert values(index.search(queries_df, k)) == list(
        brute_force_search(documents, query_rows, k)
    )


def test_block_max_pruning_skips_full_scoring_for_most_documents(spark, tmp_path):
    rng = random.Random(15)
    langs = rng.choices(["aa", "bb"], k=2000)
    documents = [
        (n, generate_text(rng, rng.randint(10, 200), lang))
        for n, lang in enumerate(langs)
    ]
    index = SearchIndex.build(create_df(spark, documents).coalesce(1), str(tmp_path))
    (shard,) = index.shards().toArrow().to_batches()
    terms, doc_freqs = (shard[name].flatten().to_numpy() for name in ("terms", "sizes"))
    searcher = ShardSearcher(shard, terms, doc_freqs, Bm25(2000, 105, 1.2, 0.75))
    query = np.argsort(-doc_freqs)[[0, 1, 100, 1000, 1001, 1002]]

    pruned = searcher.top(query, 10, threshold=0)
    assert searcher.documents_scored < 200
    unpruned = searcher.top(query, 2000, threshold=0)
    assert len(unpruned[0]) > 900 and (pruned[0] == unpruned[0][:10]).all()


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "...")]])
def test_index_without_terms_returns_no_results(spark, tmp_path, documents):
    index = SearchIndex.build(create_df(spark, documents), str(tmp_path))
    assert (
        index.search(
            create_df(spark, [(1, "word")], "query_id long, text string")
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.BM25_TOP_TEN_SQL)
    actual = values(queries.find_similar_documents(spark, corpus_dir))
    assert len(actual) == 40 and actual == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
