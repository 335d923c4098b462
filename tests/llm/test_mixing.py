"""Tests for source mixing: per-source targets, fair queuing and document sampling."""

from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.mixing import mix_sources, assign_cyclic_weights
from tests.compare import values
from tests.llm.corpus import (
    generate_mixed_documents,
    create_df,
    add_conflicting_columns,
)

COLUMNS = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_nulls_last(spark):
    rows = [(n, source, "") for n, source in enumerate([None, "b", "é", "B", "b", ""])]
    weights = values(assign_cyclic_weights(create_df(spark, rows, COLUMNS), (5, 2, 1)))
    assert weights == [(None, 2), ("", 5), ("B", 2), ("b", 1), ("é", 5)]


def test_schedule_uses_fair_queuing_with_capped_targets(spark):
    counts = {"tiny": 10, "small": 40, "large": 300, None: 150, "unwanted": 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents = create_df(
        spark, [(n, name, "two words") for n, name in enumerate(sources)], COLUMNS
    )
    weights = [
        ("tiny", 6.0),
        ("small", 1.0),
        ("large", 2.0),
        (None, 1.0),
        ("absent", 9.0),
    ]
    mix = mix_sources(
        documents,
        create_df(spark, weights, WEIGHTS_SCHEMA),
        budget_share=1,
        max_epochs=1.5,
    )

    # "small" only reaches its cap after the excess budget from "tiny" is redistributed.
    targets = {"tiny": 30, "small": 120, "large": 700, None: 350, "unwanted": 0}
    assert dict(values(mix.targets, "source", "target")) == pytest.approx(targets)
    schedule = mix.schedule.orderBy("offset").collect()
    assert [row.offset for row in schedule] == list(range(0, 1200, 2))
    scheduled_words = Counter()
    for row in schedule:
        scheduled_words[row.source] += row.size
        assert row.finish == pytest.approx(
            scheduled_words[row.source] / targets[row.source]
        )
        assert row.epoch == (scheduled_words[row.source] > 2 * counts[row.source])
        assert (
            abs(
                scheduled_words[row.source]
                - targets[row.source] * scheduled_words.total() / 1200
            )
            <= 6
        )
    large_source_ids = [row.doc_id for row in schedule if row.source == "large"][:300]
    assert (
        large_source_ids != sorted(large_source_ids)
        and len(set(large_source_ids)) == 300
    )
    sampled_rows = mix.rows(partition_size=100).collect()
    assert [row.doc_id for row in sampled_rows] == [row.doc_id for row in schedule]


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    distinct_rows = [
        (None, "a", "no id"),
        (1, "a", None),
        (2, None, ""),
        (3, "a", "word " * 50_000),
    ]
    distinct_rows += [(4, "b", "one id"), (4, "b", "two\vtexts\N{NO-BREAK SPACE}too")]
    documents = create_df(spark, distinct_rows + distinct_rows[-1:], COLUMNS)
    documents = add_conflicting_columns(
        documents, "key", "size", "copies", "document", "target"
    )
    mix = mix_sources(
        documents, assign_cyclic_weights(documents, [1]), budget_share=9, max_epochs=2
    )
    assert values(mix.report(), "doc_id", "size", "target", "taken") == [
        (None, 2, 100_004, 4),
        (1, 0, 100_004, 0),
        (2, 0, 0, 0),
        (3, 50_000, 100_004, 100_000),
        (4, 2, 8, 4),
        (4, 2, 8, 4),
    ]
    sampled_df = mix.rows()
    assert sampled_df.columns == documents.columns
    assert Counter(row[:3] for row in sampled_df.collect()) == {
        row: 2 for row in distinct_rows if row[1]
    }


def test_query_meets_targets_and_is_deterministic(spark, corpus_dir):
    report = queries.compute_source_mix(spark, corpus_dir).orderBy("doc_id").collect()
    assert (
        report
        == queries.compute_source_mix(spark, corpus_dir).orderBy("doc_id").collect()
    )
    sizes = [
        len((text or "").encode().split()) for _, text, *_ in generate_mixed_documents()
    ]
    assert [row.size for row in report] == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    for source, target in targets.items():
        assert abs(
            sum(row.taken for row in report if row.source == source) - target
        ) <= max(sizes)


def test_empty_input_returns_empty_mix(spark):
    documents = create_df(spark, [], COLUMNS)
    mix = mix_sources(documents, assign_cyclic_weights(documents, [1]))
    assert mix.report().collect() == mix.rows().collect() == []
