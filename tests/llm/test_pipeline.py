"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_mixed_documents,
    create_df,
    add_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, ids_of):
    rows = generate_mixed_documents()
    edge_case_rows = [
        rows[7],
        (900, "1 + 2", "aa", "web", 5),
        (901, "中文", None, None, None),
    ]
    # Simulate corrupt text with an invalid UTF-8 byte.
    corrupt_df = spark.sql(
        "SELECT 902L, 'thing ' || string(x'ff') || ' erst', 'aa', 'Code', 12L"
    )
    input_df = create_df(spark, rows + edge_case_rows, DOCUMENT_SCHEMA).union(
        corrupt_df
    )
    docs = input_df = add_conflicting_columns(
        input_df, "score", "kept", "key", "position", "row", "ids"
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs.append(
            docs.sort("_metadata.file_name", "_metadata.row_index").collect()
        )
    identified, deduplicated, mixed, chunks = outputs

    languages = {row.doc_id: row.lang for row in identified}
    assert languages.items() >= {(doc_id, lang) for doc_id, _, lang, *_ in rows if lang}
    assert set(languages.values()) == set(SYLLABLES)
    assert not {900, 901} & languages.keys() and all(
        row.text.strip() for row in identified
    )

    groups = brute_force_duplicate_groups(
        [(row.doc_id, row.text) for row in identified]
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        row[0] for row in groups if row[-1]
    ]
    assert len(deduplicated) < len(identified) - 20

    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in stage_rows)
        for stage_rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2510)

    remaining_tokens = Counter()
    for row in mixed:
        remaining_tokens[row.doc_id] += len(ids_of(row.text)) + 1
    for chunk in chunks:
        remaining_tokens[chunk.doc_id] -= chunk.length
    assert not any(remaining_tokens.values())
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    assert [chunk.doc_id for chunk in chunks if chunk.start == 0] == [
        row.doc_id for row in mixed
    ]


def test_pipeline_handles_empty_corpus(spark, tokenizer_dir, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
