"""Tests for rank-order language profiles, using a reference implementation and held-out texts."""

import random
import re
import zlib
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.language import (
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from tests.compare import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_mixed_documents,
    generate_text,
    create_df,
    add_conflicting_columns,
)


def reference_ngram_profile(texts, size):
    counts = Counter(
        padded[i : i + n]
        for text in texts
        for padded in (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
        for n in (1, 2, 3)
        for i in range(len(padded) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        create_df(spark, generate_mixed_documents(), DOCUMENT_SCHEMA), size=150
    )


def test_profiles_and_distances_match_reference(spark, profiles):
    rows = generate_mixed_documents()
    expected_profiles = {
        lang: reference_ngram_profile([r[1] for r in rows if r[2] == lang], 150)
        for lang in SYLLABLES
    }
    assert {
        lang: profiles.spelled(lang) for lang in profiles.grams
    } == expected_profiles

    texts = [
        (n, text.upper() if n % 2 else text) for n, text, *_ in rows[:30] + rows[-3:]
    ]
    for row in identify_languages(
        create_df(spark, texts), profiles, text_grams=60
    ).collect():
        doc_profile = reference_ngram_profile([row.text], 60)
        distance, lang = min(
            (
                sum(
                    abs(p.index(g) - rank) if g in p else 150
                    for rank, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, p in expected_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / 150 / len(doc_profile)),
        )


def test_handles_edge_case_rows(spark, profiles):
    rng = random.Random(7)
    mixed_language_text = (
        generate_text(rng, 2000, "aa") + " " + generate_text(rng, 200_000, "cc")
    )
    texts = [
        None,
        "",
        "12 + 34 🙂",
        "中文",
        mixed_language_text,
        "schung keit",
        "schung keit",
    ]
    documents = add_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "score", "row"
    )
    predictions_df = identify_languages(documents, profiles)
    assert predictions_df.columns == ["doc_id", "text", "row", "lang_pred", "score"]
    predictions = [(row.lang_pred, row.score > 0) for row in predictions_df.collect()]
    assert predictions == [
        *[("und", False)] * 3,
        ("aa", False),
        ("cc", True),
        *[("bb", True)] * 2,
    ]
    filtered_rows = values(
        filter_by_language_score(documents, profiles, least_score=0.3),
        "lang",
        "score",
        "row",
    )
    assert filtered_rows == [(lang, "extra", "extra") for lang in ("bb", "bb", "cc")]


def test_language_is_undetermined_without_usable_labels(spark):
    unlabelled_df = create_df(
        spark, [(1, "some words", None), (2, "123", "aa")], DOCUMENT_SCHEMA
    )
    predictions_df = identify_languages(
        unlabelled_df, fit_language_profiles(unlabelled_df)
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)] * 2
    empty_df = create_df(spark, [], DOCUMENT_SCHEMA)
    assert identify_languages(empty_df, fit_language_profiles(empty_df)).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            create_df(spark, generate_mixed_documents(), DOCUMENT_SCHEMA),
            max_languages=2,
        )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = [lang for _, _, lang, *_ in generate_mixed_documents()]
    rows = queries.predict_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and labels[r.doc_id]
    ]
    assert len(rows) == len(labels) and len(is_correct) > 80 and all(is_correct)
