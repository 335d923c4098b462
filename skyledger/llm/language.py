"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent 1-, 2- and 3-grams of lower-cased words, with a blank on either
side of each word. A text belongs to the language in whose profile its own n-grams are least out of
place. An n-gram is held as one integer with 21 bits per code point.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    count_distinct,
    segment_ids,
    rebatch,
    find_run_offsets,
    concat_ranges,
)
from skyledger.llm.frames import to_valid_utf8

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_BITS_PER_CHAR = 21
_CHAR_MASK = (1 << _BITS_PER_CHAR) - 1
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's up to ``size`` most frequent n-grams, the most frequent first."""

    size: int
    grams: dict[str, list[int]]

    def spelled(self, language: str) -> list[str]:
        """A language's profile as text."""
        shifts = (2 * _BITS_PER_CHAR, _BITS_PER_CHAR, 0)
        return [
            "".join(chr(gram >> shift & _CHAR_MASK) for shift in shifts).lstrip("\0")
            for gram in self.grams[language]
        ]


def fit_language_profiles(
    documents: DataFrame, size: int = 1000, max_languages: int = 2000
) -> LanguageProfiles:
    """Profiles from the n-gram counts of all ``documents`` with a ``lang`` and a ``text``.

    Equally frequent n-grams rank by length, then by code point. Repeated rows count each time, and
    rows labelled ``und`` not at all. More than ``max_languages`` labels are an error, which bounds
    the model. Without labelled letters there are no profiles.
    """
    labelled = documents.dropna(subset="text").select(
        to_valid_utf8("lang"), to_valid_utf8("text")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).filter(F.col("rank") <= size)
    in_order = F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = top.groupBy("lang").agg(in_order).orderBy("lang").take(max_languages + 1)
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return LanguageProfiles(size, dict(profiles))


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_grams: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, from the ``text_grams`` top n-grams of the whole ``text``.

    The score is 1 if every n-gram has its rank in the language's profile and 0 if none is in it.
    Of equally near languages the first by code point wins. A text that is null or has no letter is
    ``und`` with score 0, as is every text if there are no profiles. Each row is judged alone,
    without a shuffle, and keeps its other columns; those with the new names are replaced.
    """
    verdict = F.inline(_predict_language(documents, profiles, text_grams))
    return documents.drop("lang_pred", "score").select("*", verdict)


def filter_by_language_score(
    documents: DataFrame,
    profiles: LanguageProfiles,
    least_score: float,
    text_grams: int = 400,
) -> DataFrame:
    """The rows for which :func:`identify_languages` finds a language with at least this score.

    Their ``lang`` becomes that language, and no other column is added or changed.
    """
    verdict = F.inline(_predict_language(documents, profiles, text_grams))
    judged = documents.select(F.struct("*").alias("row"), verdict)
    accepted = judged.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)
    )
    relabelled = F.col("row").withField("lang", F.col("lang_pred"))
    return accepted.select(relabelled.alias("row")).select("row.*")


def _predict_language(
    documents: DataFrame, profiles: LanguageProfiles, text_grams: int
) -> Column:
    """An array of the one verdict. Behind a generator it is computed once, even for a filter."""
    model = documents.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(profiles)
    )
    size = profiles.size

    @F.arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        batches = rebatch([pa.record_batch({"text": texts})], "text", _BATCH_BYTES)
        found = [
            _match_nearest_profile(batch["text"], *model.value, size, text_grams)
            for batch in batches
        ]
        return pa.concat_arrays(found)

    return F.array(nearest_language(to_valid_utf8("text")))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", 2 * _BATCH_BYTES):
        batch = batch.sort_by("lang")
        labels = batch["lang"].dictionary_encode()
        windows, bounds, _ = _extract_trigrams(batch["text"])
        label, grams, counts = _count_ngrams(
            windows, bounds[find_run_offsets(labels.indices.to_numpy())]
        )
        yield pa.record_batch(
            {"lang": labels.dictionary.take(label), "gram": grams, "n": counts}
        )


def _build_lookup_tables(
    profiles: LanguageProfiles,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All profiles' n-grams in order, after a 0 for unknown ones, and each profile as indexes."""
    known = np.unique(np.concatenate([[0], *profiles.grams.values()]))
    return known, {
        name: np.searchsorted(known, grams) for name, grams in profiles.grams.items()
    }


def _match_nearest_profile(
    texts: pa.Array,
    known: np.ndarray,
    profiles: dict[str, np.ndarray],
    size: int,
    text_grams: int,
) -> pa.Array:
    windows, bounds, has_letter = _extract_trigrams(texts)
    text, grams, counts = _count_ngrams(windows, bounds)
    by_frequency = np.argsort((text << 32) - counts, kind="stable")
    distinct = np.bincount(text, minlength=len(texts))
    compared = np.minimum(distinct, min(text_grams, size))
    top = by_frequency[concat_ranges(lengths_to_offsets(distinct)[:-1], compared)]
    text = text[top]
    grams = grams[top]
    ranks = concat_ranges(0, compared)
    entries = np.searchsorted(known, grams, "right") - 1
    entries[known[entries] != grams] = 0

    names = np.full(len(texts), UNDETERMINED, object)
    best = np.full(len(texts), -1.0)
    for name, profile in sorted(profiles.items()):
        rank_there = np.full(len(known), 2 * size)
        rank_there[profile] = np.arange(len(profile))
        out_of_place = np.minimum(np.abs(rank_there[entries] - ranks), size)
        scores = 1 - np.bincount(text, out_of_place, len(texts)) / np.maximum(
            compared * size, 1
        )
        is_better = has_letter & (scores > best)
        names[is_better], best[is_better] = name, scores[is_better]
    columns = [pa.array(names, pa.string()), pa.array(np.maximum(best, 0))]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three characters from each place of each text, the bounds, and who has a letter."""
    padded = [
        f" {unicodedata.normalize('NFC', text or '')} " for text in texts.to_pylist()
    ]
    bounds = lengths_to_offsets(np.array([len(text) for text in padded]))
    points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), "<u4").astype(
        np.int64
    )

    occurrences = np.bincount(points)
    folded = np.full(len(occurrences), _SPACE_CODE_POINT)
    is_letter = np.zeros(len(occurrences), bool)
    for point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(point))[0]
        if category in "LM":
            folded[point], is_letter[point] = (
                ord(chr(point).lower()[0]),
                category == "L",
            )

    characters = folded[points]
    windows = (
        characters[:-2] << 2 * _BITS_PER_CHAR
        | characters[1:-1] << _BITS_PER_CHAR
        | characters[2:]
    )
    return windows, bounds, np.logical_or.reduceat(is_letter[points], bounds[:-1])


def _count_ngrams(windows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sequence, n-gram and count. Shorter n-grams are summed up from the sorted longer ones."""
    grams, counts, gram_bounds = count_distinct(windows, bounds)
    sequence = segment_ids(gram_bounds)
    in_a_word = grams >> _BITS_PER_CHAR & _CHAR_MASK != _SPACE_CODE_POINT
    found = [(sequence[in_a_word], grams[in_a_word], counts[in_a_word])]
    for only_blanks in (
        _SPACE_CODE_POINT << _BITS_PER_CHAR | _SPACE_CODE_POINT,
        _SPACE_CODE_POINT,
    ):
        grams = grams >> _BITS_PER_CHAR
        starts = find_run_offsets(sequence, grams)[:-1]
        sequence = sequence[starts]
        grams = grams[starts]
        counts = np.add.reduceat(counts, starts)
        in_a_word = grams != only_blanks
        found.append((sequence[in_a_word], grams[in_a_word], counts[in_a_word]))
    return tuple(np.concatenate(column) for column in zip(*reversed(found)))
