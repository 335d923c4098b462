"""Near-duplicate detection by Jaccard similarity of word shingles.

1. Compute a SetSketch and a fingerprint of each document's shingle set in a single pass.
2. Deduplicate identical shingle sets, keeping the lowest id.
3. Compare sketches that share an LSH band of registers by their joint likelihood. Pairs that may
   reach the threshold are merged into *candidate clusters*.
4. Shuffle only the candidates' texts, and verify every link against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    count_distinct,
    pack_rows,
    rebatch,
    find_run_offsets,
    splitmix64_mix,
    concat_ranges,
    unpack,
    hash_words,
)
from skyledger.llm.clusters import find_connected_components
from skyledger.llm.frames import broadcast_if_small, join_group_aggregates
from skyledger.llm.setsketch import choose_band_width, estimate_jaccard, build_sketches
from skyledger.llm.tiles import (
    PairPredicate,
    link_within_groups,
    assign_comparison_groups,
)
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder

_BATCH_BYTES = 1 << 20
# How many standard errors an estimate may fall below the threshold and still be verified.
_ESTIMATE_SLACK = 5
# A document takes one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Text is ASCII-lowercased and split into words on ASCII whitespace. Documents are linked if their
    sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.
    ``miss_rate`` is the LSH false negative rate at that threshold; more similar pairs are missed
    far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    n_registers: int = 160
    miss_rate: float = 1e-5
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(word_offsets[:-1], counts)
        lengths = np.repeat(n_words, counts)
        shingles = word_hashes[starts]
        for offset in range(1, self.shingle_words):
            extended = splitmix64_mix(shingles) + word_hashes.take(
                starts + offset, mode="clip"
            )
            shingles = np.where(offset < lengths, extended, shingles)
        distinct_shingles, _, shingle_offsets = count_distinct(
            shingles, lengths_to_offsets(counts)
        )
        return distinct_shingles, shingle_offsets

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the shingle count, fingerprint and sketch for each (``id``, ``text``) row."""
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            shingles, offsets = self.shingle_sets(batch["text"])
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "registers": pack_rows(
                        build_sketches(shingles, offsets, self.n_registers)
                    ),
                }
            )

    def bands(self) -> Column:
        """Return an array with one hash per LSH band of ``registers``."""
        width = choose_band_width(self.n_registers, self.percent / 100, self.miss_rate)
        starts = range(1, 2 * (self.n_registers - width) + 2, 2 * width)
        band_hashes = [
            F.xxhash64(F.lit(start), F.substring("registers", start, 2 * width))
            for start in starts
        ]
        return F.array(*band_hashes)

    def likely_pairs(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate for pairs that may meet the threshold, given set sizes and sketches."""
        registers = unpack(batch["registers"], "<u2")[0].reshape(batch.num_rows, -1)
        sizes = batch["n_shingles"].to_numpy()
        threshold = self.percent / 100
        cutoff = threshold - _ESTIMATE_SLACK * math.sqrt(
            threshold * (1 - threshold) / self.n_registers
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(sizes[left], sizes[right])
            mask = self._is_enough(max_overlap, sizes[left], sizes[right])
            left, right = left[mask], right[mask]
            pairs = registers[left], registers[right], sizes[left], sizes[right]
            mask[mask] = estimate_jaccard(*pairs) >= cutoff
            return mask

        return is_candidate

    def confirmed_pairs(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate for pairs whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = self.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        # Shingles unique to one row are in no intersection; the rest give an upper bound on overlap.
        _, shingle_ids, doc_frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies[shingle_ids] > 1
        shared_ids, offsets = (
            shingle_ids[is_shared],
            lengths_to_offsets(is_shared)[offsets],
        )
        n_shared = np.diff(offsets)
        is_in_row = np.zeros(len(doc_frequencies), bool)

        def count_overlaps(row: int, other_rows: np.ndarray) -> np.ndarray:
            row_shingle_ids = shared_ids[offsets[row] : offsets[row + 1]]
            is_in_row[row_shingle_ids] = True
            hits = is_in_row[
                shared_ids[concat_ranges(offsets[other_rows], n_shared[other_rows])]
            ]
            is_in_row[row_shingle_ids] = False
            return np.add.reduceat(
                hits, lengths_to_offsets(n_shared[other_rows])[:-1], dtype=np.int64
            )

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.minimum(n_shared[left], n_shared[right])
            candidates = np.flatnonzero(
                self._is_enough(overlap, sizes[left], sizes[right])
            )
            run_offsets = find_run_offsets(left[candidates]).tolist()
            for start, end in zip(run_offsets, run_offsets[1:]):
                pairs = candidates[start:end]
                overlap[pairs] = count_overlaps(left[pairs[0]], right[pairs])
            return self._is_enough(overlap, sizes[left], sizes[right])

        return is_near_duplicate

    def _is_enough(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (left_sizes + right_sizes - overlap)


def find_near_duplicate_groups(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and that document is kept.
    Texts are never truncated. A text that is null or has no words is never linked. Neither is a row
    with a null id, which is kept and has a null component. Rows with the same id share a component
    and each get a result. Empty input produces no rows. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    with scratch_folder(documents.sparkSession, "near-duplicates") as scratch:
        sketch_schema = "id long, n_shingles long, fingerprint binary, registers binary"
        sketches = materialize(
            texts.mapInArrow(config.sketch_batches, sketch_schema), scratch
        )
        valid_sketches = sketches.filter(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )

        duplicates = _find_duplicate_shingle_sets(valid_sketches, scratch)
        deduplicated = valid_sketches.join(
            broadcast_if_small(duplicates), ["id", "fingerprint"], "left_anti"
        )
        links = _find_near_duplicate_links(deduplicated, texts, config, scratch)
        clusters = find_connected_components(
            links.union(duplicates.select("id", "original")), scratch
        )

        component_id = F.coalesce("cluster", "id")
        groups = sketches.join(clusters, "id", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
        return materialize(groups)


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    If several rows share a kept id, only the one with the lowest hash is returned.
    """
    groups = find_near_duplicate_groups(documents, config).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unaffected = documents.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    unaffected = unaffected.select(documents["*"])
    if affected_ids.filter("kept").isEmpty():
        return unaffected
    duplicates = documents.select("doc_id", F.struct("*").alias("row"))
    duplicates = duplicates.join(
        broadcast_if_small(affected_ids.filter("kept")), "doc_id", "left_semi"
    )
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unaffected.union(
        duplicates.groupBy("doc_id").agg(selected_row).select("row.*")
    )


def _find_duplicate_shingle_sets(sketches: DataFrame, scratch: Location) -> DataFrame:
    """Return ``fingerprint``, ``id`` and ``original`` where a lower id has the same shingle set."""
    fingerprints = sketches.select("fingerprint", "id")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    matches = join_group_aggregates(
        fingerprints, groups.filter("n > 1").drop("n"), "fingerprint", scratch
    )
    return materialize(matches.filter("id != original"), scratch)


def _find_near_duplicate_links(
    sketches: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    scratch: Location,
) -> DataFrame:
    banded = sketches.select(
        F.explode(config.bands()).alias("group"), "id", F.lit(1).alias("weight")
    )
    registers = sketches.select("id", "n_shingles", "registers")
    candidate_links = link_within_groups(
        banded, registers, config.likely_pairs, scratch, config.block_size
    )

    clusters = find_connected_components(candidate_links, scratch)
    weight = F.expr(f"1 + n_shingles div {_SHINGLES_PER_PLACE}").alias("weight")
    candidates = sketches.join(broadcast_if_small(clusters), "id")
    candidates = candidates.select(
        "cluster", "id", weight, config.bands().alias("buckets")
    )
    candidates = assign_comparison_groups(
        materialize(candidates, scratch), config.block_size, scratch
    )
    members = candidates.select(F.explode("groups").alias("group"), "id", "weight")
    texts = materialize(
        texts.join(broadcast_if_small(clusters), "id", "left_semi"), scratch
    )
    return link_within_groups(
        members, texts, config.confirmed_pairs, scratch, config.block_size
    )
