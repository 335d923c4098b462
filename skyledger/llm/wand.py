"""Search one shard of an inverted index with block-max WAND (Ding and Suel, SIGIR 2011).

WAND fully scores a document only if it is a *pivot*, meaning that its term score upper bounds sum
to at least the current top-k threshold. Block-max WAND takes those bounds from the block of each
posting list that covers the document. This implementation is vectorized across all cursors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Long queries sum many block maxima, so the upper bounds stay tight only with small blocks.
DOCS_PER_BLOCK = 8
# A posting list is long if it contains more than this fraction of the shard's documents.
LONG_LIST_FRACTION = 1 / 8

# Term scores are multiples of this, so sums are exact and identical documents tie across shards.
SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring function with corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float
    b: float

    def scores(
        self, doc_freqs: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return BM25 term scores, rounded up to a multiple of ``SCORE_UNIT``."""
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        raw_scores = idf * term_freqs * (self.k1 + 1) / (term_freqs + length_norm)
        return np.ceil(raw_scores / SCORE_UNIT) * SCORE_UNIT


class ShardSearcher:
    """Searches a shard's posting lists for given terms, using precomputed scores and block maxima.

    Blocks span ``DOCS_PER_BLOCK`` documents and are aligned across lists. A *short* list rarely
    has two postings in a block, so its postings serve as their own block maxima. A *long* list is
    never scanned: its block maxima feed the upper bounds, and it is looked up only at the pivots.
    """

    def __init__(
        self,
        shard: pa.RecordBatch,
        terms: np.ndarray,
        doc_freqs: np.ndarray,
        bm25: Bm25,
    ):
        def read_column(name: str) -> np.ndarray:
            return shard[name].flatten().to_numpy()

        self.doc_ids = read_column("doc_ids")
        self.documents_scored = 0
        n_blocks = -(-len(self.doc_ids) // DOCS_PER_BLOCK)

        list_idx = np.searchsorted(read_column("terms"), terms, "right") - 1
        self._sizes = np.where(
            read_column("terms")[list_idx] == terms, read_column("sizes")[list_idx], 0
        )
        self._bounds = lengths_to_offsets(self._sizes)
        postings = concat_ranges(
            lengths_to_offsets(read_column("sizes"))[list_idx], self._sizes
        )
        term_idx = segment_ids(self._bounds)
        rows, term_freqs = np.frombuffer(
            shard["postings"][0].as_buffer(), "<i4"
        ).reshape(2, -1)
        self._rows = rows[postings].astype(np.intp)
        doc_lengths = read_column("lengths")[self._rows]
        self._scores = bm25.scores(
            doc_freqs[term_idx], term_freqs[postings], doc_lengths
        )
        self._list_max = np.zeros(len(terms))
        np.maximum.at(self._list_max, term_idx, self._scores)

        self._is_long = self._sizes > LONG_LIST_FRACTION * len(self.doc_ids)
        self._slot = np.cumsum(self._is_long) - 1
        n_long = int(self._is_long.sum())
        in_long_list = self._is_long[term_idx]
        self._long_scores = np.zeros((n_blocks * DOCS_PER_BLOCK, n_long))
        self._long_scores[
            self._rows[in_long_list], self._slot[term_idx[in_long_list]]
        ] = self._scores[in_long_list]
        block_scores = self._long_scores.reshape(n_blocks, DOCS_PER_BLOCK, n_long)
        self._block_max = block_scores.max(axis=1).T.copy()

    def top(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents that score at least ``threshold``.

        Ties are broken by id. ``terms`` holds indices into the terms passed to the constructor.
        """
        ids = self.doc_ids[:0]
        scores = np.zeros(0)
        threshold = max(threshold, SCORE_UNIT)
        if self._list_max[terms].sum() < threshold:
            return ids, scores

        is_long = self._is_long[terms]
        long_slots = self._slot[terms[is_long]]
        short_terms = terms[~is_long]
        postings = concat_ranges(self._bounds[short_terms], self._sizes[short_terms])
        partial_scores = np.bincount(
            self._rows[postings], self._scores[postings], len(self._long_scores)
        )
        upper_bounds = partial_scores + np.repeat(
            self._block_max[long_slots].sum(axis=0), DOCS_PER_BLOCK
        )

        pivots = np.flatnonzero(upper_bounds[: len(self.doc_ids)] >= threshold)
        batch_size = 2 * k
        # Score the pivots with the highest upper bounds first to raise the threshold early.
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 4 * batch_size
            self.documents_scored += len(batch)
            flat_idx = batch[:, None] * self._long_scores.shape[1] + long_slots
            full_scores = partial_scores[batch] + self._long_scores.take(flat_idx).sum(
                axis=1
            )
            meets_threshold = full_scores >= threshold
            if meets_threshold.any():
                ids = np.concatenate([ids, self.doc_ids[batch[meets_threshold]]])
                scores = np.concatenate([scores, full_scores[meets_threshold]])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                threshold = scores[-1] if len(scores) == k else threshold
                pivots = pivots[upper_bounds[pivots] >= threshold]
        return ids, scores
