"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction that matches unit vectors whose inner product with it meets a threshold.
A code's directions are all concatenations of one random codeword per block of coordinates. There
are ``words ** blocks`` directions, but list decoding finds those that match a vector without
evaluating the others.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

_MAX_CODEWORDS = 64
_MIN_FILTERS = 16
# Shorter vectors are zero-padded so that their norm is spread evenly across blocks.
_MIN_DIMENSION = 64
_TRIAL_PAIRS = 1000
_TRIAL_CODES = 8


@dataclass(frozen=True)
class ProductCodes:
    """``n_codes`` independent product codes of ``words ** blocks`` filters each.

    A vector matches about one filter per code.
    """

    blocks: int
    words: int
    n_codes: int
    seed: int = 0

    @classmethod
    def design(
        cls, min_filters: float, cosine: float, recall: float, seed: int = 0
    ) -> "ProductCodes":
        """Build enough codes of at least ``min_filters`` filters to reach ``recall`` at ``cosine``.

        Each code applies a random rotation, so the collision probability does not depend on the
        data and can be estimated from random pairs.
        """
        min_filters = max(min_filters, _MIN_FILTERS)
        n_blocks = max(2, math.ceil(math.log(min_filters, _MAX_CODEWORDS)))
        trial = cls(
            n_blocks, math.ceil(min_filters ** (1 / n_blocks)), _TRIAL_CODES, seed
        )

        planes = np.random.default_rng(seed).standard_normal(
            (_TRIAL_PAIRS, _MIN_DIMENSION, 2)
        )
        first, orthogonal = np.linalg.qr(planes)[0].transpose(2, 0, 1)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        matches = [
            set(zip(*(a.tolist() for a in trial.decode(side))))
            for side in (first, second)
        ]
        collisions = {
            (pair, filter_id // trial.filters_per_code)
            for pair, filter_id in matches[0] & matches[1]
        }
        collision_prob = max(len(collisions), 1) / (_TRIAL_PAIRS * _TRIAL_CODES + 1)
        return replace(
            trial,
            n_codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    @property
    def filters_per_code(self) -> int:
        """The number of filters in one code."""
        return self.words**self.blocks

    @property
    def height(self) -> float:
        """The match threshold for inner products, which Gaussian codewords make standard normal."""
        return NormalDist().inv_cdf(1 - 1 / self.filters_per_code)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID of every match, across all codes.

        A codeword prefix is extended only if the best scores of the remaining blocks can still
        bring it to the threshold, so every explored prefix leads to a match.
        """
        matches = []
        for code in range(self.n_codes):
            scores = self.word_scores(unit_vectors, code)
            max_scores = scores.max(axis=2)
            max_remaining = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
            row = np.arange(len(unit_vectors))
            partial_scores = np.zeros(len(unit_vectors))
            filter_ids = np.full(len(unit_vectors), code)
            for block in range(self.blocks):
                required_scores = (
                    self.height - partial_scores - max_remaining[block, row]
                )
                prefix, codeword = np.nonzero(
                    scores[block, row] >= required_scores[:, None]
                )
                row = row[prefix]
                filter_ids = filter_ids[prefix] * self.words + codeword
                partial_scores = partial_scores[prefix] + scores[block, row, codeword]
            matches.append((row, filter_ids))
        return tuple(np.concatenate(column) for column in zip(*matches))

    def word_scores(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Apply the code's rotation and return inner products indexed by block, row and codeword.

        The rotation is a Hartley transform with random signs, which avoids a dense rotation matrix.
        """
        dimension = max(unit_vectors.shape[1], _MIN_DIMENSION)
        rng = np.random.default_rng([self.seed, code])
        signs = rng.choice([-1.0, 1.0], unit_vectors.shape[1])
        spectrum = np.fft.fft(unit_vectors * signs, dimension, norm="ortho")
        rotated = spectrum.real - spectrum.imag
        blocks = np.array_split(rng.permutation(dimension), self.blocks)
        codewords = rng.standard_normal((dimension, self.words))
        return np.stack([rotated[:, block] @ codewords[block] for block in blocks])
