"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Every element draws an exponential variate for each register. A register stores the minimum over
its set, quantized to a power of ``BASE``: ``floor(1 - log_BASE(minimum))`` in 16 bits. The sketch
of a union is the register-wise maximum, and the probability that two sketches match in a register
is approximately the Jaccard similarity of their sets.
"""

import numpy as np

from skyledger.llm.arrays import segment_ids, splitmix64_mix

# The paper's parameters for 16-bit registers, valid for sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65_535

_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element's variates are generated in ascending order, as Poisson process arrivals assigned
    to random registers. Sampling stops once the element cannot lower any of its set's minima, so a
    large set costs about one draw per element instead of one per element and register.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = segment_ids(offsets)
    last_arrival = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn + min(n_drawn // 2 + 1, 64), dtype=np.uint64
        )
        bits = splitmix64_mix(elements + (draw_indices * _RNG_INCREMENT)[:, None])
        spacings = -np.log(((bits >> np.uint64(20)).view(np.int64) + 0.5) / 2.0**44)
        arrivals = last_arrival + np.cumsum(spacings, axis=0)
        register_ids = (bits.view(np.int64) & 0xFFFFF) * n_registers >> 20
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            arrivals.ravel(),
        )
        is_active = arrivals[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_arrival = arrivals[-1][is_active]
        n_drawn += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return np.clip(levels, 0, MAX_REGISTER_VALUE).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood Jaccard estimates from the sketches and sizes of non-empty sets.

    Let ``u`` and ``v`` be each set's fraction of the summed sizes. The left register is higher with
    probability ``u - v J`` and the right with ``v - u J``, to within 0.02% at this base. The
    likelihood of the higher, lower and equal counts peaks at the smaller root of a quadratic.
    """
    u = left_size / (left_size + right_size)
    v = 1 - u
    frac_higher = np.count_nonzero(left > right, axis=1) / left.shape[1]
    frac_lower = np.count_nonzero(left < right, axis=1) / left.shape[1]
    x = u**2 * (1 - frac_higher)
    y = v**2 * (1 - frac_lower)
    return (
        x + y - np.sqrt((x - y) ** 2 + 4 * frac_higher * frac_lower * (u * v) ** 2)
    ) / (2 * u * v)


def choose_band_width(n_registers: int, similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width with false negative rate <= ``miss_rate`` at ``similarity``."""
    for width in range(n_registers, 0, -1):
        if (1 - similarity**width) ** (n_registers // width) <= miss_rate:
            return width
    raise ValueError(
        f"{n_registers} registers are too few for a similarity of {similarity}"
    )
