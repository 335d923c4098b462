"""Canonical, length-limited Huffman coding of token ids, with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, find_run_offsets, concat_ranges

# A codeword plus its offset within its first byte (up to 7 bits) must fit in 32 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``; unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, JACM 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in at most {max_bits} bits each"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, with codewords ordered by length, then id.

    Each sequence is byte-aligned and split into blocks of ``block_tokens`` ids. A block's
    *checkpoint* is its starting bit offset, which allows it to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int) -> None:
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._longest = int(lengths.max(initial=1))

    @cached_property
    def _canonical_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The used ids in codeword order, and the number of decoding table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned_words(self) -> np.ndarray:
        ids, entry_counts = self._canonical_order
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        return codewords

    @cached_property
    def _id_by_pattern(self) -> np.ndarray:
        ids, entry_counts = self._canonical_order
        return np.repeat(ids.astype("<u4"), entry_counts)

    def blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's starting token index and each sequence's offsets into the blocks."""
        block_counts = -(-np.diff(offsets) // self.block_tokens)
        block_starts = (
            np.repeat(offsets[:-1], block_counts)
            + concat_ranges(0, block_counts) * self.block_tokens
        )
        return block_starts, lengths_to_offsets(block_counts)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode non-empty sequences as bytes, byte offsets, checkpoints and checkpoint offsets.

        Checkpoints are relative to the start of their sequence.
        """
        widths = self.lengths[ids].astype(np.int64)
        widths[offsets[1:] - 1] += -np.add.reduceat(widths, offsets[:-1]) % 8
        bit_offsets = lengths_to_offsets(widths)

        # Codewords starting in the same 32-bit word are summed in 64 bits; the lower half spills
        # into the next word. Codewords are too short to skip a word, so the sums are contiguous.
        shifted = self._left_aligned_words[ids] >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        sums = np.add.reduceat(shifted, find_run_offsets(bit_offsets[:-1] >> 5)[:-1])
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> np.uint64(32)
        words[1:] |= sums.astype(np.uint32)
        encoded = words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]

        block_starts, block_offsets = self.blocks(offsets)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            bit_offsets[offsets[:-1]], np.diff(block_offsets)
        )
        return encoded, bit_offsets[offsets] // 8, checkpoints, block_offsets

    def decode(
        self, encoded: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``sizes`` ids starting at the bit offsets in ``checkpoints``.

        Decoding is vectorized across blocks, with one table lookup per id.
        """
        padded = np.concatenate([encoded, np.zeros(4, np.uint8)])
        byte_windows = np.ndarray(len(encoded), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = checkpoints[longest_first]
        output_offsets = lengths_to_offsets(sizes)[longest_first]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]

        ids = np.empty(sizes.sum(), "<u4")
        for step, n_active in enumerate(active_counts.tolist()):
            cursors = bit_offsets[:n_active]
            patterns = (
                byte_windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            ) >> 32 - self._longest
            decoded_ids = self._id_by_pattern[patterns]
            ids[output_offsets[:n_active] + step] = decoded_ids
            cursors += self.lengths[decoded_ids]
        return ids
