"""NumPy and Arrow helpers for the work inside a task.

Many short sequences are held as one flat array and its *bounds*: sequence ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row counts besides its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 64


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, ending each batch with the row that brings ``column`` to ``batch_bytes``.

    The cuts depend only on the order of the rows, not on the batches in which they came.
    """
    held, held_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            filled = held_bytes + np.cumsum(sizes + ROW_BYTES, dtype=np.int64)
            rows = min(int(np.searchsorted(filled, batch_bytes)) + 1, batch.num_rows)
            held.append(batch.slice(0, rows))
            held_bytes = filled[rows - 1]
            batch = batch.slice(rows)
            if held_bytes >= batch_bytes:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    bounds = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - bounds[:-1], lengths)
    indexes += np.arange(bounds[-1])
    return indexes


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[[0, -1]] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_bound)


def count_distinct(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each sequence's distinct values in order, their counts, and the bounds of both.

    The sequences of ``flat`` are sorted in place.
    """
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        flat[start:end].sort()
    is_bound = np.ones(len(flat) + 1, bool)
    is_bound[1:-1] = flat[1:] != flat[:-1]
    is_bound[bounds] = True
    runs = np.flatnonzero(is_bound)
    return flat[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)


def unpack(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Text or binary values as a flat array of ``dtype`` and its bounds. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per sequence; the reverse of :func:`unpack`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * flat.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of the unsigned 64-bit integers: SplitMix64's finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each stretch between ASCII white space, and each text's bounds."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )
