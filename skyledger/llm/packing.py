"""Order-preserving packing of documents into training sequences with minimum-cost splits."""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import ROW_BYTES, pack, rebatch
from skyledger.llm.frames import KeyRanges, to_valid_utf8, broadcast_if_small
from skyledger.llm.tokenizing import TEXT_BATCH_BYTES, Vocabulary
from skyledger.operators.row_ids import with_positions
from skyledger.storage.scratch import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " position long, ids binary"
)

# Tokens that always end a sentence, and tokens that do so only when followed by whitespace.
_DEFINITE_BOUNDARY_PATTERN = re.compile(r"[\n。！？]\Z")
_LIKELY_BOUNDARY_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]*\Z""")


@dataclass(frozen=True)
class TruncationCosts:
    """Penalties for truncating a document at the end of a sequence, measured in padding tokens."""

    between_sentences: int = 8
    within_sentence: int = 48

    def __post_init__(self) -> None:
        if not 0 <= self.between_sentences <= self.within_sentence:
            raise ValueError(
                "a cut within a sentence cannot cost less than one between sentences"
            )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    order_by: str = "doc_id",
    costs: TruncationCosts = TruncationCosts(),
    stretch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Documents are ordered by the integer column ``order_by`` and grouped into batches of about
    ``stretch_bytes`` of text. Each batch is split to minimize total padding and truncation cost.
    Batch boundaries depend only on the data, so the result is deterministic.

    Returns one row per piece of a document: its ``start`` and ``length`` within the ``doc_tokens``
    tokens of ``doc_id``, its ``offset`` in ``sequence_id`` (ascending, with gaps), the document's
    ``position`` (its ``order_by`` value) and the ``ids`` as little-endian unsigned 32-bit integers.

    ``end_id`` is appended to every text, so a null or empty text yields only that token. A long text
    spans as many sequences as needed. Null positions sort first, ties are broken by id and text, and
    duplicate rows are all packed. Empty input produces no pieces. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    df = documents.select(
        F.col(order_by).cast("long").alias("position"),
        F.col("doc_id").cast("long"),
        to_valid_utf8("text"),
    )
    with_sizes = df.withColumn(
        "bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    )
    ranges = KeyRanges.measure(with_sizes, "position", "bytes", stretch_bytes)
    sentence_detector = _SentenceBoundaryDetector(vocabulary.spellings())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        # Allow headroom so a slightly oversized partition does not leave a tiny trailing batch.
        for batch in rebatch(batches, "text", stretch_bytes * 3 // 2):
            ids, doc_offsets = vocabulary.encoder().encode(batch["text"], end_id)
            penalties = np.full(len(ids) + 1, -1, np.int32)
            penalties[sentence_detector.find(ids)] = costs.between_sentences
            penalties[doc_offsets[1:]] = 0
            boundaries = np.flatnonzero(penalties >= 0)
            splits = find_optimal_splits(
                boundaries.tolist(),
                penalties[boundaries].tolist(),
                window,
                costs.within_sentence,
            )
            yield _pieces(batch, ids, doc_offsets, np.array(splits), next_sequence_id)
            next_sequence_id += len(splits) - 1

    sorted_documents = ranges.partition(df, "position").sortWithinPartitions(
        *df.columns
    )
    return sorted_documents.mapInArrow(pack_partition, PIECE_SCHEMA)


def with_storage_position(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``position`` that follows Parquet file and row order.

    Input that is not read directly from Parquet is first materialized in its current order.
    """
    texts = documents.select("doc_id", "text")
    try:
        with_metadata = texts.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return with_storage_position(materialize(texts))
    # Sort by path length first so that file 100000 follows file 99999.
    files = with_metadata.select(
        F.length("file_path").alias("length"), "file_path"
    ).distinct()
    files = broadcast_if_small(with_positions(files, ["length", "file_path"]))
    position = F.shiftleft("position", 36) + F.col("row_index")
    return with_metadata.join(files, "file_path").select(
        "doc_id", "text", position.alias("position")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``piece_offsets`` and padded ``ids`` for each sequence.

    Sequences are padded to ``window``, except power-of-two lengths, which can be batched as is.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def find_optimal_splits(
    boundaries: Sequence[int],
    penalties: Sequence[int],
    window: int,
    default_penalty: int,
) -> list[int]:
    """Find the splits from 0 to the last boundary that minimize padding plus penalties.

    ``boundaries`` must be ascending. Total padding is ``window`` per sequence minus the fixed token
    count, so a split costs ``window`` plus its penalty plus the cost of the cheapest split in the
    preceding window. A monotonic queue gives that minimum in constant time. Splitting outside
    ``boundaries`` only helps when it fills a sequence exactly, so such a split is considered only
    when its predecessor leaves the window.
    """
    predecessors = {}
    queue = deque([(0, 0)])

    def enqueue(cost: int, position: int) -> None:
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))

    for position, penalty in zip(boundaries, penalties):
        cost, start = queue[0]
        while start + window < position:
            queue.popleft()
            if start + window not in predecessors:
                predecessors[start + window] = start
                enqueue(cost + window + default_penalty, start + window)
            cost, start = queue[0]
        predecessors[position] = start
        enqueue(cost + window + penalty, position)

    splits = [boundaries[-1]]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


class _SentenceBoundaryDetector:
    """Detects sentence and line boundaries directly from token ids."""

    def __init__(self, token_texts: Sequence[str]) -> None:
        self._is_sure = np.array(
            [bool(_DEFINITE_BOUNDARY_PATTERN.search(text)) for text in token_texts]
        )
        self._is_likely = np.array(
            [bool(_LIKELY_BOUNDARY_PATTERN.search(text)) for text in token_texts]
        )
        self._starts_blank = np.array([text[:1].isspace() for text in token_texts])

    def find(self, ids: np.ndarray) -> np.ndarray:
        is_boundary = self._is_likely.take(ids[:-1], mode="clip")
        is_boundary &= self._starts_blank.take(ids[1:], mode="clip")
        return (
            np.flatnonzero(is_boundary | self._is_sure.take(ids[:-1], mode="clip")) + 1
        )


def _pieces(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "position": batch["position"].take(doc_indices),
            "ids": pack(ids, piece_offsets),
        }
    )
