"""Store a corpus as Huffman-encoded token ids in binary shards sorted by document id.

A corpus folder has ``shards/*.huff`` and a Parquet ``manifest`` with one row per frame. All numbers
are little-endian::

    shard   "SKYHUFF1", u32 tokens per block, u32 vocabulary size, u8 code length per id, frames
    frame   u32 CRC-32 of the rest, i64 token offset in the corpus, u32 documents, u32 blocks,
            per document (i64 id, u8 whether the id is non-null, u32 token count),
            i64 checkpoint per block (its bit offset in the payload), payload

Every task attempt writes to a unique file name, and Spark commits the manifest rows of only one
attempt. Orphan files left by a lost executor are therefore never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, pack, rebatch, unpack
from skyledger.llm.frames import KeyRanges, to_valid_utf8
from skyledger.llm.huffman import HuffmanCode, compute_code_lengths
from skyledger.llm.tokenizing import TEXT_BATCH_BYTES, Vocabulary
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.task_files import TaskFileSystemResolver

Batches = Iterator[pa.RecordBatch]

MANIFEST_SCHEMA = (
    "file string, offset long, size long, start long, n_tokens long,"
    " first_doc_id long, last_doc_id long"
)

_MAGIC = b"SKYHUFF1"
_SHARD_HEADER_FORMAT = "<8sII"
_FRAME_HEADER_FORMAT = "<qII"
_DOCUMENT_INDEX_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_FRAME_BYTES = 1 << 20
_FRAMES_PER_TASK = 8


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    shard_tokens: int = 16_000_000,
) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    All shards share one Huffman code, built from corpus-wide token counts. Documents are encoded
    before they are sorted, so the single shuffle moves about one byte per token.

    A null or empty text is written as just ``end_id``, and texts are never truncated. Null ids sort
    first. Rows with duplicate ids are all written, ordered by their encoded bytes. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    vocab_size = max(vocabulary.size, end_id + 1)
    dtype = "<u2" if vocab_size <= 2**16 else "<u4"

    with scratch_folder(spark, "tokens") as scratch:
        texts = documents.select(F.col("doc_id").cast("long"), to_valid_utf8("text"))
        tokenize = partial(_tokenize, vocabulary, end_id, dtype)
        tokens = texts.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary")
        tokens = materialize(tokens, scratch, compression="zstd")

        counts = _count_token_ids(tokens, vocab_size, dtype)
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits), block_tokens)
        encoded_df = tokens.mapInArrow(
            partial(_encode, code, dtype),
            "doc_id long, n_tokens long, payload binary, checkpoints binary",
        )

        shards = KeyRanges.measure(tokens, "doc_id", "n_tokens", shard_tokens)
        sorted_df = shards.partition(encoded_df, "doc_id").sortWithinPartitions(
            "doc_id", "payload"
        )
        (folder / "shards").make_folder()
        write = partial(
            _write_shard, (folder / "shards").qualified(), code, shards.weights_before
        )
        sorted_df.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(
            (folder / "manifest").uri
        )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` are little-endian unsigned
    32-bit integers. With an inclusive ``id_range``, only overlapping frames are read. A corrupt
    frame fails the job.
    """
    folder = Location(spark, path)
    frames = spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").uri)
    if id_range:
        within_upper_bound = F.coalesce(
            F.col("first_doc_id") <= id_range[1], F.lit(True)
        )
        frames = frames.filter(
            within_upper_bound & (F.col("last_doc_id") >= id_range[0])
        )
    n_partitions = frames.count() // _FRAMES_PER_TASK + 1
    documents = (
        frames.repartitionByRange(n_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_frames, (folder / "shards").qualified()),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )
    return (
        documents.filter(F.col("doc_id").between(*id_range)) if id_range else documents
    )


def _tokenize(
    vocabulary: Vocabulary, end_id: int, dtype: str, batches: Batches
) -> Batches:
    for batch in rebatch(batches, "text", TEXT_BATCH_BYTES):
        ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
        ids = pack(ids.astype(dtype), offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": ids}
        )


def _count_token_ids(tokens: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count the occurrences of each token id by summing one histogram per partition."""

    def count_partition(batches: Batches) -> Batches:
        histogram = np.zeros(vocab_size, np.int64)
        for batch in rebatch(batches, "ids", _FRAME_BYTES):
            histogram += np.bincount(
                unpack(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("n").collect():
        counts[token_id] = count
    return counts


def _encode(code: HuffmanCode, dtype: str, batches: Batches) -> Batches:
    for batch in rebatch(batches, "ids", _FRAME_BYTES // 4):
        payload, byte_offsets, checkpoints, block_offsets = code.encode(
            *unpack(batch["ids"], dtype)
        )
        encoded = batch.drop_columns("ids").append_column(
            "payload", pack(payload, byte_offsets)
        )
        yield encoded.append_column(
            "checkpoints", pack(checkpoints.astype("<i8"), block_offsets)
        )


def _write_shard(
    folder: str, code: HuffmanCode, shard_starts: np.ndarray, batches: Batches
) -> Batches:
    frames = rebatch(batches, "payload", _FRAME_BYTES)
    first_frame = next(frames, None)
    if first_frame is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex[:12]}.huff"
    start = int(shard_starts[partition_id])
    entries = []
    fs, path = TaskFileSystemResolver().resolve(f"{folder}/{file_name}")
    with fs.open_output_stream(path) as shard:
        shard.write(
            struct.pack(
                _SHARD_HEADER_FORMAT, _MAGIC, code.block_tokens, len(code.lengths)
            )
        )
        shard.write(code.lengths.tobytes())
        for documents in chain([first_frame], frames):
            frame, doc_ids = (
                _serialize_frame(documents, start),
                documents["doc_id"].to_pylist(),
            )
            n_tokens = int(documents["n_tokens"].to_numpy().sum())
            entries.append(
                (shard.tell(), len(frame), start, n_tokens, doc_ids[0], doc_ids[-1])
            )
            shard.write(frame)
            start += n_tokens
    numeric_columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
    names = [field.split()[0] for field in MANIFEST_SCHEMA.split(",")]
    yield pa.record_batch(
        [pa.array([file_name] * len(entries)), *numeric_columns], names=names
    )


def _serialize_frame(documents: pa.RecordBatch, start: int) -> bytes:
    index = np.empty(documents.num_rows, _DOCUMENT_INDEX_DTYPE)
    index["id"] = documents["doc_id"].fill_null(0).to_numpy()
    index["has_id"] = documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    index["n_tokens"] = documents["n_tokens"].to_numpy()
    payload, byte_offsets = unpack(documents["payload"])
    checkpoints, block_offsets = unpack(documents["checkpoints"], "<i8")
    checkpoints = checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))
    header = struct.pack(_FRAME_HEADER_FORMAT, start, len(index), len(checkpoints))
    body = (
        header
        + index.tobytes()
        + checkpoints.astype("<i8").tobytes()
        + payload.tobytes()
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def _read_frames(folder: str, batches: Batches) -> Batches:
    resolver = TaskFileSystemResolver()
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        fs, path = resolver.resolve(f"{folder}/{file_name}")
        with fs.open_input_file(path) as shard:
            header = shard.read(struct.calcsize(_SHARD_HEADER_FORMAT))
            magic, block_tokens, vocab_size = struct.unpack(
                _SHARD_HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{file_name} is not a token shard")
            code = HuffmanCode(
                np.frombuffer(shard.read(vocab_size), np.uint8), block_tokens
            )
            for entry in file_entries:
                frame = shard.read_at(entry["size"], entry["offset"])
                if zlib.crc32(frame[4:]) != int.from_bytes(frame[:4], "little"):
                    raise ValueError(
                        f"the frame at byte {entry['offset']} of {file_name} is damaged"
                    )
                yield _deserialize_frame(frame[4:], code)


def _deserialize_frame(body: bytes, code: HuffmanCode) -> pa.RecordBatch:
    start, n_documents, n_blocks = struct.unpack_from(_FRAME_HEADER_FORMAT, body)
    buffer = memoryview(body)[struct.calcsize(_FRAME_HEADER_FORMAT) :]
    index = np.frombuffer(buffer, _DOCUMENT_INDEX_DTYPE, n_documents)
    checkpoints = np.frombuffer(buffer, "<i8", n_blocks, index.nbytes)
    payload = np.frombuffer(buffer, np.uint8, offset=index.nbytes + checkpoints.nbytes)
    offsets = lengths_to_offsets(index["n_tokens"])
    ids = code.decode(
        payload, checkpoints, np.diff(code.blocks(offsets)[0], append=offsets[-1])
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(index["id"].copy(), mask=~index["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack(ids, offsets),
        }
    )
