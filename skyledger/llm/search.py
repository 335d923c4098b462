"""Exact BM25 top-k search over a sharded inverted index.

Terms are lowercased runs of letters, marks and digits, stored as 64-bit hashes. Each task indexes
its own partition, so no text is shuffled. Every shard is scored with corpus-wide statistics, so
merging the per-shard results gives the exact global top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    count_distinct,
    segment_ids,
    pack,
    rebatch,
    find_run_offsets,
    unpack,
    hash_words,
)
from skyledger.llm.frames import to_valid_utf8
from skyledger.llm.wand import Bm25, ShardSearcher
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.task_files import TaskFileSystemResolver

Batches = Iterator[pa.RecordBatch]

# ``sizes`` holds the length of each term's posting list. ``postings`` holds the document indices
# of all lists followed by their term frequencies, as little-endian 32-bit integers.
SHARD_SCHEMA = (
    "shard long, n_documents long, n_words long, doc_ids array<long>, lengths array<long>,"
    " terms array<long>, sizes array<int>, postings binary"
)
TERM_SCHEMA = "term long, holders long"

# Keep row groups small: readers load a whole row group, and each shard row is megabytes in size.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_BATCH_BYTES = 2 << 20
_QUERY_TERMS_AT_ONCE = 1_000_000
_PILOT_FRACTION = 0.125
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_SEPARATOR_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class SearchIndex:
    """An index stored at ``path`` as ``shards`` (one row each) and ``terms`` (global counts)."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, shard_bytes: int = 16 << 20
    ) -> "SearchIndex":
        """Index the full ``text`` of all ``documents`` with a non-null ``doc_id`` in a new folder.

        Text that is null or has no terms counts as a document of length 0 and never matches. Rows
        with duplicate ids are indexed as separate documents. Other columns are ignored.
        """
        index = cls(documents.sparkSession, path)
        shards = _prepare_texts(documents, "doc_id").mapInArrow(
            partial(_index, shard_bytes), SHARD_SCHEMA
        )
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(
            f"{path}/shards", compression="zstd"
        )
        shard_terms = index.shards().select(F.inline(F.arrays_zip("terms", "sizes")))
        terms = shard_terms.groupBy(F.col("terms").alias("term")).agg(
            F.sum("sizes").alias("holders")
        )
        terms.write.parquet(f"{path}/terms")
        return index

    def shards(self) -> DataFrame:
        """Read the stored shards."""
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has ``query_id`` and ``text`` columns. It is streamed in batches, so it can be
        any size. A pilot pass searches an eighth of the shards first. Its k-th best score is a
        lower bound on the final one, so the remaining shards use it as their initial threshold
        and can prune from the first posting.

        Query terms are deduplicated, rows with the same id form one query, and rows with a null id
        are dropped. Only documents sharing a term with the query are returned, so a null query, a
        query with no terms, or an empty index yields no rows. Ties are broken by ``doc_id``.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k must be positive, k1 at least 0, and b from 0 to 1")
        shard_hash = F.hash("shard")
        n_documents, n_words, pilot_cutoff = (
            self.shards()
            .agg(
                F.sum("n_documents"),
                F.sum("n_words"),
                F.percentile_approx(shard_hash, _PILOT_FRACTION),
            )
            .first()
        )
        bm25 = Bm25(n_documents, n_words / n_documents if n_words else 1, k1, b)
        shards = self.shards().filter("n_words > 0")
        is_pilot = shard_hash <= (pilot_cutoff or 0)

        with scratch_folder(self.spark, "search") as scratch:
            query_terms = materialize(self._with_statistics(queries), scratch)
            pilot_queries = query_terms.withColumn("threshold", F.lit(0.0))
            pilot_hits = _search_shards(
                shards.filter(is_pilot), pilot_queries, bm25, k, scratch
            )
            pilot_hits = materialize(_top_k_hits(pilot_hits, k), scratch)

            thresholds = pilot_hits.filter(f"rank = {k}").selectExpr(
                "query_id", "score AS threshold"
            )
            seeded_queries = query_terms.join(thresholds, "query_id", "left").fillna(
                0.0, "threshold"
            )
            remaining_hits = _search_shards(
                shards.filter(~is_pilot), seeded_queries, bm25, k, scratch
            )
            return materialize(
                _top_k_hits(remaining_hits.unionByName(pilot_hits.drop("rank")), k)
            )

    def _with_statistics(self, queries: DataFrame) -> DataFrame:
        pairs = _prepare_texts(queries, "query_id").mapInArrow(
            _extract_query_terms, "query_id long, term long"
        )
        pairs = pairs.join(
            self.spark.read.schema(TERM_SCHEMA).parquet(f"{self.path}/terms"), "term"
        )
        term_stats = pairs.groupBy("query_id").agg(
            F.collect_set(F.struct("term", "holders")).alias("t")
        )
        return term_stats.selectExpr(
            "query_id", "t.term AS terms", "t.holders AS holders"
        )


def _prepare_texts(df: DataFrame, id_column: str) -> DataFrame:
    texts = df.select(F.col(id_column).cast("long").alias("id"), to_valid_utf8("text"))
    return texts.filter(F.col("id").isNotNull())


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms and frequencies (flattened) and its distinct term count."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = unpack(normalized)
    hashes, offsets = hash_words(
        pack(_SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
    )
    terms, counts, offsets = count_distinct(hashes.view(np.int64), offsets)
    return terms, counts.astype("<i4"), np.diff(offsets)


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        terms, _, n_terms = _count_terms(batch["text"])
        yield pa.record_batch(
            {"query_id": batch["id"].to_numpy().repeat(n_terms), "term": terms}
        )


def _index(shard_bytes: int, batches: Batches) -> Batches:
    for shard in rebatch(batches, "text", shard_bytes):
        parts = (
            _count_terms(batch["text"])
            for batch in rebatch([shard], "text", _BATCH_BYTES)
        )
        terms, counts, n_terms = (np.concatenate(column) for column in zip(*parts))
        doc_indices = segment_ids(lengths_to_offsets(n_terms))
        lengths = np.bincount(doc_indices, counts, shard.num_rows).astype(np.int64)

        # Sort documents by most frequent term, then length, to tighten the block-max score bounds.
        top_terms = np.zeros(shard.num_rows, np.int64)
        np.maximum.at(
            top_terms, doc_indices, counts.astype(np.int64) << 32 | terms & 0xFFFFFFFF
        )
        doc_order = np.lexsort((lengths, top_terms & 0xFFFFFFFF))

        term_order = np.argsort(terms)
        posting_offsets = find_run_offsets(terms[term_order])
        postings = np.stack(
            [
                np.argsort(doc_order).astype("<i4")[doc_indices[term_order]],
                counts[term_order],
            ]
        )
        columns = {
            "shard": shard["id"][0].as_py(),
            "n_documents": shard.num_rows,
            "n_words": int(lengths.sum()),
            "doc_ids": shard["id"].to_numpy()[doc_order],
            "lengths": lengths[doc_order],
            "terms": terms[term_order[posting_offsets[:-1]]],
            "sizes": np.diff(posting_offsets).astype(np.int32),
            "postings": postings.tobytes(),
        }
        yield pa.record_batch({name: [value] for name, value in columns.items()})


def _search_shards(
    shards: DataFrame, queries: DataFrame, bm25: Bm25, k: int, scratch: Location
) -> DataFrame:
    """Return each shard's top hits. Tasks stream queries from files, so no side is replicated."""
    files = materialize(queries.hint("rebalance"), scratch).inputFiles()

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for query_batch in _read_query_batches(files):
                    yield _search_shard(batch.slice(row_index, 1), query_batch, bm25, k)

    return shards.mapInArrow(
        search_partition, "query_id long, doc_id long, score double"
    )


def _read_query_batches(files: list[str]) -> Batches:
    resolver = TaskFileSystemResolver()
    buffer = []
    n_terms = 0
    for file in files:
        filesystem, path = resolver.resolve(unquote(file))
        with filesystem.open_input_file(path) as input_file:
            for batch in pq.ParquetFile(input_file).iter_batches(
                batch_size=64, use_threads=False
            ):
                buffer.append(batch)
                n_terms += len(batch["terms"].flatten())
                if n_terms >= _QUERY_TERMS_AT_ONCE:
                    yield pa.concat_batches(buffer)
                    buffer, n_terms = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(
    shard: pa.RecordBatch, queries: pa.RecordBatch, bm25: Bm25, k: int
) -> pa.RecordBatch:
    terms, term_indices = np.unique(
        queries["terms"].flatten().to_numpy(), return_inverse=True
    )
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[term_indices] = queries["holders"].flatten().to_numpy()
    searcher = ShardSearcher(shard, terms, doc_freqs, bm25)
    query_terms = np.split(
        term_indices,
        lengths_to_offsets(queries["terms"].value_lengths().to_numpy())[1:-1],
    )
    thresholds = queries["threshold"].to_pylist()
    ids, scores = zip(
        *(
            searcher.top(indices, k, threshold)
            for indices, threshold in zip(query_terms, thresholds)
        )
    )
    return pa.record_batch(
        {
            "query_id": queries["query_id"]
            .to_numpy()
            .repeat([len(hit_ids) for hit_ids in ids]),
            "doc_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
