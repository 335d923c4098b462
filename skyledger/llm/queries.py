"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` holds the tables described in :mod:`skyledger.llm.datasets`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.datasets import read_table
from skyledger.llm.embedding_duplicates import find_embedding_duplicate_groups
from skyledger.llm.language import identify_languages, fit_language_profiles
from skyledger.llm.mixing import mix_sources, assign_cyclic_weights
from skyledger.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
)
from skyledger.llm.packing import pack_documents
from skyledger.llm.search import SearchIndex
from skyledger.llm.style_tree import extract_main_text
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import Vocabulary
from skyledger.storage.scratch import create_session_temp_folder


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 100th document."""
    documents = read_table(spark, data_dir, "documents")
    index = SearchIndex.build(
        documents, create_session_temp_folder(spark, "search-index").uri
    )
    queries = documents.filter("doc_id % 100 = 0").withColumnRenamed(
        "doc_id", "query_id"
    )
    return index.search(queries, k=10)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and duplicate group at cosine similarity >= 0.95."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def find_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.8 over four-word shingles."""
    config = NearDuplicateConfig(shingle_words=4, percent=80)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), config)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences (EOS id 1) and return each chunk's position."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(spark), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting profiles on the two thirds not ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    profiles = fit_language_profiles(documents.filter(~F.col("held_out")))
    predictions = identify_languages(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for cyclic source weights 5, 2, 1 and a 150% budget."""
    documents = read_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(documents, (5, 2, 1))
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2).report()


def round_trip_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, length and checksum."""
    path = create_session_temp_folder(spark, "token-files").uri
    write_token_files(
        read_table(spark, data_dir, "documents"), path, Vocabulary(spark), end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)
