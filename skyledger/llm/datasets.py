"""Corpus tables, each stored as ``<name>.parquet`` (a file or directory) in one data directory.

``documents``      doc_id, text, lang, source, n_chars
``embeddings``     vec_id, embedding
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure

# Texts are long, so default-sized Arrow batches would use much of a worker's memory.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and use a small Arrow batch size unless one is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for text processing and read a corpus table."""
    return configure_for_text(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )
