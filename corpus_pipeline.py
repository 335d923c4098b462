"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` whose result is saved as Parquet and read back
as the next stage's ``docs``, so losing an executor never recomputes an earlier stage. All stages
but the last preserve their input columns, whatever their names. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.datasets import configure_for_text, read_table
from skyledger.llm.language import filter_by_language_score, fit_language_profiles
from skyledger.llm.mixing import mix_sources, assign_cyclic_weights
from skyledger.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from skyledger.llm.packing import with_storage_position, pack_documents
from skyledger.llm.tokenizing import Vocabulary
from skyledger.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.3
DEDUP_CONFIG = NearDuplicateConfig(shingle_words=5, percent=80)
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles from the labels, set ``lang`` to the prediction, and filter by score.

    Drops texts that are null, empty, without letters or in an unknown script. Duplicates are kept.
    """
    configure_for_text(spark)
    return filter_by_language_score(
        docs, fit_language_profiles(docs), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id.

    Rows with no words or no id are kept.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs, DEDUP_CONFIG)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight and return the rows in stream order, each document zero to two times.

    A null source is treated as a separate source, and duplicate input rows count as one document.
    """
    configure_for_text(spark)
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, BUDGET_RATIO, MAX_EPOCHS).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in storage order, which matches the mixed stream's order.

    Returns document segments with their token ids; ``position`` distinguishes repeated documents.
    Null text is treated as empty.
    """
    vocabulary = Vocabulary(configure_for_text(spark))
    segments = pack_documents(
        with_storage_position(docs),
        vocabulary,
        EOD_TOKEN_ID,
        SEQUENCE_LENGTH,
        order_by="position",
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
