"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so only changed documents need to be tokenized. Deltas are rows with
``GROUP_COLUMNS`` and ``MEASURE_COLUMNS``; any number can be unioned and committed as one batch.
"""

import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyledger.llm.frames import to_valid_utf8
from skyledger.llm.tokenizing import Vocabulary
from skyledger.storage.folders import Location
from skyledger.storage.lease import sole_writer
from skyledger.storage.tables import conform_to_schema, create_empty_df

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in GROUP_COLUMNS]
    + [StructField(name, LongType()) for name in MEASURE_COLUMNS]
)


def compute_insert_deltas(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the deltas that add ``documents`` (``source``, ``lang``, ``text``) to the totals.

    Texts are not truncated. A null or empty text counts as a document with zero tokens, a null
    source or language forms its own group, and rows are not deduplicated. Other columns are ignored.
    """
    return documents.select(
        "source",
        "lang",
        F.lit(vocabulary.version).alias("tokenizer_version"),
        F.lit(1).alias("n_documents"),
        vocabulary.count(to_valid_utf8("text")).alias("n_tokens"),
        F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
    )


def compute_delete_deltas(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the deltas that subtract ``documents``, which must match the rows as inserted."""
    return compute_insert_deltas(documents, vocabulary).withColumns(
        {name: -F.col(name) for name in MEASURE_COLUMNS}
    )


def compute_update_deltas(
    before: DataFrame, after: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the deltas for documents whose text, source or language has changed."""
    return compute_delete_deltas(before, vocabulary).unionByName(
        compute_insert_deltas(after, vocabulary)
    )


@dataclass(frozen=True)
class TokenCountStore:
    """Stores a snapshot of the totals after each batch under ``versions/<number>-<batch id>``.

    Each version is written to a staging folder and then renamed into place. The rename both
    publishes the totals and records the batch, so a commit is safe to retry after any failure.
    """

    folder: Location

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [
            unquote(name.partition("-")[2])
            for name in (self.folder / "versions").names()
        ]

    def totals(self, after_batch: str | None = None) -> DataFrame:
        """Return one row per non-empty group, as of ``after_batch`` or the latest batch.

        A new store returns an empty DataFrame.
        """
        batch_ids = self.batches()
        version_number = (
            len(batch_ids) - 1 if after_batch is None else batch_ids.index(after_batch)
        )
        if version_number < 0:
            return create_empty_df(self.folder.spark, TOTALS_SCHEMA)
        return self._read(self._version(version_number, batch_ids[version_number]))

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply the deltas idempotently; return False if ``batch_id`` is already committed.

        The signature matches a ``foreachBatch`` callback. A replayed batch is skipped without
        being read. A batch that would leave invalid totals, by deleting data that was never
        inserted, raises ``ValueError`` and leaves the store unchanged.
        """
        with sole_writer(self.folder):
            batch_ids = self.batches()
            if str(batch_id) in batch_ids:
                return False
            sums = [F.zeroifnull(F.sum(name)).alias(name) for name in MEASURE_COLUMNS]
            totals = (
                self.totals()
                .union(conform_to_schema(deltas, TOTALS_SCHEMA))
                .groupBy(*GROUP_COLUMNS)
                .agg(*sums)
            )
            staging = self.folder / "pending" / uuid.uuid4().hex
            totals.filter(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0).write.parquet(
                staging.uri
            )

            is_invalid = (F.least(*MEASURE_COLUMNS) < 0) | (F.col("n_documents") == 0)
            if invalid_row := self._read(staging).filter(is_invalid).first():
                staging.file_system.delete(staging.hadoop_path, True)
                raise ValueError(f"batch {batch_id} would leave {invalid_row}")
            (self.folder / "versions").make_folder()
            staging.move_to(self._version(len(batch_ids), str(batch_id)))
            return True

    def _version(self, version_number: int, batch_id: str) -> Location:
        return (
            self.folder
            / "versions"
            / f"{version_number:09d}-{quote(batch_id, safe='')}"
        )

    def _read(self, location: Location) -> DataFrame:
        return self.folder.spark.read.schema(TOTALS_SCHEMA).parquet(location.uri)
