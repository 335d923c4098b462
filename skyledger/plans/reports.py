"""Report run outcomes and rejected or quarantined data.

Runs occur about once an hour and are logged individually. Files, records and requests can number in
the millions, so each gets a row in a report table and only their counts are logged.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.keys import join_null_safe
from skyledger.schemas import DATE, struct
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import AppendTable

log = logging.getLogger(__name__)


class RunOutcome(NamedTuple):
    """A stage's result for one run: the output location and row count, or the failure reason."""

    run_id: str
    passed: bool
    records: int
    detail: str


def log_outcomes(stage: str, outcomes: Iterable[RunOutcome]) -> list[RunOutcome]:
    """Log each run's outcome, with failures as errors, and return the outcomes sorted by run id."""
    sorted_outcomes = sorted(outcomes)
    for run in sorted_outcomes:
        if run.passed:
            log.info(
                "%s: run %s has %d rows in %s",
                stage,
                run.run_id,
                run.records,
                run.detail,
            )
        else:
            log.error("%s: run %s failed: %s", stage, run.run_id, run.detail)
    return sorted_outcomes


def log_counts(counts: Mapping[str, int], label: str, folder: Location) -> None:
    """Log the number of findings per category and the location of the report table."""
    for category, count in sorted(counts.items()):
        log.warning("%d %s (%s), listed in %s", count, label, category, folder)


class FindingsReport:
    """A report of findings, each identified by its ``batch`` and position and recorded once.

    Partitioned by the date in the batch name, so deduplication reads only the matching partitions.
    """

    def __init__(self, folder: Location, schema: StructType) -> None:
        self.folder = folder
        self._schema = schema
        self._table = AppendTable(folder, struct(schema, run_date=DATE), "run_date")

    def read(self) -> DataFrame:
        """Return all findings."""
        return self._table.read().drop("run_date")

    def add(self, findings: DataFrame, label: str) -> None:
        """Append findings that have no exact match in the report, and log counts by ``reason``."""
        date_str = F.regexp_extract("batch", r"([0-9]{8})_[0-9]{6}", 1)
        incoming = findings.to(self._schema).withColumn(
            "run_date", F.try_to_date(date_str, "yyyyMMdd")
        )
        with scratch_folder(self.folder.spark, "report") as scratch:
            incoming = materialize(incoming, scratch)
            stats = (
                incoming.groupBy(F.col("run_date").cast("string"), "reason")
                .count()
                .collect()
            )
            if stats:
                existing = self._table.read({row.run_date for row in stats})
                new_findings = join_null_safe(
                    incoming, existing, incoming.columns, "left_anti"
                )
                self._table.append(self._table.balanced(new_findings))
        counts = Counter()
        for _, reason, count in stats:
            counts[reason] += count
        log_counts(counts, label, self.folder)


def set_aside(df: DataFrame, label: str, table: AppendTable, delivery_id: str) -> None:
    """Quarantine rows with their ``reason``, keeping duplicates. Idempotent per ``delivery_id``."""
    table.append(table.balanced(df), delivery_id)
    counts = table.read_delivery(delivery_id).groupBy("reason").count().collect()
    log_counts(dict(counts), label, table.folder)


def compute_content_id(df: DataFrame) -> str:
    """Return a delivery id built from the row count and an order-independent content hash."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    ).first()
    return f"n{count}h{int(hash_sum or 0) % 2**64:016x}"
