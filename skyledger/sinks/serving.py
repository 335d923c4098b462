"""The readings table and its daily summary, kept consistent without transactions.

Readings are append-only and existing keys are skipped. Each date's summary is always recomputed
from all of that date's readings. Both steps are therefore safe to retry after a failure.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.conform import enforce_column_constraints
from skyledger.operators.keys import join_null_safe, require_unique
from skyledger.operators.row_ids import assign_row_ids
from skyledger.operators.summary import daily_summary
from skyledger.schemas import LONG, READING_KEY, SUMMARY_KEY, TEXT, struct
from skyledger.storage.folders import Location
from skyledger.storage.lease import sole_writer
from skyledger.storage.rewrite import resume_pending_rewrite
from skyledger.storage.scratch import materialize, scratch_folder
from skyledger.storage.tables import DerivedTable, AppendTable, Table

log = logging.getLogger(__name__)

READINGS = "weather_readings"
SUMMARY = "weather_summary"

# ISO dates, with a None entry for null timestamps. None instead of a list means all dates.
Dates = list[str | None] | None


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: appended readings have ids from ``first_id`` and fall within ``dates``."""

    first_id: int
    dates: Dates


def get_affected_dates(df: DataFrame) -> list[str | None]:
    """Collect the distinct ``ingested_date`` values. One entry per day keeps the list small."""
    dates = (
        df.select("ingested_date")
        .distinct()
        .select(F.col("ingested_date").cast("string"))
    )
    return [row.ingested_date for row in dates.collect()]


def filter_new_readings(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return readings absent from ``existing``, using a null-safe anti join on city and time."""
    return join_null_safe(
        readings, existing.select(*READING_KEY), READING_KEY, "left_anti"
    )


class ServingTables:
    """``weather_readings`` and ``weather_summary`` in one folder, both partitioned by date.

    With ``stored_types``, measures are ``decimal(6,2)`` and text lengths are limited to match the
    export database. Otherwise, measures are doubles and no limits apply. The optional ``batch``
    column identifies each reading's source run or file.
    """

    def __init__(self, folder: Location, stored_types: bool = True) -> None:
        reading_schema = (
            schemas.STORED_READING_SCHEMA if stored_types else schemas.READING_SCHEMA
        )
        summary_schema = (
            schemas.STORED_SUMMARY_SCHEMA if stored_types else schemas.SUMMARY
        )
        self.folder = folder
        self.stored_types = stored_types
        id_schema = struct(id=LONG)
        self.readings = AppendTable(
            folder / READINGS,
            struct(id_schema, reading_schema, batch=TEXT),
            "ingested_date",
        )
        self.summary = DerivedTable(
            folder / SUMMARY, struct(id_schema, summary_schema), "ingested_date"
        )

    def create(self) -> None:
        """Create both tables if they do not exist."""
        self.readings.create()
        self.summary.create()

    def create_views(self) -> None:
        """Register the current contents of each table as a temporary view of the same name."""
        self.readings.read().createOrReplaceTempView(READINGS)
        self.summary.read().createOrReplaceTempView(SUMMARY)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lease, completing any interrupted rewrite on entry."""
        with sole_writer(self.folder):
            resume_pending_rewrite(self.readings)
            resume_pending_rewrite(self.summary)
            yield

    def adopt(self, readings: DataFrame, summary: DataFrame | None = None) -> None:
        """Import rows into empty tables without validation, as one fragment per date and batch."""
        with self.writing():
            if not (self.readings.is_empty() and self.summary.is_empty()):
                raise ValueError(f"the tables in {self.folder} are not new")
            rebalanced = readings.hint("rebalance", "ingested_date", "batch")
            self.readings.append(rebalanced, delivery=F.col("batch"))
            if summary is not None:
                self.summary.replace_all(self.summary.balanced(summary))

    def load(self, readings: DataFrame, id_order: Sequence[str] = ()) -> LoadResult:
        """Append new readings, then refresh the summary for the affected dates."""
        result = self.append_readings(readings, id_order)
        self.refresh_summary()
        return result

    def append_readings(
        self, readings: DataFrame, id_order: Sequence[str] = ()
    ) -> LoadResult:
        """Append readings with new keys, assigning increasing ids ordered by ``id_order``.

        ``readings`` must have one row per key. Existing keys are read only for the affected dates,
        which are marked as pending a summary refresh before any rows are appended.
        """
        with self.writing(), scratch_folder(readings.sparkSession, "append") as scratch:
            self.create()
            dates = None
            if not self.readings.is_empty():
                readings = materialize(readings, scratch)
                dates = get_affected_dates(readings)
            pending = self._due_dates()
            self.mark_due(
                None if dates is None or pending is None else list({*dates, *pending})
            )
            first_id = allocate_first_id(self.readings, dates)
            new_readings = filter_new_readings(readings, self.readings.read(dates))
            self.readings.append(self._numbered(new_readings, first_id, id_order))
        return LoadResult(first_id, dates)

    def refresh_summary(self) -> None:
        """Recompute pending summary partitions from all their readings, leaving others unchanged.

        Dates stay pending until the refresh succeeds, so this also recovers from interrupted jobs.
        """
        with self.writing():
            dates = self._due_dates()
            summary = self.summary.balanced(daily_summary(self.readings.read(dates)))
            first_id = allocate_first_id(self.summary, dates)
            self.summary.replace_partitions(assign_row_ids(summary, first_id))
            self.mark_due([])
        log.info(
            "refreshed %s dates in %s",
            "all" if dates is None else len(dates),
            self.folder,
        )

    def rebuild(self, readings: DataFrame) -> None:
        """Overwrite both tables with ``readings`` and their summary."""
        with self.writing():
            self.create()
            self.mark_due(None)
            self.readings.replace_all(
                self._numbered(readings, _reset_id_sequence(self.readings), ())
            )
            self._replace_summary(daily_summary(self.readings.read()))
            self.mark_due([])
        log.info("rebuilt both tables in %s", self.folder)

    def replace_summary(self, summary: DataFrame) -> None:
        """Overwrite the summary table. Duplicate keys raise before any existing data is removed."""
        with self.writing(), scratch_folder(summary.sparkSession, "summary") as scratch:
            summary = materialize(summary, scratch)
            require_unique(summary, SUMMARY_KEY)
            self._replace_summary(summary)

    def mark_due(self, dates: Dates) -> None:
        """Record the dates that the next summary refresh must recompute."""
        (self.summary.notes / "due_dates.json").write_text(json.dumps(dates))

    def _replace_summary(self, summary: DataFrame) -> None:
        # Ignore corrupt files so they cannot block the overwrite that replaces them.
        first_id = allocate_first_id(self.summary, None, ignoreCorruptFiles="true")
        self.summary.replace_all(
            assign_row_ids(self.summary.balanced(summary), first_id)
        )

    def _due_dates(self) -> Dates:
        return json.loads((self.summary.notes / "due_dates.json").read_text() or "null")

    def _numbered(
        self, readings: DataFrame, first_id: int, id_order: Sequence[str]
    ) -> DataFrame:
        if "batch" not in readings.columns:
            readings = readings.withColumn("batch", F.lit(None).cast("string"))
        if id_order:
            with_ids = assign_row_ids(readings, first_id, [*id_order, *READING_KEY])
        else:
            with_ids = assign_row_ids(self.readings.balanced(readings), first_id)
        return enforce_column_constraints(with_ids) if self.stored_types else with_ids


def allocate_first_id(
    table: Table, dates: Dates, scan_all: bool = False, **options: str
) -> int:
    """Allocate the first id for a write to ``dates``: the table's id high-water mark plus one.

    Each write records its first id and target partitions up front. The maximum id can then be found
    in the previous write's rows without a full table scan, even if that write was only partial.
    Set ``scan_all`` to also account for ids from external writers.
    """
    last_write = json.loads((table.notes / "last_write.json").read_text() or "{}")
    min_id = last_write.get("first_id", 1)
    existing = table.read(None if scan_all else last_write.get("dates"), **options)
    latest_rows = existing.filter(F.col("id") >= min_id)
    max_id = None if table.is_empty() else latest_rows.agg(F.max("id")).first()[0]
    return _record_write_intent(table, min_id if max_id is None else max_id + 1, dates)


def _reset_id_sequence(table: Table) -> int:
    return _record_write_intent(table, 1, None)


def _record_write_intent(table: Table, first_id: int, dates: Dates) -> int:
    intent = {"first_id": first_id, "dates": dates}
    (table.notes / "last_write.json").write_text(json.dumps(intent))
    return first_id
