"""The data lake layout: all job outputs under a single root folder."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.plans.reports import FindingsReport
from skyledger.schemas import BOOLEAN, DATE, INT, LONG, TEXT, TIMESTAMP, struct
from skyledger.session import configure
from skyledger.sinks.serving import ServingTables
from skyledger.sources.archive import RunArchive
from skyledger.storage.folders import Location
from skyledger.storage.scratch import create_session_temp_folder
from skyledger.storage.tables import DerivedTable, AppendTable, SnapshotTable

_RUN_KEY_SCHEMA = struct(run_id=TEXT)
_RECORD_KEY_SCHEMA = struct(file_path=TEXT, record_index=INT)

FAILED_REQUEST_SCHEMA = struct(
    response_id=LONG, run_id=TEXT, request_key=TEXT, http_status=INT, error=TEXT
)
REJECTED_RECORD_SCHEMA = struct(
    batch=TEXT, file_name=TEXT, record_index=INT, reason=TEXT, payload=TEXT
)
REJECTED_BATCH_SCHEMA = struct(batch=TEXT, reason=TEXT)
COMPACTED_RECORD_SCHEMA = struct(
    _RECORD_KEY_SCHEMA, archive_date=DATE, city=TEXT, extracted_at=TEXT, payload=TEXT
)
RUN_OUTCOME_SCHEMA = struct(_RUN_KEY_SCHEMA, passed=BOOLEAN, records=LONG, detail=TEXT)


class Lake:
    """One deployment's archive, intermediate outputs, serving tables and reports."""

    def __init__(
        self, spark: SparkSession, root: str, stored_types: bool = True
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder = Location(spark, root)

        self.last_poll = SnapshotTable(folder / "last_poll", schemas.RESPONSE_SCHEMA)
        self.archive = RunArchive(folder / "archive")
        self.compacted = AppendTable(
            folder / "compacted",
            struct(COMPACTED_RECORD_SCHEMA, landed_at=TIMESTAMP),
            "archive_date",
        )

        self.staged_runs = _run_partitioned_table(
            folder / "staged_runs", schemas.FLAT_SCHEMA
        )
        self.staged_files = AppendTable(
            folder / "staged_files",
            struct(_RECORD_KEY_SCHEMA, _RUN_KEY_SCHEMA, schemas.FLAT_SCHEMA),
            "run_id",
        )
        self.run_readings = _run_partitioned_table(
            folder / "run_readings", schemas.READING_SCHEMA
        )
        self.run_summaries = _run_partitioned_table(
            folder / "run_summaries", schemas.SUMMARY
        )

        self.tables = ServingTables(folder / "tables", stored_types)

        reports = folder / "reports"
        self.failed_requests = DerivedTable(
            reports / "failed_requests", FAILED_REQUEST_SCHEMA, "run_id"
        )
        self.rejected_records = FindingsReport(
            reports / "rejected_records", REJECTED_RECORD_SCHEMA
        )
        self.refused_batches = FindingsReport(
            reports / "refused_batches", REJECTED_BATCH_SCHEMA
        )
        self.unflattenable = AppendTable(
            reports / "unflattenable",
            struct(schemas.RAW_OBSERVATION_SCHEMA, reason=TEXT),
        )
        self.faulty_readings = AppendTable(
            reports / "faulty_readings",
            struct(self.tables.readings.schema, reason=TEXT),
        )
        self.faulty_summaries = AppendTable(
            reports / "faulty_summaries",
            struct(self.tables.summary.schema, reason=TEXT),
        )
        # Gains four rows an hour and is read by every stage. Rewritten to avoid small files.
        self.run_log = SnapshotTable(
            reports / "run_log",
            struct(RUN_OUTCOME_SCHEMA, stage=TEXT, finished_at=TIMESTAMP),
        )

    @classmethod
    def temporary(cls, spark: SparkSession, stored_types: bool = True) -> "Lake":
        """Create a lake in the cluster's shared folder for the lifetime of the application."""
        return cls(spark, create_session_temp_folder(spark, "lake").uri, stored_types)


def _run_partitioned_table(folder: Location, schema: StructType) -> DerivedTable:
    return DerivedTable(folder, struct(_RUN_KEY_SCHEMA, schema), "run_id")
