"""The hourly job: extract, store, transform and load, with output persisted between stages.

Each stage uses the lake's run log to find runs that passed the previous stage and that it has not
yet completed. A stage can therefore be scheduled independently, retried or resumed, and it
processes any backlog in a single batch. A run's recorded pass or fail result is final.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_run_id
from skyledger.plans.extract import extract_runs, require_nonempty
from skyledger.plans.lake import RUN_OUTCOME_SCHEMA, Lake
from skyledger.plans.load import load_runs
from skyledger.plans.reports import RunOutcome
from skyledger.plans.store import store_runs
from skyledger.plans.transform import transform_runs
from skyledger.settings import (
    NO_MIRROR,
    DatabaseSettings,
    MirrorSettings,
    ServiceSettings,
)
from skyledger.sinks.database import Database
from skyledger.sinks.serving import get_affected_dates
from skyledger.sources.service import Transport, fetch_observations, http_get
from skyledger.storage.lease import sole_writer

log = logging.getLogger(__name__)

STAGES = ("extract", "store", "transform", "load")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for a stage that raises an exception."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=3)


NO_RETRIES = RetryPolicy(retries=0)


@dataclass(frozen=True)
class HourlyJob:
    """Job configuration, with one entry point per stage.

    ``locations`` has a ``request_key`` column. ``service`` is either the live service's URL and API
    key or a DataFrame of recorded responses to replay. Only the extract stage needs these two.
    """

    lake: Lake
    locations: DataFrame | None = None
    service: ServiceSettings | DataFrame | None = None
    mirror: MirrorSettings = NO_MIRROR
    database: DatabaseSettings | None = None
    transport: Transport = http_get

    def run(self, policy: RetryPolicy = NO_RETRIES) -> list[RunOutcome]:
        """Run the four stages in order. If one raises, retry it from its persisted input."""
        stages = (self.extract, self.store, self.transform, self.load)
        return [outcome for stage in stages for outcome in with_retries(stage, policy)]

    def extract(self) -> list[RunOutcome]:
        """Archive the service responses. A run with no successful requests fails.

        A failed poll of the live service also raises, because a retry may succeed.
        """
        if self.locations is None or self.service is None:
            raise ValueError("the extract stage needs locations and a service")
        is_live = isinstance(self.service, ServiceSettings)
        with sole_writer(self.lake.folder):
            responses = self._unextracted(self._poll() if is_live else self.service)
            outcomes = self._record(
                "extract", extract_runs(self.lake, responses, self.locations)
            )
        if is_live:
            require_nonempty(outcomes)
        return outcomes

    def store(self) -> list[RunOutcome]:
        """Mirror, validate and flatten the archived runs."""
        return self._advance(
            "store", lambda runs: store_runs(self.lake, runs, self.mirror)
        )

    def transform(self) -> list[RunOutcome]:
        """Clean, validate and summarize the staged runs."""
        read_staged = self.lake.staged_runs.read
        return self._advance(
            "transform", lambda runs: transform_runs(self.lake, read_staged(runs))
        )

    def load(self) -> list[RunOutcome]:
        """Load the transformed runs into the serving tables and, if configured, the database."""
        self.lake.tables.create()
        return self._advance("load", self._load_and_export)

    def outcomes(self) -> DataFrame:
        """Return each run's successful request count, failed stage (if any) and readings loaded."""

        def sum_records(stage: str) -> Column:
            return F.sum(F.when(F.col("stage") == stage, F.col("records")).otherwise(0))

        entries = self.lake.run_log.read()
        return entries.groupBy("run_id").agg(
            sum_records("extract").alias("cities_count"),
            F.max(F.when(~F.col("passed"), F.col("stage"))).alias("failed_stage"),
            sum_records("load").alias("readings_loaded"),
        )

    def _poll(self) -> DataFrame:
        """Fetch a new run's responses and persist them with those of any interrupted extraction."""
        last_poll = self.lake.last_poll
        responses = fetch_observations(self.locations, self.service, self.transport)
        last_poll.publish(self._unextracted(last_poll.read()).unionByName(responses))
        return last_poll.read()

    def _unextracted(self, responses: DataFrame) -> DataFrame:
        with_run_id = responses.withColumn(
            "run_id", format_run_id(F.col("run_started_at"))
        )
        return with_run_id.join(self._finished("extract"), "run_id", "left_anti").drop(
            "run_id"
        )

    def _load_and_export(self, run_ids: list[str]) -> list[RunOutcome]:
        outcomes = load_runs(self.lake, run_ids)
        if self.database is not None:
            dates = get_affected_dates(self.lake.run_readings.read(run_ids))
            Database(self.lake.spark, self.database).export(self.lake.tables, dates)
        return outcomes

    def _advance(
        self, stage: str, process_runs: Callable[[list[str]], list[RunOutcome]]
    ) -> list[RunOutcome]:
        with sole_writer(self.lake.folder):
            ready = self._finished(STAGES[STAGES.index(stage) - 1]).filter("passed")
            pending = ready.join(self._finished(stage), "run_id", "left_anti")
            run_ids = [row.run_id for row in pending.select("run_id").collect()]
            return self._record(stage, process_runs(run_ids) if run_ids else [])

    def _finished(self, stage: str) -> DataFrame:
        return self.lake.run_log.read().filter(F.col("stage") == stage)

    def _record(self, stage: str, outcomes: list[RunOutcome]) -> list[RunOutcome]:
        if outcomes:
            table = pa.Table.from_pylist([outcome._asdict() for outcome in outcomes])
            metadata = {"stage": F.lit(stage), "finished_at": F.current_timestamp()}
            entries = self.lake.spark.createDataFrame(
                table, RUN_OUTCOME_SCHEMA
            ).withColumns(metadata)
            run_log = self.lake.run_log
            run_log.publish(run_log.read().unionByName(entries))
        return outcomes


def with_retries(
    stage: Callable[[], list[RunOutcome]], policy: RetryPolicy
) -> list[RunOutcome]:
    """Call ``stage``, retrying per ``policy`` and propagating the final attempt's exception."""
    for retries_left in range(policy.retries, 0, -1):
        try:
            return stage()
        except Exception:
            log.exception(
                "stage failed; %d more attempts, the next in %s",
                retries_left,
                policy.delay,
            )
            time.sleep(policy.delay.total_seconds())
    return stage()
