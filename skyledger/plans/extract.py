"""The extract stage: write service responses to the immutable raw archive."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_run_id
from skyledger.operators.responses import classify_responses, filter_configured_requests
from skyledger.plans.lake import Lake
from skyledger.plans.reports import RunOutcome, log_counts, log_outcomes
from skyledger.storage.scratch import materialize, scratch_folder


class EmptyExtractionError(RuntimeError):
    """Raised when every request in an extraction fails."""


def extract_runs(
    lake: Lake, responses: DataFrame, locations: DataFrame
) -> list[RunOutcome]:
    """Archive each run's successful responses with extraction metadata, and report the failures.

    A failed request does not affect other records. A run with no successful requests fails and
    archives nothing. Already archived runs are left unchanged and reported from their stored data.
    """
    start_times = responses.select("run_started_at").distinct()
    run_ids = {
        run
        for (run,) in start_times.select(
            format_run_id(F.col("run_started_at"))
        ).collect()
    }
    if not run_ids:
        return []
    failures = lake.failed_requests
    existing_runs = lake.archive.runs(run_ids)
    with scratch_folder(lake.spark, "extract") as scratch:
        requests = materialize(
            classify_responses(filter_configured_requests(responses, locations)),
            scratch,
        )
        request_counts = requests.groupBy("run_id", "error").count().collect()
        failures.replace_partitions(
            failures.balanced(requests.filter("error IS NOT NULL"))
        )
        lake.archive.add(requests.filter("error IS NULL"), run_ids)
    failure_counts = {
        f"{run}, {error}": count for run, error, count in request_counts if error
    }
    log_counts(failure_counts, "failed requests", failures.folder)

    folders = lake.archive.runs(run_ids)
    counts = {run: count for run, error, count in request_counts if error is None}
    if existing_runs:
        counts.update(
            lake.archive.read(existing_runs).groupBy("run_id").count().collect()
        )
    archived = [
        RunOutcome(run, True, count, folders[run].uri) for run, count in counts.items()
    ]
    empty = [RunOutcome(run, False, 0, "no_records") for run in run_ids - counts.keys()]
    return log_outcomes("extract", archived + empty)


def require_nonempty(outcomes: Collection[RunOutcome]) -> None:
    """Raise :class:`EmptyExtractionError` if runs were attempted but none produced a record."""
    if outcomes and not any(run.passed for run in outcomes):
        raise EmptyExtractionError(
            "every request failed: check the access key and the network"
        )
