"""Poll the weather API from the executors, with one request per location."""

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.row_ids import with_positions
from skyledger.schemas import RESPONSE_SCHEMA
from skyledger.session import register_module_by_value
from skyledger.settings import ServiceSettings
from skyledger.storage.scratch import create_session_temp_folder

register_module_by_value(__name__)

# Takes a URL and a timeout in seconds, and returns the response status and body.
Transport = Callable[[str, float], tuple[int, str]]
Clock = Callable[[], datetime]

_FETCH_RESULT_SCHEMA = StructType(
    [f for f in RESPONSE_SCHEMA if f.name != "run_started_at"]
)
_MAX_THREADS_PER_TASK = 16


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET and return the status and body, even for HTTP errors. Network errors raise."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch_observations(
    locations: DataFrame,
    settings: ServiceSettings,
    transport: Transport = http_get,
    clock: Clock = utc_now,
    requests_per_thread: int = 200,
) -> DataFrame:
    """Fetch the current weather for each distinct ``request_key`` in a single polling run.

    Returns one ``RESPONSE_SCHEMA`` row per request, each with its own response timestamp. Failed
    requests are recorded as rows and do not abort the run. Results are materialized before being
    returned, because a lazy DataFrame would call the API again on every action.

    Keys are polled in sequential chunks of small tasks. The API's concurrency limit is filled with
    one task per core first, then with additional threads. Each chunk is persisted, so a task retry
    repeats at most ``requests_per_thread`` requests per thread.
    """
    spark = locations.sparkSession
    concurrency = settings.parallel_requests
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(concurrency, num_cores), math.ceil(concurrency / _MAX_THREADS_PER_TASK)
    )
    # Assign keys to threads, and threads to tasks, in round-robin order.
    partition_id = (F.col("position") % concurrency % num_tasks).cast("int")
    threads_per_task = [
        len(range(task, concurrency, num_tasks)) for task in range(num_tasks)
    ]
    base_url = settings.url
    timeout = settings.timeout_seconds
    common_params = {"appid": settings.access_key, "units": settings.units}
    arrow_schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)

    def send_request(key: str, position: int) -> dict:
        query = urllib.parse.urlencode({"q": key, **common_params})
        url = f"{base_url}{'&' if '?' in base_url else '?'}{query}"
        row = {"response_id": position, "request_key": key}
        start_time = time.monotonic()
        try:
            row["http_status"], row["body"] = transport(url, timeout)
        except (OSError, http.client.HTTPException) as error:
            row["error_text"] = _get_error_type(error)
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        return row | {"responded_at": clock(), "elapsed_ms": elapsed_ms}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(
            threads_per_task[TaskContext.get().partitionId()]
        ) as pool:
            for batch in batches:
                rows = pool.map(send_request, *batch.to_pydict().values())
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    run_started_at = clock()
    temp_folder = create_session_temp_folder(spark, "poll")
    keys = with_positions(
        locations.select("request_key").dropna().distinct(), scratch=temp_folder
    )
    chunk_size = concurrency * requests_per_thread
    for offset in range(0, max(keys.count(), 1), chunk_size):
        chunk = keys.where(F.col("position").between(offset, offset + chunk_size - 1))
        responses = chunk.repartitionById(num_tasks, partition_id).mapInArrow(
            fetch_partition, _FETCH_RESULT_SCHEMA
        )
        responses.write.parquet((temp_folder / f"answers/wave={offset}").uri)
    responses = spark.read.schema(_FETCH_RESULT_SCHEMA).parquet(
        (temp_folder / "answers").uri
    )
    return responses.withColumn("run_started_at", F.lit(run_started_at)).select(
        *RESPONSE_SCHEMA.names
    )


def _get_error_type(error: Exception) -> str:
    """Return only the error's type name, since its message may contain the API key."""
    reason = getattr(error, "reason", None)
    cause = reason if isinstance(reason, Exception) else error
    return "Timeout" if isinstance(cause, TimeoutError) else type(cause).__name__
