"""Classify weather API responses into failures and timestamped records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_values import parse_keys, strict_cast, drop_key
from skyledger.functions.times import format_instant, format_run_id
from skyledger.schemas import TEXT, struct
from skyledger.session import built_once

EXTRACTED_AT_KEY = "_extracted_at"
# The fields that identify a record.
RECORD_METADATA_SCHEMA = struct(name=TEXT, _extracted_at=TEXT)


def filter_configured_requests(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep responses whose ``request_key`` is in ``locations`` and add their ``run_id``.

    Duplicate keys in ``locations`` do not duplicate responses.
    """
    configured_responses = responses.join(
        locations.select("request_key").distinct(), "request_key", "left_semi"
    )
    return configured_responses.withColumn(
        "run_id", format_run_id(F.col("run_started_at"))
    )


@built_once
def skimmed_body() -> Column:
    """Parse the body's :data:`RECORD_METADATA_SCHEMA` fields; null unless it is one valid JSON object."""
    return parse_keys(F.col("body"), *RECORD_METADATA_SCHEMA.names)


def classify_failure(parsed_body: Column | None = None) -> Column:
    """Return a request's error category, or null on success. Pass ``parsed_body`` if available.

    The client's error message includes the URL with the API key, so only the category is kept.
    """
    status = F.col("http_status")
    parsed_body = skimmed_body() if parsed_body is None else parsed_body
    return (
        F.when(status.isNull() & F.col("error_text").startswith("Timeout"), "timeout")
        .when(status.isNull(), "transport")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .when(parsed_body.isNull(), "bad_body")
    )


def classify_responses(requests: DataFrame) -> DataFrame:
    """Return each request with either an ``error`` or a timestamped ``payload``, omitting secrets."""
    classified = requests.withColumn("error", classify_failure())
    payload = F.when(F.col("error").isNull(), _body_with_timestamp()).alias("payload")
    return classified.select(
        "response_id", "run_id", "request_key", "http_status", "error", payload
    )


def failed_requests(requests: DataFrame) -> DataFrame:
    """Return one row per failed request with its ``error`` category, omitting secrets."""
    return (
        classify_responses(requests).drop("payload").filter(F.col("error").isNotNull())
    )


def get_timestamped_records(requests: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``payload`` of each successful request.

    The payload is the response body as single-line JSON, with the response timestamp added.
    """
    successful_requests = requests.filter(classify_failure().isNull())
    return successful_requests.select("run_id", _body_with_timestamp().alias("payload"))


def extract_record_metadata(record: Column) -> dict[str, Column]:
    """Extract ``extracted_at`` and ``city`` from a record with the :data:`RECORD_METADATA_SCHEMA` fields.

    Non-string values become null.
    """
    return {
        "extracted_at": strict_cast(record[EXTRACTED_AT_KEY], TEXT),
        "city": strict_cast(record["name"], TEXT),
    }


def with_record_metadata(records: DataFrame) -> DataFrame:
    """Add ``extracted_at`` and ``city`` columns parsed from each timestamped record's payload."""
    parsed_records = records.withColumn(
        "record", parse_keys(F.col("payload"), *RECORD_METADATA_SCHEMA.names)
    )
    metadata_columns = extract_record_metadata(F.col("record"))
    return parsed_records.withColumns(metadata_columns).select(
        "run_id", *metadata_columns, "payload"
    )


@built_once
def _body_with_timestamp() -> Column:
    """Insert the timestamp into a valid body's JSON text, preserving all other fields as sent."""
    body = F.col("body")
    # In valid JSON a raw line break can only be whitespace between tokens.
    trimmed = F.btrim(
        F.replace(F.replace(body, F.lit("\n")), F.lit("\r")), F.lit(" \t")
    )
    may_have_timestamp = body.contains(EXTRACTED_AT_KEY) | body.contains("\\u00")
    has_timestamp = may_have_timestamp & F.array_contains(
        F.json_object_keys(body), EXTRACTED_AT_KEY
    )
    without_timestamp = F.when(
        has_timestamp, drop_key(trimmed, EXTRACTED_AT_KEY)
    ).otherwise(trimmed)
    without_closing_brace = F.left(without_timestamp, F.length(without_timestamp) - 1)
    separator = F.when(without_timestamp.contains(":"), ",").otherwise("")
    timestamp = format_instant(F.col("responded_at"))
    return F.concat(
        without_closing_brace,
        separator,
        F.lit(f'"{EXTRACTED_AT_KEY}":"'),
        timestamp,
        F.lit('"}'),
    )
