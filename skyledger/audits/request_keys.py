"""Audit of configured locations for failing, renamed or redundant request keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.responses import (
    classify_failure,
    extract_record_metadata,
    skimmed_body,
)
from skyledger.storage.scratch import materialize


def audit_request_keys(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Report each configured key's failures, last resolved city and that city's key count."""
    configured_keys = locations.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("times_listed")
    )

    parsed_body = F.col("answer")
    attempt = F.struct("responded_at", "response_id")
    success = F.when(
        classify_failure(parsed_body).isNull(),
        F.struct(
            attempt.alias("attempt"),
            extract_record_metadata(parsed_body)["city"].alias("city"),
        ),
    )
    response_stats = (
        responses.withColumn("answer", skimmed_body())
        .select("request_key", success.alias("success"))
        .groupBy("request_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("success").isNull()).alias("failures"),
            F.max("success").alias("last"),
        )
        .withColumns(
            {"last_success": F.col("last.attempt"), "city": F.col("last.city")}
        )
        .drop("last")
    )
    key_stats = materialize(configured_keys.join(response_stats, "request_key", "left"))

    # Every response after the last success is a failure, so this pass can skip parsing the bodies.
    trailing_failures = (
        responses.join(key_stats.filter(F.col("failures") > 0), "request_key")
        .filter(F.col("last_success").isNull() | (attempt > F.col("last_success")))
        .groupBy("request_key")
        .agg(F.count(F.lit(1)).alias("trailing_failures"))
    )
    keys_per_city = key_stats.groupBy("city").agg(
        F.count(F.lit(1)).alias("keys_for_city")
    )
    count_columns = ["requests", "failures", "trailing_failures"]
    return (
        key_stats.join(trailing_failures, "request_key", "left")
        .join(keys_per_city, "city", "left")
        .fillna(0, count_columns)
        .select(
            "request_key",
            "times_listed",
            *count_columns,
            F.col("last_success.responded_at").alias("last_success_at"),
            "city",
            "keys_for_city",
        )
    )
