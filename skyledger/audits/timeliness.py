"""Timeliness audits for the hourly job schedule and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour, hour_start
from skyledger.operators.cleaning import drop_incomplete, parse_extracted_at
from skyledger.schemas import READING_KEY


def audit_run_schedule(responses: DataFrame) -> DataFrame:
    """Report the runs started and a ``status`` for each clock hour from the first run to the last.

    The status is ``missed`` if no run started, ``overran`` if responses were still arriving when
    the next hour began, ``repeated`` if multiple runs started, and ``on_schedule`` otherwise.
    """
    started_at = F.col("run_started_at")
    hour = F.col("hour")
    hourly_stats = responses.groupBy(epoch_hour(started_at).alias("hour")).agg(
        F.count_distinct(started_at).alias("runs"),
        F.count(F.lit(1)).alias("requests"),
        F.max("responded_at").alias("finished_at"),
    )
    time_range = responses.agg(
        F.min(started_at).alias("first"), F.max(started_at).alias("last")
    )
    all_hours = F.sequence(epoch_hour(F.col("first")), epoch_hour(F.col("last")))
    status = (
        F.when(F.col("runs") == 0, "missed")
        .when(F.col("finished_at") >= hour_start(hour + 1), "overran")
        .when(F.col("runs") > 1, "repeated")
        .otherwise("on_schedule")
    )
    return (
        time_range.select(F.explode(all_hours).alias("hour"))
        .join(hourly_stats, "hour", "left")
        .fillna(0, ["runs", "requests"])
        .withColumns({"hour_start": hour_start(hour), "status": status})
        .select("hour_start", "runs", "requests", "finished_at", "status")
    )


def compute_delivery_delays(staged: DataFrame) -> DataFrame:
    """Count each poll date's readings by days until first staged, with the latest new arrival."""
    timestamped = parse_extracted_at(drop_incomplete(staged)).filter(
        "extracted_at IS NOT NULL"
    )
    first_arrivals = timestamped.groupBy(*READING_KEY).agg(
        F.min("staged_at").alias("staged_at")
    )
    days_late = F.datediff("staged_at", "extracted_at")
    return first_arrivals.groupBy(
        F.col("extracted_at").cast("date").alias("ingested_date")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(days_late <= 0).alias("same_day"),
        F.count_if(days_late == 1).alias("next_day"),
        F.count_if(days_late > 1).alias("later"),
        F.max("staged_at").alias("last_gained_at"),
    )
