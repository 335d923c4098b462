"""The transform stage: produce cleaned readings and a summary for each staged run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_readings
from skyledger.operators.quality import broken_rules, quality_gate
from skyledger.operators.spread import RunPartitioner
from skyledger.operators.summary import daily_summary
from skyledger.plans.lake import Lake
from skyledger.plans.reports import RunOutcome, log_outcomes
from skyledger.schemas import READING_KEY, SUMMARY_KEY


def transform_runs(lake: Lake, staged: DataFrame) -> list[RunOutcome]:
    """Clean each run in ``staged`` independently and write those that pass the quality gate.

    The gate reads only the columns it validates, and the readings are shuffled and written once.
    All runs share the same few Spark jobs, whether there is one run or a backlog of thousands.
    """
    readings = lake.run_readings
    summaries = lake.run_summaries
    outcomes = log_quality_results(quality_gate(staged), readings.folder.uri)
    passing = staged.filter(
        ~F.col("run_id").isin(*[r.run_id for r in outcomes if not r.passed])
    )
    partitioner = RunPartitioner(passing)
    repartition = partial(partitioner.arrange, key=READING_KEY)
    readings.replace_partitions(
        clean_readings(passing, within=partitioner.COLUMNS, arrange=repartition)
    )
    cleaned = readings.read(run.run_id for run in outcomes if run.passed)
    repartitioned = partitioner.arrange(cleaned, SUMMARY_KEY)
    summaries.replace_partitions(
        daily_summary(repartitioned, within=partitioner.COLUMNS)
    )
    return outcomes


def log_quality_results(
    quality_results: DataFrame, destination: str
) -> list[RunOutcome]:
    """Log each run's quality gate result, including the violated rules for failed runs."""
    passed = F.col("passed")
    outcomes_df = quality_results.select(
        "run_id",
        passed,
        F.when(passed, F.col("readings")).otherwise(0),
        F.when(passed, destination).otherwise(broken_rules()),
    )
    return log_outcomes("transform", map(RunOutcome._make, outcomes_df.collect()))
