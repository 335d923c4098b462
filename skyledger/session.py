"""Spark session setup: settings required for correctness and defaults tuned for performance."""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession

Built = TypeVar("Built")

REQUIRED_SETTINGS = {
    # Poll timestamps are timezone-naive UTC, as are all dates and hours derived from them.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One city, key or run can skew a join: split its partition even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

# These only take effect if they are set before the session starts.
STARTUP_SETTINGS = {
    # Recording the Python call site of every operator makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache all generated code for a load, so a stream compiles it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any preferred settings that are not already set."""
    defaults = {
        key: value
        for key, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "skyledger") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def built_once(func: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions returned by ``func`` per Spark application.

    Every operator in an expression is a JVM call, which adds up to seconds when each stage and
    micro-batch rebuilds the same expressions. Callers must not mutate the cached result.
    """

    @lru_cache(maxsize=16)
    def build_cached(_: SparkContext, *args, **kwargs) -> Built:
        return func(*args, **kwargs)

    @wraps(func)
    def wrapper(*args, **kwargs) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
