"""Recommended Spark session settings. The library produces the same results without them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One repository can account for a third of the rows, so skew handling is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starwake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The deployment sets the master, memory and shuffle partitions."""
    settings = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for layouts that Spark cannot coalesce later.

    In local mode, this is capped at one partition per core.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
