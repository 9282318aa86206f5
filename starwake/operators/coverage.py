"""Completeness checks for stored counts: missing hours, low-volume hours and reconciliation."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    when,
)

from starwake.clock import Instant, Period
from starwake.defaults import RETENTION_DAYS, WINDOW_HOURS
from starwake.functions.names import file_name_of_hour
from starwake.functions.time import (
    HOUR_SECONDS,
    from_hour_number,
    hour_number,
    is_final,
)
from starwake.operators.totals import in_period


def calendar_hours(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row for each ``hour`` that starts within the period."""
    start, end = (
        ceil(bound.timestamp() / HOUR_SECONDS) for bound in (period.since, period.until)
    )
    return spark.range(start, end, numPartitions=1).select(
        from_hour_number("id").alias("hour")
    )


def archive_hours(
    spark: SparkSession, as_of: Instant, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return ``(hour, file_name)`` for the complete hours before the current one."""
    hours_df = calendar_hours(spark, Period.hours_before(as_of, hours))
    return hours_df.withColumn("file_name", file_name_of_hour("hour"))


def hour_volumes(counts: DataFrame) -> DataFrame:
    """Return ``(hour, repos, stars)`` for each stored hour."""
    return counts.groupBy("hour").agg(
        count("*").alias("repos"), F.sum("count").alias("stars")
    )


def missing_hours(
    counts: DataFrame, as_of: Instant, hours: int = RETENTION_DAYS * 24
) -> DataFrame:
    """Report whether each preceding hour is stored and final, with gap details if it is missing."""
    stored = (
        in_period(counts, Period.hours_before(as_of, hours)).select("hour").distinct()
    )
    calendar = (
        archive_hours(counts.sparkSession, as_of, hours)
        .join(stored.withColumn("is_stored", lit(True)), "hour", "left")
        .fillna({"is_stored": False})
    )
    # These windows hold one row per calendar hour, regardless of the size of the store.
    row_num = row_number().over(Window.partitionBy("is_stored").orderBy("hour"))
    gap_window = Window.partitionBy("is_stored", "stretch")
    is_missing = ~col("is_stored")
    return calendar.withColumn("stretch", hour_number("hour") - row_num).select(
        "hour",
        "file_name",
        "is_stored",
        is_final("hour", as_of).alias("is_final"),
        when(is_missing, F.min("hour").over(gap_window)).alias("gap_start"),
        when(is_missing, count("*").over(gap_window)).alias("gap_hours"),
    )


def low_volume_hours(
    counts: DataFrame, peer_days: int = 7, min_peers: int = 3, min_ratio: float = 0.25
) -> DataFrame:
    """Flag hours with far fewer rows than the median for the same hour on previous days."""
    epoch_hour = hour_number("hour")
    hour_of_day_window = Window.partitionBy(pmod(epoch_hour, lit(24))).orderBy(
        epoch_hour
    )
    peers = collect_list("repos").over(
        hour_of_day_window.rangeBetween(-24 * peer_days, -1)
    )
    median = expr(
        "(peers[int((size(peers) - 1) / 2)] + peers[int(size(peers) / 2)]) / 2"
    )
    is_low = col("repos") < col("usual_repos") * min_ratio
    return (
        hour_volumes(counts)
        .withColumn("peers", sort_array(peers))
        .withColumn("usual_repos", when(size("peers") >= min_peers, median))
        .withColumn("is_low", coalesce(is_low, lit(False)))
        .drop("peers")
    )


def count_differences(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return stored vs. archive count mismatches by hour and repository; missing counts are 0."""
    union = stored.selectExpr(
        "hour", "repo_name", "count AS stored", "0L AS archive"
    ).unionByName(
        recounted.selectExpr("hour", "repo_name", "0L AS stored", "count AS archive")
    )
    return (
        union.groupBy("hour", "repo_name")
        .agg(
            F.sum("stored").alias("stored_count"),
            F.sum("archive").alias("archive_count"),
        )
        .filter("stored_count != archive_count")
        .selectExpr(
            "*",
            "archive_count - stored_count AS difference",
            """CASE WHEN archive_count = 0 THEN 'only_stored'
                    WHEN stored_count = 0 THEN 'only_archive'
                    ELSE 'changed' END AS kind""",
        )
    )
