"""Star totals per repository, day and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, expr, lit, sequence

from starwake.clock import Instant, Period
from starwake.defaults import WINDOW_HOURS
from starwake.functions.names import owner_part
from starwake.functions.time import at_hour, hour_of_day, utc_date, within


def in_period(counts: DataFrame, period: Period) -> DataFrame:
    """Filter to the rows whose hour starts within the period."""
    return counts.filter(within("hour", period))


def repo_totals(counts: DataFrame) -> DataFrame:
    """``(repo_name, stars)`` over all rows."""
    return counts.groupBy("repo_name").agg(F.sum("count").alias("stars"))


def range_totals(counts: DataFrame, period: Period) -> DataFrame:
    """``(repo_name, stars)`` within the period."""
    return repo_totals(in_period(counts, period))


def trailing_totals(
    counts: DataFrame, as_of: Instant, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return ``(repo_name, star_count)`` over the ``hours`` complete hours before ``as_of``."""
    totals = range_totals(counts, Period.hours_before(as_of, hours))
    return totals.withColumnRenamed("stars", "star_count")


def daily_stars(counts: DataFrame) -> DataFrame:
    """``(day, repo_name, stars)`` for the UTC days on which the name has rows."""
    day = utc_date("hour").alias("day")
    return counts.groupBy(day, "repo_name").agg(F.sum("count").alias("stars"))


def add_daily_stars(daily: DataFrame, other: DataFrame) -> DataFrame:
    """The sum of two tables of ``(day, repo_name, stars)``."""
    return (
        daily.unionByName(other)
        .groupBy("day", "repo_name")
        .agg(F.sum("stars").alias("stars"))
    )


def daily_totals(counts: DataFrame) -> DataFrame:
    """Return daily stars with the number of active hours and the peak hour (earliest on ties)."""
    # Pack count and hour into one number, because a struct would force a sort-based aggregate.
    peak = F.max(col("count") * 24 + (23 - hour_of_day("hour")))
    daily = counts.groupBy(utc_date("hour").alias("day"), "repo_name").agg(
        F.sum("count").alias("stars"),
        count("*").alias("active_hours"),
        peak.alias("peak"),
    )
    return daily.withColumns(
        {
            "peak_hour": at_hour("day", expr("23 - peak % 24")),
            "peak_count": expr("peak div 24"),
        }
    ).drop("peak")


def lookback_totals(daily: DataFrame, days: int, min_stars: int) -> DataFrame:
    """``(window_end, repo_name, stars)`` wherever the ``days`` before a date have enough stars.

    One shuffle by name serves everything: names that never reach ``min_stars`` are set aside first,
    and the others' days are copied into their windows and summed where they lie.
    """
    day_offset = explode(sequence(lit(1), lit(days))).alias("ahead")
    return (
        daily.withColumn("total", F.sum("stars").over(Window.partitionBy("repo_name")))
        .filter(col("total") >= min_stars)
        .select("*", day_offset)
        .groupBy(date_add("day", "ahead").alias("window_end"), "repo_name")
        .agg(F.sum("stars").alias("stars"))
        .filter(col("stars") >= min_stars)
    )


def owner_totals(counts: DataFrame, period: Period) -> DataFrame:
    """Return star and repository counts per owner, with the top repository and its share."""
    return (
        range_totals(counts.filter(col("repo_name").contains("/")), period)
        .groupBy(owner_part("repo_name").alias("owner"))
        .agg(
            F.sum("stars").alias("stars"),
            count("*").alias("repos"),
            expr("min_by(repo_name, struct(-stars, repo_name)) AS top_repo"),
            (F.max("stars") / F.sum("stars")).alias("top_share"),
        )
    )
