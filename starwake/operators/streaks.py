"""Detect streaks of consecutive hot days.

A day is hot if its stars reach a threshold; a day below the threshold ends the run. Days with no
rows are skipped by default because they may be outages. With ``calendar=True`` they also end it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
    unix_date,
    when,
)

from starwake.clock import Instant, Period
from starwake.defaults import HOT_DAY_STARS, STREAK_DAYS, STREAK_LOOKBACK_DAYS
from starwake.operators.totals import daily_stars, in_period


def run_number(is_hot: Column, calendar: bool = False) -> Column:
    """Return a gaps-and-islands ID that identifies each run of hot days within a repository."""
    repo_window = Window.partitionBy("repo_name").orderBy("day")
    if calendar:
        return unix_date("day") - count_if(is_hot).over(repo_window)
    return count_if(~is_hot).over(repo_window)


def hot_runs(counts: DataFrame, daily_threshold: int = HOT_DAY_STARS) -> DataFrame:
    """Return daily totals with a ``hot`` flag, plus ``run_start`` and ``run_day`` for hot days."""
    is_hot = col("hot")
    flagged = daily_stars(counts).withColumn("hot", col("stars") >= daily_threshold)
    run_window = Window.partitionBy("repo_name", "run", "hot").orderBy("day")
    return flagged.withColumn("run", run_number(is_hot)).select(
        "repo_name",
        "day",
        "stars",
        "hot",
        when(is_hot, F.min("day").over(run_window)).alias("run_start"),
        when(is_hot, row_number().over(run_window)).alias("run_day"),
    )


def streak_summary(
    daily: DataFrame,
    streak_days: int = STREAK_DAYS,
    daily_threshold: int = HOT_DAY_STARS,
    calendar: bool = False,
) -> DataFrame:
    """Return the length, stars and date range of each run of at least ``streak_days`` hot days."""
    is_hot = col("stars") >= daily_threshold
    return (
        daily.withColumn("run", run_number(is_hot, calendar))
        .filter(is_hot)
        .groupBy("repo_name", "run")
        .agg(
            count("*").alias("streak_len"),
            F.sum("stars").alias("streak_stars"),
            F.min("day").alias("streak_start"),
            F.max("day").alias("streak_end"),
        )
        .filter(col("streak_len") >= streak_days)
        .drop("run")
    )


def fast_growing(
    counts: DataFrame,
    as_of: Instant,
    streak_days: int = STREAK_DAYS,
    daily_threshold: int = HOT_DAY_STARS,
    lookback_days: int = STREAK_LOOKBACK_DAYS,
    calendar: bool = False,
) -> DataFrame:
    """Return the streaks within the complete days before today, most starred first."""
    daily = daily_stars(in_period(counts, Period.days_before(as_of, lookback_days)))
    streaks = streak_summary(daily, streak_days, daily_threshold, calendar)
    return streaks.orderBy(desc("streak_stars"), "repo_name", "streak_start")


def streak_threshold_sweep(
    counts: DataFrame,
    as_of: Instant,
    daily_thresholds: Sequence[int] = (10, 20, 50, 100, 200),
    streak_lengths: Sequence[int] = (2, 3, 5, 7),
    lookback_days: int = STREAK_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute streak statistics for each threshold and length pair, in one scan and one sort."""
    thresholds = sorted(set(daily_thresholds))
    lengths = sorted(set(streak_lengths))
    daily = daily_stars(in_period(counts, Period.days_before(as_of, lookback_days)))
    run_numbers = array(
        *(run_number(col("stars") >= threshold) for threshold in thresholds)
    )
    runs = (
        daily.withColumn("runs", map_from_arrays(lit(thresholds), run_numbers))
        .selectExpr("repo_name", "stars", "explode(runs) AS (daily_threshold, run)")
        .filter("stars >= daily_threshold")
        .groupBy("repo_name", "daily_threshold", "run")
        .agg(count("*").alias("days"), F.sum("stars").alias("stars"))
    )
    exploded_lengths = explode(lit(lengths)).alias("streak_days")
    streak_stats = (
        runs.select("*", exploded_lengths)
        .filter("days >= streak_days")
        .groupBy("daily_threshold", "streak_days")
        .agg(
            count("*").alias("streaks"),
            count_distinct("repo_name").alias("repos"),
            F.sum("stars").alias("stars"),
            F.max("days").alias("longest"),
        )
    )
    param_grid = (
        counts.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(thresholds)).alias("daily_threshold"))
        .select("*", exploded_lengths)
    )
    return param_grid.join(
        streak_stats, ["daily_threshold", "streak_days"], "left"
    ).fillna(0)
