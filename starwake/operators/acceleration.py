"""Acceleration: the ratio of a day's stars to the repository's mean over the prior seven days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    when,
)

from starwake.clock import DAY, Instant, Period, floor_day, parse_day
from starwake.defaults import (
    BASELINE_DAYS,
    BOARD_SIZE,
    LEADERBOARD_SIZE,
    MIN_TODAY_STARS,
)
from starwake.functions.ratios import daily_mean, smoothed_ratio
from starwake.functions.time import hour_of_day
from starwake.operators.ranking import order_by_score_desc, top_n, top_n_per_group
from starwake.operators.totals import daily_stars, in_period, range_totals


def baseline_mean(counts: DataFrame, as_of: Instant) -> DataFrame:
    """Return ``(repo_name, avg7)`` for repositories with stars in the seven days before today."""
    totals = range_totals(counts, Period.days_before(as_of, BASELINE_DAYS))
    return totals.select("repo_name", daily_mean("stars").alias("avg7"))


def today_with_baseline(counts: DataFrame, as_of: Instant) -> DataFrame:
    """Return ``(repo_name, today_stars, avg7)`` for repositories with stars today.

    Both metrics come from a single scan and aggregation, which avoids a join.
    """
    today = floor_day(as_of)
    is_today = col("hour") >= today
    count = col("count")
    return (
        in_period(counts, Period(today - BASELINE_DAYS * DAY, today + DAY))
        .groupBy("repo_name")
        .agg(
            F.sum(when(is_today, count)).alias("today_stars"),
            daily_mean(F.sum(when(~is_today, count))).alias("avg7"),
        )
        .filter("today_stars IS NOT NULL")
    )


def with_acceleration(df: DataFrame, min_today: int = MIN_TODAY_STARS) -> DataFrame:
    """Filter to ``today_stars >= min_today`` and add ``accel``, its smoothed ratio to ``avg7``."""
    eligible = df.filter(col("today_stars") >= min_today)
    return eligible.withColumn("accel", smoothed_ratio("today_stars", "avg7"))


def acceleration_board(
    counts: DataFrame,
    as_of: Instant,
    min_today: int = MIN_TODAY_STARS,
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return today's top ``n`` by acceleration. The partial day is not extrapolated."""
    return top_n(
        with_acceleration(today_with_baseline(counts, as_of), min_today),
        order_by_score_desc("accel"),
        n,
    )


def same_hours_acceleration(
    counts: DataFrame,
    as_of: Instant,
    min_today: int = MIN_TODAY_STARS,
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the leaderboard with a baseline, ``usual_stars``, limited to today's stored hours."""
    with_clock_hour = counts.withColumn("clock_hour", hour_of_day("hour"))
    today_counts = in_period(
        with_clock_hour, Period.days_from(floor_day(as_of).date(), 1)
    )
    # Safe to broadcast: at most 24 rows.
    today_hours = broadcast(today_counts.select("clock_hour").distinct())
    same_hour_counts = with_clock_hour.join(today_hours, "clock_hour", "semi")
    board = acceleration_board(same_hour_counts, as_of, min_today, n)
    return board.withColumnRenamed("avg7", "usual_stars")


def preceding_mean() -> Column:
    """Return the repo's daily mean over the prior seven days. Requires ``day`` and ``stars``."""
    by_day = Window.partitionBy("repo_name").orderBy(unix_date("day"))
    return daily_mean(F.sum("stars").over(by_day.rangeBetween(-BASELINE_DAYS, -1)))


def acceleration_history(
    counts: DataFrame, min_today: int = MIN_TODAY_STARS, n: int = BOARD_SIZE
) -> DataFrame:
    """Return each day's acceleration leaderboard, using only data up to and including that day."""
    with_baseline = daily_stars(counts).select(
        "day",
        "repo_name",
        col("stars").alias("today_stars"),
        preceding_mean().alias("avg7"),
    )
    return top_n_per_group(
        with_acceleration(with_baseline, min_today),
        ["day"],
        order_by_score_desc("accel"),
        n,
    )


def acceleration_backtest(
    counts: DataFrame, last_day: date | str, leaders: int = 10, horizon_days: int = 7
) -> DataFrame:
    """Count daily board entries not yet star leaders, and those that lead within the horizon."""
    boards = acceleration_history(counts).filter(col("day") <= parse_day(last_day))
    lead_times = (
        top_n_per_group(
            daily_stars(counts), ["day"], order_by_score_desc("stars"), leaders
        )
        .select("*", explode(sequence(lit(0), lit(horizon_days))).alias("wait"))
        .groupBy(date_sub("day", "wait").alias("day"), "repo_name")
        .agg(F.min("wait").alias("wait"))
    )
    return (
        boards.join(lead_times, ["day", "repo_name"], "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("entries"),
            expr("count_if(NOT wait <=> 0) AS early"),
            expr("count_if(wait > 0) AS hits"),
            expr("avg(wait) FILTER (WHERE wait > 0) AS mean_lead_days"),
        )
        .selectExpr(
            "* EXCEPT (mean_lead_days)",
            "try_divide(hits, early) AS hit_rate",
            "mean_lead_days",
        )
    )
