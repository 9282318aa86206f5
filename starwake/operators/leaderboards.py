"""Leaderboards of the most starred repositories per period, and rank changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, desc_nulls_last, expr, lit, try_divide

from starwake.clock import DAY, Instant, Period, floor_day, utc
from starwake.defaults import (
    BOARD_SIZE,
    HOT_LIST_SIZE,
    LEADERBOARD_SIZE,
    MIN_TODAY_STARS,
    WINDOW_HOURS,
)
from starwake.functions.time import hours_between, within
from starwake.operators.ranking import order_by_score_desc, top_n, top_n_per_group
from starwake.operators.totals import daily_stars, range_totals, trailing_totals


def top_n_in_range(
    counts: DataFrame, since: Instant, until: Instant, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """``(rank, repo_name, stars)`` over the hours that began in ``[since, until)``."""
    return top_n(
        range_totals(counts, Period.between(since, until)),
        order_by_score_desc("stars"),
        n,
    )


def top_n_on_day(
    counts: DataFrame, day: date | str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` repositories for one UTC day."""
    period = Period.days_from(day, 1)
    return top_n_in_range(counts, period.since, period.until, n)


def top_n_on_week(
    counts: DataFrame, week_start: date | str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` for the seven days from ``week_start``, which need not be a Monday."""
    period = Period.days_from(week_start, 7)
    return top_n_in_range(counts, period.since, period.until, n)


def trailing_top(
    counts: DataFrame, as_of: Instant, hours: int = WINDOW_HOURS, n: int = HOT_LIST_SIZE
) -> DataFrame:
    """Return the top ``(rank, repo_name, star_count)`` rows for the trailing complete hours."""
    return top_n(
        trailing_totals(counts, as_of, hours), order_by_score_desc("star_count"), n
    )


def rank_by_creation_time(leaderboard: DataFrame, n: int = HOT_LIST_SIZE) -> DataFrame:
    """Rank an enriched top-``n`` leaderboard by creation time, newest first and nulls last.

    The new rank is ``position``; the rank by stars is preserved as ``star_rank``.
    """
    order = [desc_nulls_last("created_at"), "repo_name"]
    ranked = top_n(leaderboard.withColumnRenamed("rank", "star_rank"), order, n)
    return ranked.withColumnRenamed("rank", "position")


def daily_top(counts: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """``(day, rank, repo_name, stars)`` for the leaders of every day."""
    return top_n_per_group(
        daily_stars(counts), ["day"], order_by_score_desc("stars"), n
    )


def rank_movers(counts: DataFrame, as_of: Instant, n: int = BOARD_SIZE) -> DataFrame:
    """Classify day-over-day rank changes in the top ``n`` for each complete day."""
    today = floor_day(as_of)
    leaderboards = daily_top(counts.filter(col("hour") < today), n)
    # Explode each row into its own day and the next to avoid a self-join.
    rank_pairs = (
        leaderboards.selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(date_add("day", "ahead").alias("day"), "repo_name")
        .agg(
            expr("max(rank) FILTER (WHERE ahead = 0) AS rank"),
            expr("max(rank) FILTER (WHERE ahead = 1) AS previous_rank"),
        )
    )
    movement = expr("""CASE WHEN previous_rank IS NULL THEN 'entered'
                WHEN rank IS NULL THEN 'dropped'
                WHEN rank < previous_rank THEN 'up'
                WHEN rank > previous_rank THEN 'down'
                ELSE 'same' END""")
    return rank_pairs.filter(col("day") < today.date()).withColumn("movement", movement)


def young_breakouts(
    counts: DataFrame,
    metadata: DataFrame,
    as_of: Instant,
    max_age_days: int = 30,
    min_stars: int = MIN_TODAY_STARS,
) -> DataFrame:
    """Return recently created trending repositories, with new stars as a share of their total."""
    new_repos = metadata.filter(
        within("created_at", Period.ending(as_of, max_age_days * DAY))
    )
    trending = trailing_totals(counts, as_of).filter(col("star_count") >= min_stars)
    return trending.join(new_repos, "repo_name").select(
        "repo_name",
        "star_count",
        "created_at",
        hours_between("created_at", lit(utc(as_of))).alias("age_hours"),
        "current_star_count",
        try_divide("star_count", "current_star_count").alias("new_share"),
    )
