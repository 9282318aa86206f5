"""Acceleration leaderboard queries over the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import DAY, WEEK, Instant, utc
from starwake.operators import acceleration
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    ranked_sql,
    read_hourly_counts,
    totals_sql,
)


def baseline_mean(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return each repository's mean daily stars over the seven days before today."""
    return acceleration.baseline_mean(read_hourly_counts(spark, data_dir), as_of)


BASELINE_MEAN_SQL = f"""
    SELECT repo_name, stars / 7 AS avg7 FROM ({totals_sql("2025-03-05", "2025-03-12")})"""


def today_with_baseline(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return today's stars and the seven-day mean for every repository starred today."""
    return acceleration.today_with_baseline(read_hourly_counts(spark, data_dir), as_of)


DAILY_ACCELERATION_SQL = f"""
    WITH daily AS ({DAILY_STARS_SQL})
    SELECT *, today_stars / (avg7 + 1) AS accel FROM (
        SELECT day, repo_name, stars AS today_stars, (
            SELECT coalesce(sum(b.stars), 0) / 7 FROM daily b
            WHERE b.repo_name = d.repo_name AND b.day BETWEEN d.day - 7 AND d.day - 1) AS avg7
        FROM daily d)"""

TODAY_WITH_BASELINE_SQL = f"""
    SELECT repo_name, today_stars, avg7 FROM ({DAILY_ACCELERATION_SQL}) WHERE day = '2025-03-12'"""


def acceleration_scores(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the acceleration of every repository starred today, with no threshold or limit."""
    return acceleration.with_acceleration(
        today_with_baseline(spark, data_dir, as_of), min_today=1
    )


ACCELERATION_SCORES_SQL = f"""
    SELECT * EXCLUDE (day) FROM ({DAILY_ACCELERATION_SQL}) WHERE day = '2025-03-12'"""


def acceleration_board(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the top 100 repositories by today's stars relative to their seven-day mean."""
    return acceleration.acceleration_board(read_hourly_counts(spark, data_dir), as_of)


ACCELERATION_BOARD_SQL = ranked_sql(
    f"{ACCELERATION_SCORES_SQL} AND today_stars >= 20", "accel", 100
)


def same_hours_acceleration(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Rank by acceleration, limiting the baseline to the hours of day stored for today."""
    return acceleration.same_hours_acceleration(
        read_hourly_counts(spark, data_dir), as_of
    )


_SAME_HOURS_SQL = f"""
    SELECT *, today_stars / (usual_stars + 1) AS accel FROM (
        SELECT repo_name, today_stars, (
            SELECT coalesce(sum(count), 0) / 7 FROM hourly_stars h
            WHERE h.repo_name = t.repo_name AND hour >= '2025-03-05' AND hour < '2025-03-12'
                AND hour(hour) IN (
                    SELECT hour(hour) FROM hourly_stars WHERE hour::DATE = '2025-03-12')
        ) AS usual_stars
        FROM ({totals_sql("2025-03-12", "2025-03-13", "today_stars")}) t WHERE today_stars >= 20)"""

SAME_HOURS_ACCELERATION_SQL = ranked_sql(_SAME_HOURS_SQL, "accel", 100)


def acceleration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories by acceleration for every day in the store."""
    return acceleration.acceleration_history(read_hourly_counts(spark, data_dir))


ACCELERATION_HISTORY_SQL = ranked_sql(
    f"{DAILY_ACCELERATION_SQL} WHERE today_stars >= 20", "accel", 50, "day"
)


def acceleration_backtest(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Measure how often each day's leaderboard entries reached the top ten within the next week."""
    last_evaluated_day = utc(as_of).date() - WEEK - DAY
    return acceleration.acceleration_backtest(
        read_hourly_counts(spark, data_dir), last_evaluated_day
    )


ACCELERATION_BACKTEST_SQL = f"""
    WITH leaders AS ({ranked_sql(DAILY_STARS_SQL, "stars", 10, "day")}),
    judged AS (
        SELECT day, (
            SELECT min(l.day - b.day) FROM leaders l
            WHERE l.repo_name = b.repo_name AND l.day BETWEEN b.day AND b.day + 7) AS wait
        FROM ({ACCELERATION_HISTORY_SQL}) b WHERE day <= '2025-03-04')
    SELECT day, count(*) AS entries, count(*) FILTER (wait IS DISTINCT FROM 0) AS early,
        count(*) FILTER (wait > 0) AS hits, hits / nullif(early, 0) AS hit_rate,
        avg(wait) FILTER (wait > 0) AS mean_lead_days
    FROM judged GROUP BY day"""
