"""Queries for streaks of hot days (days that meet a star threshold) in the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant
from starwake.operators import streaks
from starwake.operators.totals import daily_stars
from starwake.queries.common import AS_OF, DAILY_STARS_SQL, read_hourly_counts

_LOOKBACK_SQL = (
    f"FROM ({DAILY_STARS_SQL}) WHERE day BETWEEN '2025-02-26' AND '2025-03-11'"
)


def run_days_sql(daily_sql: str, threshold: int = 50, calendar: bool = False) -> str:
    """Build gaps-and-islands SQL that labels each hot day with the start date of its run."""
    adjacency_condition = "AND lag(day) OVER by_day = day - 1" if calendar else ""
    return f"""
        SELECT * EXCLUDE (continues),
            if(hot, max(day) FILTER (hot AND continues IS NOT TRUE) OVER by_day, NULL) AS run_start
        FROM (
            SELECT *, stars >= {threshold} AS hot,
                lag(stars) OVER by_day >= {threshold} {adjacency_condition} AS continues
            FROM ({daily_sql}) WINDOW by_day AS (PARTITION BY repo_name ORDER BY day))
        WINDOW by_day AS (PARTITION BY repo_name ORDER BY day)"""


def _streaks_sql(source_sql: str, min_days: int = 3) -> str:
    return f"""
        SELECT repo_name, count(*) AS streak_len, sum(stars)::BIGINT AS streak_stars,
            run_start AS streak_start, max(day) AS streak_end
        FROM ({source_sql}) WHERE hot GROUP BY ALL HAVING streak_len >= {min_days}"""


def fast_growing(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Find streaks of 3+ days with 50+ stars each in the last two weeks, skipping empty days."""
    return streaks.fast_growing(read_hourly_counts(spark, data_dir), as_of)


FAST_GROWING_SQL = _streaks_sql(run_days_sql(_LOOKBACK_SQL))


def fast_growing_calendar(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Find streaks in the last two weeks whose hot days are consecutive calendar dates."""
    return streaks.fast_growing(
        read_hourly_counts(spark, data_dir), as_of, calendar=True
    )


FAST_GROWING_CALENDAR_SQL = _streaks_sql(run_days_sql(_LOOKBACK_SQL, calendar=True))


def streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every streak in the store's full history."""
    return streaks.streak_summary(daily_stars(read_hourly_counts(spark, data_dir)))


STREAK_SUMMARY_SQL = _streaks_sql(run_days_sql(DAILY_STARS_SQL))


def hot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stars per repository, with hot days flagged and numbered within each run."""
    return streaks.hot_runs(read_hourly_counts(spark, data_dir))


HOT_RUNS_SQL = f"""
    SELECT *,
        if(hot, row_number() OVER (PARTITION BY repo_name, run_start ORDER BY day), NULL)::INT
            AS run_day
    FROM ({run_days_sql(DAILY_STARS_SQL)})"""


def streak_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the streak leaderboard's size for 20 combinations of star and length thresholds."""
    return streaks.streak_threshold_sweep(read_hourly_counts(spark, data_dir), as_of)


STREAK_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {threshold} AS daily_threshold, {min_days} AS streak_days, count(*) AS streaks,
        count(DISTINCT repo_name) AS repos, coalesce(sum(streak_stars), 0)::BIGINT AS stars,
        coalesce(max(streak_len), 0) AS longest
    FROM ({_streaks_sql(run_days_sql(_LOOKBACK_SQL, threshold), min_days)})"""
    for threshold in (10, 20, 50, 100, 200)
    for min_days in (2, 3, 5, 7)
)
