"""Totals and leaderboards computed from the stored hourly counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant, Period
from starwake.operators import leaderboards, tenure, totals
from starwake.operators.metadata import enrich_leaders
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    ranked_sql,
    read_repo_metadata,
    read_hourly_counts,
    totals_sql,
)

SINCE = "2024-06-15T06:30:00Z"
UNTIL = "2025-03-01T18:00:00Z"


def range_filter(
    spark: SparkSession, data_dir: str, since: Instant = SINCE, until: Instant = UNTIL
) -> DataFrame:
    """Filter the stored counts to the half-open range ``[since, until)``."""
    return totals.in_period(
        read_hourly_counts(spark, data_dir), Period.between(since, until)
    )


RANGE_FILTER_SQL = f"FROM hourly_stars WHERE hour >= '{SINCE}' AND hour < '{UNTIL}'"


def range_totals(
    spark: SparkSession, data_dir: str, since: Instant = SINCE, until: Instant = UNTIL
) -> DataFrame:
    """Sum stars per repository over a time range."""
    return totals.range_totals(
        read_hourly_counts(spark, data_dir), Period.between(since, until)
    )


RANGE_TOTALS_SQL = totals_sql(SINCE, UNTIL)


def top_n_in_range(
    spark: SparkSession, data_dir: str, since: Instant = SINCE, until: Instant = UNTIL
) -> DataFrame:
    """Return the 100 most starred repositories in a time range."""
    return leaderboards.top_n_in_range(
        read_hourly_counts(spark, data_dir), since, until
    )


TOP_N_IN_RANGE_SQL = ranked_sql(RANGE_TOTALS_SQL, "stars", 100)


def top_n_on_day(
    spark: SparkSession, data_dir: str, day: date | str = "2025-03-11"
) -> DataFrame:
    """Return the 100 most starred repositories on the given day."""
    return leaderboards.top_n_on_day(read_hourly_counts(spark, data_dir), day)


TOP_N_ON_DAY_SQL = ranked_sql(totals_sql("2025-03-11", "2025-03-12"), "stars", 100)


def top_n_on_week(
    spark: SparkSession, data_dir: str, week_start: date | str = "2025-03-04"
) -> DataFrame:
    """Return the 100 most starred repositories in the seven days starting on ``week_start``."""
    return leaderboards.top_n_on_week(read_hourly_counts(spark, data_dir), week_start)


TOP_N_ON_WEEK_SQL = ranked_sql(totals_sql("2025-03-04", "2025-03-11"), "stars", 100)


def trailing_totals(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Sum stars per repository over the last 24 complete hours."""
    return totals.trailing_totals(read_hourly_counts(spark, data_dir), as_of)


TRAILING_TOTALS_SQL = totals_sql(
    "2025-03-11 12:00:00", "2025-03-12 12:00:00", "star_count"
)


def trailing_top(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the 1000 most starred repositories in the last 24 complete hours."""
    return leaderboards.trailing_top(read_hourly_counts(spark, data_dir), as_of)


TRAILING_TOP_SQL = ranked_sql(TRAILING_TOTALS_SQL, "star_count", 1000)


def newest_first(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Enrich the 24-hour leaderboard with metadata and rank it by creation time, newest first."""
    top_repos = trailing_top(spark, data_dir, as_of)
    return leaderboards.rank_by_creation_time(
        enrich_leaders(top_repos, read_repo_metadata(spark, data_dir))
    )


NEWEST_FIRST_SQL = f"""
    SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, repo_name))::INT AS position,
        rank AS star_rank, repo_name, star_count, created_at, current_star_count
    FROM ({TRAILING_TOP_SQL}) LEFT JOIN repo_metadata USING (repo_name)"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stars, active hours and peak hour per repository and day."""
    return totals.daily_totals(read_hourly_counts(spark, data_dir))


DAILY_TOTALS_SQL = """
    SELECT hour::DATE AS day, repo_name, sum(count)::BIGINT AS stars, count(*) AS active_hours,
        first(hour ORDER BY count DESC, hour) AS peak_hour, max(count) AS peak_count
    FROM hourly_stars GROUP BY ALL"""


def owner_totals(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return each owner's total stars and top repository over the last seven complete days."""
    return totals.owner_totals(
        read_hourly_counts(spark, data_dir), Period.days_before(as_of, 7)
    )


OWNER_TOTALS_SQL = f"""
    SELECT split_part(repo_name, '/', 1) AS owner, sum(n)::BIGINT AS stars, count(*) AS repos,
        first(repo_name ORDER BY n DESC, repo_name) AS top_repo, max(n) / sum(n) AS top_share
    FROM ({totals_sql("2025-03-05", "2025-03-12", "n")})
    WHERE contains(repo_name, '/') GROUP BY ALL"""


def rank_movers(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return day-over-day rank changes in the daily top 50."""
    return leaderboards.rank_movers(read_hourly_counts(spark, data_dir), as_of)


RANK_MOVERS_SQL = f"""
    WITH boards AS ({ranked_sql(DAILY_STARS_SQL, "stars", 50, "day")}),
    earlier AS (SELECT day + 1 AS day, repo_name, rank AS previous_rank FROM boards)
    SELECT day, repo_name, rank, previous_rank,
        CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'dropped'
            ELSE ['up', 'same', 'down'][sign(rank - previous_rank) + 2] END AS movement
    FROM boards FULL JOIN earlier USING (day, repo_name) WHERE day <= '2025-03-11'"""


def hot_list_tenure(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return each repository's all-time hours listed and best rank in the 24-hour top 1000."""
    return tenure.hot_list_tenure(read_hourly_counts(spark, data_dir), as_of)


_EVERY_WINDOW_SQL = """
    SELECT hour + to_hours(ahead) AS t, repo_name, sum(count)::BIGINT AS stars
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM hourly_stars)
    WHERE t <= '2025-03-12 12:00:00' GROUP BY ALL"""

HOT_LIST_TENURE_SQL = f"""
    SELECT repo_name, min(t) AS first_listed, max(t) AS last_listed, count(*) AS hours_listed,
        min(rank) AS best_rank, first(t ORDER BY rank, t) AS best_rank_at, max(stars) AS peak_stars
    FROM ({ranked_sql(_EVERY_WINDOW_SQL, "stars", 1000, "t")}) GROUP BY ALL"""


def young_breakouts(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return repositories under 30 days old that gained at least 20 stars in the last 24 hours."""
    counts = read_hourly_counts(spark, data_dir)
    metadata = read_repo_metadata(spark, data_dir)
    return leaderboards.young_breakouts(counts, metadata, as_of)


YOUNG_BREAKOUTS_SQL = f"""
    SELECT repo_name, star_count, created_at,
        date_sub('hour', created_at, TIMESTAMPTZ '2025-03-12 12:30:00') AS age_hours,
        current_star_count, star_count / nullif(current_star_count, 0) AS new_share
    FROM ({TRAILING_TOTALS_SQL}) JOIN repo_metadata USING (repo_name)
    WHERE star_count >= 20
        AND created_at >= '2025-02-10 12:30:00' AND created_at < '2025-03-12 12:30:00'"""
