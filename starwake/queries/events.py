"""Counts and leaderboards computed from the typed event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import WEEK, Instant, Period
from starwake.defaults import STAR_EVENT
from starwake.operators import events
from starwake.plans.upserts import CorrectedCounts
from starwake.queries.common import AS_OF, read_repo_events, ranked_sql
from starwake.sources.scratch import create_scratch_folder


def star_events(
    spark: SparkSession, data_dir: str, event_type: str = STAR_EVENT
) -> DataFrame:
    """Return star events that have a repository name and a timestamp."""
    return events.star_events(read_repo_events(spark, data_dir), event_type)


STAR_EVENTS_SQL = """
    SELECT * FROM repo_events
    WHERE event_type = 'WatchEvent' AND repo_name <> '' AND created_at IS NOT NULL"""


def hourly_counts(
    spark: SparkSession,
    data_dir: str,
    event_type: str = STAR_EVENT,
    key: str = "repo_name",
) -> DataFrame:
    """Count events per hour and ``key`` (star events per repository by default)."""
    return events.hourly_counts(read_repo_events(spark, data_dir), event_type, key)


HOURLY_COUNTS_SQL = f"""
    SELECT date_trunc('hour', created_at) AS hour, repo_name, count(*) AS count
    FROM ({STAR_EVENTS_SQL}) GROUP BY ALL"""


def event_type_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories by event count for each event type and day."""
    return events.event_type_boards(read_repo_events(spark, data_dir))


_EVENTS_PER_DAY_SQL = """
    SELECT event_type, created_at::DATE AS day, repo_name, count(*) AS events FROM repo_events
    WHERE event_type IS NOT NULL AND created_at IS NOT NULL AND repo_name <> '' GROUP BY ALL"""

EVENT_TYPE_BOARDS_SQL = ranked_sql(_EVENTS_PER_DAY_SQL, "events", 50, "event_type, day")


def unique_starrer_board(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the top 100 by distinct stargazers over the last seven days, with raw star counts."""
    return events.unique_starrer_board(
        read_repo_events(spark, data_dir), Period.ending(as_of, WEEK)
    )


_STARRERS_SQL = f"""
    SELECT repo_name, count(DISTINCT actor_id) AS starrers, count(DISTINCT event_id) AS events,
        count(*) AS stars
    FROM ({STAR_EVENTS_SQL})
    WHERE created_at >= '2025-03-05 12:30:00' AND created_at < '2025-03-12 12:30:00' GROUP BY ALL"""

UNIQUE_STARRER_BOARD_SQL = ranked_sql(_STARRERS_SQL, "starrers", 100)


def final_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving stars per day that finalization lags of 1 to 24 hours would miss."""
    return events.final_lag_profile(read_repo_events(spark, data_dir))


FINAL_LAG_PROFILE_SQL = f"""
    SELECT created_at::DATE AS day, lag_hours, count(*) AS stars, count(*) FILTER (lost) AS missed,
        missed / stars AS missed_share, count(DISTINCT repo_name) FILTER (lost) AS repos_affected
    FROM (
        SELECT *, received_at >= date_trunc('hour', created_at) + to_hours(lag_hours) AS lost
        FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS lag_hours FROM ({STAR_EVENTS_SQL})))
    GROUP BY day, lag_hours"""


def late_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time hourly counts, upsert late-arriving stars by week and return the result."""
    events_df = read_repo_events(spark, data_dir)
    table = CorrectedCounts(spark, create_scratch_folder(spark, "counts").uri)
    table.load_on_time(events_df)
    table.merge_late(events_df)
    return table.read()


LATE_EVENT_UPSERT_SQL = f"""
    SELECT date_trunc('hour', created_at) AS hour, repo_name, count(*) AS count,
        count(*) FILTER (received_at >= date_trunc('hour', created_at) + INTERVAL 2 HOUR)
            AS late_count
    FROM ({STAR_EVENTS_SQL}) GROUP BY ALL"""
