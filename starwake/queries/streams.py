"""Queries that replay saved tables through the streaming jobs, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant, utc
from starwake.functions.time import is_final
from starwake.queries.acceleration import DAILY_ACCELERATION_SQL
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    read_repo_events,
    read_lookup_replies,
    ranked_sql,
    read_repo_metadata,
    read_hourly_counts,
)
from starwake.queries.events import STAR_EVENTS_SQL
from starwake.queries.metadata import DECISIVE_REPLIES_SQL, IS_GHOST_SQL, IS_LATEST_SQL
from starwake.queries.streaks import run_days_sql
from starwake.sources.scratch import create_scratch_folder
from starwake.streaming.alerts import AccelerationAlerts
from starwake.streaming.counts import FinalHourlyCounts, LiveHourlyCounts
from starwake.streaming.feeds import replay
from starwake.streaming.first_stars import FirstStars
from starwake.streaming.ghost_watch import GhostWatch
from starwake.streaming.metadata import LiveMetadata
from starwake.streaming.streaks import StreakTracker
from starwake.streaming.trailing_top import TrailingTop

_ON_TIME_SQL = f"""
    SELECT *, date_trunc('hour', created_at) AS hour, max(created_at) OVER () AS newest
    FROM ({STAR_EVENTS_SQL})
    WHERE created_at <= received_at
        AND received_at < date_trunc('hour', created_at) + INTERVAL 2 HOUR"""


def _create_job_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").uri


def _replay_feed(job: StreamJob, data_dir: str, *extra_columns: str) -> DataFrame:
    """Replay the event feed in arrival order, selecting only the columns the job reads."""
    columns = ("event_type", "repo_name", "created_at", "received_at", *extra_columns)
    return replay(
        job, read_repo_events(job.spark, data_dir).select(*columns), "received_at"
    )


def stream_hourly_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time star events by hour, emitting each count once when its window closes."""
    return _replay_feed(FinalHourlyCounts(spark, _create_job_folder(spark)), data_dir)


STREAM_HOURLY_FINAL_SQL = f"""
    SELECT hour, repo_name, count(*) AS count FROM ({_ON_TIME_SQL})
    WHERE hour + INTERVAL 2 HOUR <= newest GROUP BY ALL"""


def stream_hourly_provisional(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Maintain live hourly counts, emitting open windows immediately and updating them later."""
    counts = _replay_feed(LiveHourlyCounts(spark, _create_job_folder(spark)), data_dir)
    return counts.withColumn("is_final", is_final("hour", as_of))


STREAM_HOURLY_PROVISIONAL_SQL = f"""
    SELECT hour, repo_name, count(*) AS count, hour <= '2025-03-12 10:30:00' AS is_final
    FROM ({_ON_TIME_SQL}) GROUP BY ALL"""


def stream_trailing_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 1000 repositories over a 24-hour sliding window as each hour closes."""
    return _replay_feed(TrailingTop(spark, _create_job_folder(spark)), data_dir)


_CLOSED_WINDOWS_SQL = f"""
    SELECT hour + to_hours(ahead) AS window_end, repo_name, count(*) AS star_count
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM ({_ON_TIME_SQL}))
    WHERE window_end + INTERVAL 1 HOUR <= newest GROUP BY ALL"""

STREAM_TRAILING_TOP_SQL = ranked_sql(
    _CLOSED_WINDOWS_SQL, "star_count", 1000, "window_end"
)


def stream_distinct_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate star events, keeping the first per account and repository."""
    return _replay_feed(
        FirstStars(spark, _create_job_folder(spark)), data_dir, "actor_id"
    )


STREAM_DISTINCT_STARS_SQL = f"""
    SELECT repo_name, actor_id, min(received_at) AS received_at FROM ({STAR_EVENTS_SQL})
    WHERE actor_id IS NOT NULL GROUP BY ALL"""


def stream_ghost_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, find repositories with no metadata and 30+ stars in the prior seven days."""
    job = GhostWatch(
        spark, _create_job_folder(spark), read_repo_metadata(spark, data_dir)
    )
    return _replay_feed(job, data_dir)


STREAM_GHOST_WATCH_SQL = f"""
    SELECT created_at::DATE + ahead::INT AS window_end, repo_name, count(*) AS stars
    FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM ({STAR_EVENTS_SQL}) WHERE {IS_GHOST_SQL})
    GROUP BY ALL HAVING stars >= 30"""


def stream_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the first hour in which a repository's daily total triples its seven-day mean."""
    job = AccelerationAlerts(spark, _create_job_folder(spark))
    return replay(job, read_hourly_counts(spark, data_dir), "hour")


STREAM_ACCELERATION_SQL = f"""
    SELECT day, repo_name, hour AS alert_hour, so_far AS today_stars, avg7,
        so_far / (avg7 + 1) AS accel
    FROM (
        SELECT hour, repo_name, hour::DATE AS day,
            (sum(count) OVER (PARTITION BY repo_name, day ORDER BY hour))::BIGINT AS so_far
        FROM hourly_stars)
    JOIN ({DAILY_ACCELERATION_SQL}) USING (day, repo_name)
    WHERE so_far >= 20 AND so_far / (avg7 + 1) >= 3
    QUALIFY hour = min(hour) OVER (PARTITION BY day, repo_name)"""


def stream_streaks(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Track streaks of three or more hot days, extending or closing them as each day completes."""
    today = utc(as_of).date()
    tracker = StreakTracker(spark, _create_job_folder(spark), today)
    replay(tracker, read_hourly_counts(spark, data_dir), "hour")
    tracker.complete_days_before(today)
    return tracker.read()


_COMPLETE_DAYS_SQL = f"""
    SELECT *, day = max(day) OVER (PARTITION BY repo_name) AS is_last
    FROM ({DAILY_STARS_SQL}) WHERE day < '2025-03-12'"""

STREAM_STREAKS_SQL = f"""
    SELECT repo_name, run_start AS streak_start, list(day ORDER BY day)[3] AS confirmed_on,
        max(day) AS streak_end, count(*) AS streak_len, sum(stars)::BIGINT AS streak_stars,
        bool_or(is_last) AS is_open
    FROM ({run_days_sql(_COMPLETE_DAYS_SQL)}) WHERE hot GROUP BY ALL HAVING streak_len >= 3"""


def stream_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metadata table by upserting a stream of out-of-order lookup responses."""
    job = LiveMetadata(spark, _create_job_folder(spark))
    return replay(job, read_lookup_replies(spark, data_dir), "reply_id")


STREAM_METADATA_UPSERT_SQL = f"""
    SELECT * EXCLUDE (reply_id),
        max(fetched_at) FILTER (lookup_status = 'found') OVER (PARTITION BY repo_name)
            AS last_found_at
    {DECISIVE_REPLIES_SQL} QUALIFY {IS_LATEST_SQL}"""
