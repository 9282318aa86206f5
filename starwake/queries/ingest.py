"""Queries that ingest the recorded archive into a scratch store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant, Period
from starwake.defaults import WINDOW_HOURS
from starwake.plans.ingest import (
    backfill,
    ingest_hours,
    ingest_window,
    fill_missing_hours,
)
from starwake.queries.archive import ARCHIVE_COUNTS_SQL, SOUND_HOURS_SQL, hour_range_sql
from starwake.queries.common import (
    AS_OF,
    create_empty_store,
    load_recorded_archive,
    read_hourly_counts,
    create_store_from_counts,
)
from starwake.sources.store import HourlyStore, collect_distinct_hours

# Two runs an hour apart, an outage of more than a day, then two more runs.
INTERRUPTED_SCHEDULE = (
    "2025-03-11T00:05:00Z",
    "2025-03-11T01:05:00Z",
    "2025-03-12T05:05:00Z",
    "2025-03-12T12:05:00Z",
)

_FRESH_COUNTS_SQL = f"""
    SELECT hour, repo_name, count FROM ({ARCHIVE_COUNTS_SQL})
    WHERE published_at <= '2025-03-12 12:30:00' AND hour NOT IN (SELECT hour FROM hourly_stars)"""


def stored_plus_fresh(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Union the stored counts with archive counts for the hours missing from the store."""
    archive = load_recorded_archive(spark, data_dir, as_of)
    available_hours = collect_distinct_hours(archive.sound_hours())
    return fill_missing_hours(
        read_hourly_counts(spark, data_dir), archive, available_hours
    )


STORED_PLUS_FRESH_SQL = f"FROM hourly_stars UNION ALL {_FRESH_COUNTS_SQL}"


def incremental_ingest(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Run one incremental ingest and return the last 24 hours of counts, tagged by source."""
    store = create_store_from_counts(read_hourly_counts(spark, data_dir))
    counts, _ = ingest_window(
        store, load_recorded_archive(spark, data_dir, as_of), as_of
    )
    return counts


INCREMENTAL_INGEST_SQL = f"""
    FROM (
        SELECT *, 'stored' AS source FROM hourly_stars UNION ALL
        SELECT *, if(hour <= '2025-03-12 10:30:00', 'ingested', 'provisional')
        FROM ({_FRESH_COUNTS_SQL}))
    WHERE hour >= '2025-03-11 12:00:00' AND hour < '2025-03-12 12:00:00'"""


def hourly_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[Instant] = INTERRUPTED_SCHEDULE,
) -> DataFrame:
    """Run an ingest at each scheduled time and return the stored counts with their write times."""
    root = create_empty_store(spark).root
    for as_of in schedule:
        window = Period.hours_before(as_of, WINDOW_HOURS)
        archive = load_recorded_archive(spark, data_dir, as_of)
        ingest_hours(HourlyStore(spark, root), archive, window.hours(), as_of)
    stored_df = HourlyStore(spark, root).read_detailed()
    return stored_df.select("hour", "repo_name", "count", "stored_at")


HOURLY_INGEST_RESUME_SQL = f"""
    SELECT hour, repo_name, count, min(run) AS stored_at
    FROM (
        SELECT *, unnest({list(INTERRUPTED_SCHEDULE)})::TIMESTAMPTZ AS run
        FROM ({ARCHIVE_COUNTS_SQL}))
    WHERE published_at <= run
        AND hour BETWEEN date_trunc('hour', run) - INTERVAL 24 HOUR AND run - INTERVAL 2 HOUR
    GROUP BY ALL"""


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    since: Instant = "2025-03-10",
    until: Instant = "2025-03-12",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Backfill a time range (two days by default) and return the outcome for each hour."""
    store = create_store_from_counts(read_hourly_counts(spark, data_dir))
    archive = load_recorded_archive(spark, data_dir, as_of)
    return backfill(store, archive, Period.between(since, until), as_of)


ARCHIVE_BACKFILL_SQL = f"""
    SELECT hour,
        CASE WHEN hour IN (SELECT hour FROM hourly_stars) THEN 'kept'
            WHEN count(repo_name) > 0 THEN 'filled'
            WHEN hour IN (
                SELECT hour FROM ({SOUND_HOURS_SQL}) WHERE published_at <= '2025-03-12 12:30:00')
            THEN 'empty' ELSE 'unavailable' END AS outcome,
        count(repo_name) AS repos, coalesce(sum(count), 0)::BIGINT AS stars
    FROM ({hour_range_sql("2025-03-10 00:00:00", "2025-03-11 23:00:00")})
    LEFT JOIN ({STORED_PLUS_FRESH_SQL}) USING (hour) GROUP BY hour"""
