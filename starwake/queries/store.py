"""Queries that read, validate and maintain the hourly counts store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwake.clock import Instant, Period
from starwake.defaults import CACHE_SUFFIX, RETENTION_DAYS, WINDOW_HOURS
from starwake.functions.names import file_name_of_hour
from starwake.functions.time import is_final
from starwake.operators import coverage
from starwake.plans import maintenance, rekey
from starwake.queries.archive import hour_range_sql
from starwake.queries.common import (
    AS_OF,
    create_empty_store,
    read_repo_events,
    file_hour_sql,
    read_hourly_counts,
    create_store_from_counts,
)
from starwake.queries.events import HOURLY_COUNTS_SQL, hourly_counts
from starwake.sources.flat_cache import scan_cache, with_file_hour
from starwake.sources.scratch import create_scratch_folder
from starwake.sources.sql_view import CountsView
from starwake.sources.tables import read_table


def finalized_hours(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the event feed's hourly counts for hours old enough to be finalized."""
    return hourly_counts(spark, data_dir).filter(is_final("hour", as_of))


FINALIZED_HOURS_SQL = f"FROM ({HOURLY_COUNTS_SQL}) WHERE hour <= '2025-03-12 10:30:00'"


def store_from_feed(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Load the event feed's finalized hours into a new store and read them back."""
    store = create_empty_store(spark)
    store.add(finalized_hours(spark, data_dir, as_of), as_of, unit="day")
    return store.read()


STORE_FROM_FEED_SQL = FINALIZED_HOURS_SQL


def missing_hours(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """List every hour of the last year with its file name, stored and final flags, and any gap."""
    return coverage.missing_hours(read_hourly_counts(spark, data_dir), as_of)


MISSING_HOURS_SQL = f"""
    WITH listed AS (
        SELECT *, hour IN (SELECT hour FROM hourly_stars) AS is_stored,
            hour <= '2025-03-12 10:30:00' AS is_final
        FROM ({hour_range_sql("2024-03-12 12:00:00", "2025-03-12 11:00:00")}))
    SELECT * EXCLUDE (stored_so_far), if(is_stored, NULL, min(hour) OVER gap) AS gap_start,
        if(is_stored, NULL, count(*) OVER gap) AS gap_hours
    FROM (SELECT *, sum(is_stored::INT) OVER (ORDER BY hour) AS stored_so_far FROM listed)
    WINDOW gap AS (PARTITION BY is_stored, stored_so_far)"""


def low_volume_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hour's volume, flagged if far below the same hour on preceding days."""
    return coverage.low_volume_hours(read_hourly_counts(spark, data_dir))


LOW_VOLUME_HOURS_SQL = """
    WITH volumes AS (
        SELECT hour, count(*) AS repos, sum(count)::BIGINT AS stars FROM hourly_stars GROUP BY ALL),
    usual AS (
        SELECT hour + to_days(ahead::INT) AS hour, median(repos)::DOUBLE AS usual_repos
        FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM volumes) GROUP BY 1 HAVING count(*) >= 3)
    SELECT *, coalesce(repos < usual_repos / 4, false) AS is_low
    FROM volumes LEFT JOIN usual USING (hour)"""


def retention(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired hours from a copy of the store and return per-hour counts before and after."""
    store = create_store_from_counts(read_hourly_counts(spark, data_dir))
    expired_hours = maintenance.find_expired_hours(store, as_of, keep_days)
    return maintenance.remove_hours(store, expired_hours)


RETENTION_SQL = """
    SELECT hour, hour < '2024-03-12 12:30:00' AS expired, count(*) AS rows_before,
        sum(count)::BIGINT AS stars_before, if(expired, 0, count(*)) AS rows_after
    FROM hourly_stars GROUP BY hour"""


def weekly_compaction(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Compact a store of hourly partitions (the ingest layout) and return partition statistics."""
    store = create_store_from_counts(read_hourly_counts(spark, data_dir), unit="hour")
    return maintenance.compact_old_weeks(store, as_of)


WEEKLY_COMPACTION_SQL = """
    SELECT if(hour < '2025-03-03', 'week', 'hour') AS unit_kind,
        date_trunc(unit_kind, hour) AS unit_start, count(DISTINCT hour) AS hours,
        count(*) AS row_count, sum(count)::BIGINT AS stars
    FROM hourly_stars GROUP BY ALL"""


_DAILY_ACTIVITY_STATEMENT = """
    SELECT :phase AS phase, date_from_unix_date(floor(unix_seconds(hour) / 86400)) AS day,
        count(DISTINCT hour) AS hours, count(DISTINCT repo_name) AS repos, sum(count) AS stars
    FROM hourly_counts GROUP BY day"""


def rollup_sql_view(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    statement: str = _DAILY_ACTIVITY_STATEMENT,
) -> DataFrame:
    """Run a SQL statement on the store's view before and after loading the last day's hours."""
    counts = read_hourly_counts(spark, data_dir)
    is_new = col("hour") >= Period.hours_before(as_of, WINDOW_HOURS).since
    view = CountsView(create_store_from_counts(counts.filter(~is_new)))
    before = view.sql(statement, phase="before")
    view.store.add(counts.filter(is_new), as_of)
    view.refresh()
    return before.unionByName(view.sql(statement, phase="after"))


ROLLUP_SQL_VIEW_SQL = """
    SELECT phase, hour::DATE AS day, count(DISTINCT hour) AS hours,
        count(DISTINCT repo_name) AS repos, sum(count)::BIGINT AS stars
    FROM (SELECT *, unnest(['before', 'after']) AS phase FROM hourly_stars)
    WHERE phase = 'after' OR hour < '2025-03-11 12:00:00' GROUP BY ALL"""


def cache_file_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hour parsed from each flat cache row's file name and its canonical file name."""
    cache_rows = with_file_hour(read_table(spark, data_dir, "cache_rows"))
    return cache_rows.withColumn("proper_name", file_name_of_hour("hour", CACHE_SUFFIX))


_CACHE_HOUR_SQL = file_hour_sql(
    r"regexp_extract(file_path, '[^/\\]*$')", r"\.parquet", "[01]?"
)

CACHE_FILE_HOURS_SQL = f"""
    SELECT *, {_CACHE_HOUR_SQL} AS hour, strftime(hour, '%Y-%m-%d-%-H.parquet') AS proper_name
    FROM cache_rows"""


def rollup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat cache as one table of hourly counts and report any skipped files."""
    scan = scan_cache(read_table(spark, data_dir, "cache_rows"))
    scan.report_skipped(create_scratch_folder(spark, "skipped").uri)
    return scan.counts


ROLLUP_SCAN_SQL = f"""
    SELECT hour, repo_name, sum(count)::BIGINT AS count FROM ({CACHE_FILE_HOURS_SQL})
    WHERE hour IS NOT NULL GROUP BY ALL"""


def flat_cache_merge(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return a copy of the store with missing hours backfilled from the flat cache."""
    store = create_store_from_counts(read_hourly_counts(spark, data_dir))
    return maintenance.import_flat_cache(
        store, read_table(spark, data_dir, "cache_rows"), as_of
    )


FLAT_CACHE_MERGE_SQL = f"""
    SELECT *, 'stored' AS source FROM hourly_stars UNION ALL
    SELECT *, 'imported' FROM ({ROLLUP_SCAN_SQL}) ANTI JOIN hourly_stars USING (hour)"""


def store_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the store from repository names to IDs to preserve star history across renames."""
    counts = read_hourly_counts(spark, data_dir)
    events = read_repo_events(spark, data_dir)
    return rekey.migrate(counts, events, create_scratch_folder(spark, "rekeyed").uri)


STORE_REKEY_SQL = """
    WITH sightings AS (
        SELECT *, row_number() OVER (ORDER BY created_at, event_id, repo_id, repo_name) AS place
        FROM repo_events WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name <> ''),
    held AS (
        SELECT hour, repo_name, count, arg_min(repo_id, place) AS assumed,
            arg_max(repo_id, place) FILTER (created_at < hour + INTERVAL 1 HOUR) AS seen
        FROM hourly_stars LEFT JOIN sightings USING (repo_name) GROUP BY ALL)
    SELECT hour, repo_name, count, repo_id, current_name,
        CASE WHEN seen = repo_id THEN 'seen' WHEN assumed = repo_id THEN 'assumed'
            ELSE 'unknown' END AS basis,
        sum(count) FILTER (repo_id IS NOT NULL) OVER (PARTITION BY repo_id ORDER BY hour)::BIGINT
            AS cum_stars
    FROM (SELECT *, coalesce(seen, assumed) AS repo_id FROM held)
    LEFT JOIN (SELECT repo_id, arg_max(repo_name, place) AS current_name FROM sightings GROUP BY 1)
        USING (repo_id)"""
