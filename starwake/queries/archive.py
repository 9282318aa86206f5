"""Table builds and audits over the raw lines of the recorded archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwake.clock import Instant, Period, hour_file_name
from starwake.defaults import ARCHIVE_SUFFIX, WINDOW_HOURS
from starwake.functions.strict_json import with_json_fields
from starwake.operators import coverage
from starwake.operators.lines import TYPE_AND_NAME
from starwake.plans.archive_tables import audit_lines, build_event_table
from starwake.plans.maintenance import reconcile
from starwake.queries.common import (
    AS_OF,
    OWNER_AND_NAME_SQL,
    file_hour_sql,
    parse_timestamp_sql,
    json_text_sql,
    load_recorded_archive,
    read_hourly_counts,
)
from starwake.sources.scratch import create_scratch_folder
from starwake.sources.store import collect_distinct_hours


def archive_hours(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the archive file name and line count for each of the last 24 complete hours."""
    window = Period.hours_before(as_of, WINDOW_HOURS)
    in_window = col("file_name").isin(
        [hour_file_name(h, ARCHIVE_SUFFIX) for h in window.hours()]
    )
    line_counts = (
        load_recorded_archive(spark, data_dir)
        .lines.filter(in_window)
        .groupBy("file_name")
        .count()
    )
    hours_df = coverage.archive_hours(spark, as_of).join(
        line_counts, "file_name", "left"
    )
    return hours_df.selectExpr("hour", "file_name", "coalesce(count, 0) AS lines")


def hour_range_sql(first_hour: str, last_hour: str) -> str:
    """Build SQL that lists each hour in an inclusive range with its archive file name."""
    return f"""
        SELECT hour, strftime(hour, '%Y-%m-%d-%-H.json.gz') AS file_name
        FROM generate_series(TIMESTAMPTZ '{first_hour}', TIMESTAMPTZ '{last_hour}', to_hours(1)) t(hour)"""


ARCHIVE_HOURS_SQL = f"""
    SELECT hour, file_name, count(line) AS lines
    FROM ({hour_range_sql("2025-03-11 12:00:00", "2025-03-12 11:00:00")})
    LEFT JOIN archive_lines USING (file_name) GROUP BY ALL"""


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw line's event type and repository, and flag valid JSON objects."""
    lines = load_recorded_archive(spark, data_dir).lines
    return with_json_fields(lines, "line", **TYPE_AND_NAME).drop("line")


_DOCUMENTS_SQL = "SELECT *, try_cast(line AS JSON) AS doc FROM archive_lines"

LINE_FIELDS_SQL = f"""
    SELECT line_id, file_name, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        {json_text_sql("doc", "type")} AS event_type,
        {json_text_sql("doc", "repo.name")} AS repo_name
    FROM ({_DOCUMENTS_SQL})"""

SOUND_HOURS_SQL = f"""
    SELECT file_name, published_at, {file_hour_sql("file_name")} AS hour FROM archive_files
    WHERE http_status = 200 AND gzip_state = 'ok' AND hour IS NOT NULL"""

ARCHIVE_COUNTS_SQL = f"""
    SELECT hour, repo_name, count(*) AS count, published_at
    FROM ({LINE_FIELDS_SQL}) JOIN ({SOUND_HOURS_SQL}) USING (file_name)
    WHERE event_type = 'WatchEvent' AND repo_name <> '' GROUP BY ALL"""


def archive_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archive events to a typed table partitioned by day and read it back."""
    lines = load_recorded_archive(spark, data_dir).all_lines()
    return build_event_table(lines, create_scratch_folder(spark, "events").uri)


ARCHIVE_EVENT_TABLE_SQL = f"""
    SELECT *, {OWNER_AND_NAME_SQL} FROM (
        SELECT line_id, hour, {json_text_sql("doc", "type")} AS event_type,
            {json_text_sql("doc", "actor.login")} AS actor_login,
            {json_text_sql("doc", "repo.name")} AS repo_name,
            {parse_timestamp_sql(json_text_sql("doc", "created_at"))} AS created_at
        FROM ({_DOCUMENTS_SQL}) JOIN ({SOUND_HOURS_SQL}) USING (file_name)
        WHERE json_type(doc) = 'OBJECT')"""


def archive_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by parse outcome and quarantine the invalid lines."""
    archive = load_recorded_archive(spark, data_dir)
    return audit_lines(
        archive.lines, archive.files, create_scratch_folder(spark, "quarantine").uri
    )


ARCHIVE_LINE_AUDIT_SQL = f"""
    SELECT file_name, {file_hour_sql("file_name")} AS hour,
        coalesce(http_status = 200 AND gzip_state = 'ok', false) AS is_sound,
        count(line_id) AS lines,
        count(*) FILTER (NOT is_object) AS bad_lines,
        count(*) FILTER (is_object AND event_type IS DISTINCT FROM 'WatchEvent') AS other_events,
        count(*) FILTER (event_type = 'WatchEvent' AND coalesce(repo_name, '') = '')
            AS nameless_stars,
        count(*) FILTER (event_type = 'WatchEvent' AND repo_name <> '') AS star_lines
    FROM ({LINE_FIELDS_SQL}) FULL JOIN archive_files USING (file_name) GROUP BY ALL"""


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored counts and counts recomputed from the archive."""
    archive = load_recorded_archive(spark, data_dir)
    return reconcile(
        read_hourly_counts(spark, data_dir),
        archive,
        collect_distinct_hours(archive.sound_hours()),
    )


STORE_RECONCILE_SQL = f"""
    SELECT hour, repo_name, coalesce(s.count, 0) AS stored_count,
        coalesce(a.count, 0) AS archive_count, archive_count - stored_count AS difference,
        CASE WHEN a.count IS NULL THEN 'only_stored' WHEN s.count IS NULL THEN 'only_archive'
            ELSE 'changed' END AS kind
    FROM hourly_stars s FULL JOIN ({ARCHIVE_COUNTS_SQL}) a USING (hour, repo_name)
    WHERE s.count IS DISTINCT FROM a.count
        AND hour IN (SELECT hour FROM hourly_stars)
        AND hour IN (SELECT hour FROM ({SOUND_HOURS_SQL}))"""
