"""Queries for ghost repositories, which gained stars but cannot be looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant
from starwake.operators import ghosts
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    read_repo_events,
    read_lookup_replies,
    load_recorded_lookup_service,
    read_repo_metadata,
    read_hourly_counts,
    totals_sql,
)
from starwake.queries.metadata import (
    DECISIVE_REPLIES_SQL,
    IS_GHOST_SQL,
    join_lookup_sql,
)


def lookup_candidates(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return repositories with at least 30 stars in the last seven days."""
    return ghosts.find_candidates(read_hourly_counts(spark, data_dir), as_of)


LOOKUP_CANDIDATES_SQL = f"""
    {totals_sql("2025-03-05 12:30:00", "2025-03-12 12:30:00")} HAVING stars >= 30"""


def ghost_candidates(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return this week's lookup candidates that have no creation time in the metadata table."""
    counts = read_hourly_counts(spark, data_dir)
    metadata = read_repo_metadata(spark, data_dir)
    return ghosts.ghost_candidates(counts, metadata, as_of)


GHOST_CANDIDATES_SQL = f"FROM ({LOOKUP_CANDIDATES_SQL}) WHERE {IS_GHOST_SQL}"


def ghost_candidates_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    include_errors: bool = True,
) -> DataFrame:
    """Find this week's ghosts via the metadata service, distinguishing not-found from errors."""
    counts = read_hourly_counts(spark, data_dir)
    service = load_recorded_lookup_service(spark, data_dir)
    return ghosts.look_up_ghosts(counts, service, as_of, include_errors=include_errors)


GHOST_CANDIDATES_LOOKUP_SQL = f"""
    SELECT repo_name, stars, lookup_status, lookup_status = 'not_found' AS confirmed
    FROM ({join_lookup_sql(LOOKUP_CANDIDATES_SQL)}) WHERE created_at IS NULL"""


def ghost_history(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the confirmed ghosts for each past day, using point-in-time lookup results."""
    counts = read_hourly_counts(spark, data_dir)
    replies = read_lookup_replies(spark, data_dir)
    return ghosts.ghost_history(counts, replies, as_of)


GHOST_HISTORY_SQL = f"""
    WITH weekly AS (
        SELECT day + ahead::INT AS report_date, repo_name, sum(stars)::BIGINT AS stars
        FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM ({DAILY_STARS_SQL})) GROUP BY ALL)
    SELECT report_date, repo_name, stars, max(fetched_at) AS checked_at
    FROM weekly JOIN ({DECISIVE_REPLIES_SQL}) USING (repo_name)
    WHERE stars >= 30 AND report_date <= '2025-03-12' AND fetched_at < report_date
    GROUP BY ALL HAVING last(lookup_status ORDER BY fetched_at, reply_id) = 'not_found'"""


def renamed_ghosts(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Classify this week's ghost candidates as ``renamed``, ``gone`` or ``unseen``."""
    candidates = ghost_candidates(spark, data_dir, as_of)
    return ghosts.renamed_ghosts(candidates, read_repo_events(spark, data_dir))


RENAMED_GHOSTS_SQL = f"""
    WITH sightings AS (
        FROM repo_events WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name <> ''),
    ids AS (
        SELECT repo_name, last(repo_id ORDER BY created_at, event_id, repo_id) AS repo_id
        FROM sightings GROUP BY repo_name),
    names AS (
        SELECT repo_id, last(repo_name ORDER BY created_at, event_id, repo_name) AS current_name
        FROM sightings GROUP BY repo_id)
    SELECT repo_name, stars, repo_id, current_name,
        CASE WHEN current_name = repo_name THEN 'gone'
            WHEN current_name <> repo_name THEN 'renamed' ELSE 'unseen' END AS verdict
    FROM ({GHOST_CANDIDATES_SQL}) LEFT JOIN ids USING (repo_name) LEFT JOIN names USING (repo_id)"""
