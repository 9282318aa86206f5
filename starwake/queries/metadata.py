"""Queries for metadata lookups, the metadata table and history derived from the reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starwake.clock import Instant, Period
from starwake.defaults import WINDOW_HOURS
from starwake.functions.names import name_part, owner_part
from starwake.functions.time import within
from starwake.operators import metadata, reply_history
from starwake.operators.totals import repo_totals
from starwake.plans.upserts import MetadataTable
from starwake.queries.common import (
    AS_OF,
    OWNER_AND_NAME_SQL,
    parse_timestamp_sql,
    json_text_sql,
    read_lookup_replies,
    load_recorded_lookup_service,
    read_repo_metadata,
    read_hourly_counts,
)
from starwake.sources.scratch import create_scratch_folder


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct stored repository name into owner and name at the first slash."""
    names = read_hourly_counts(spark, data_dir).select("repo_name").distinct()
    return names.withColumns(
        {"owner": owner_part("repo_name"), "name": name_part("repo_name")}
    )


SPLIT_NAMES_SQL = f"SELECT DISTINCT repo_name, {OWNER_AND_NAME_SQL} FROM hourly_stars"


def typed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into a lookup status, UTC creation time and star count."""
    return metadata.parse_replies(read_lookup_replies(spark, data_dir))


TYPED_REPLIES_SQL = f"""
    SELECT reply_id, repo_name, fetched_at,
        CASE WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'error'
            WHEN json_type(doc, '$.data.repository') = 'OBJECT' THEN 'found'
            ELSE 'not_found' END AS lookup_status,
        {parse_timestamp_sql(json_text_sql("doc", "data.repository.createdAt"))} AS created_at,
        if(json_type(doc, '$.data.repository.stargazerCount') LIKE '%BIGINT',
            try_cast(doc ->> '$.data.repository.stargazerCount' AS BIGINT), NULL)
            AS current_star_count
    FROM (
        SELECT *, if(http_status = 200, try_cast(body AS JSON), NULL) AS doc FROM lookup_replies)"""

DECISIVE_REPLIES_SQL = f"FROM ({TYPED_REPLIES_SQL}) WHERE lookup_status <> 'error'"
IS_LATEST_SQL = """
    row_number() OVER (PARTITION BY repo_name ORDER BY fetched_at DESC, reply_id DESC) = 1"""
_IS_LAST_LOGGED_SQL = (
    "reply_id = max(reply_id) OVER (PARTITION BY repo_name, fetched_at)"
)


def join_lookup_sql(subquery: str) -> str:
    """Build SQL that left joins ``subquery`` to each repository's latest lookup result."""
    return f"""
        SELECT t.*,
            if(contains(t.repo_name, '/'), coalesce(r.lookup_status, 'not_found'), 'invalid')
                AS lookup_status,
            r.created_at, r.current_star_count
        FROM ({subquery}) t LEFT JOIN (
            FROM ({TYPED_REPLIES_SQL}) WHERE contains(repo_name, '/') QUALIFY {IS_LATEST_SQL}
        ) r ON r.repo_name = t.repo_name"""


def metadata_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata service's lookup result and status for each stored repository."""
    return metadata.look_up(
        read_hourly_counts(spark, data_dir),
        load_recorded_lookup_service(spark, data_dir),
    )


METADATA_LOOKUP_SQL = join_lookup_sql(SPLIT_NAMES_SQL)


def metadata_enrich(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Enrich each repository's all-time and trailing 24-hour star totals with stored metadata."""
    is_recent = within("hour", Period.hours_before(as_of, WINDOW_HOURS))
    recent_stars = F.sum(when(is_recent, col("count")).otherwise(0))
    by_repo = read_hourly_counts(spark, data_dir).groupBy("repo_name")
    totals = by_repo.agg(
        F.sum("count").alias("stars"), recent_stars.alias("star_count")
    )
    return metadata.enrich(totals, read_repo_metadata(spark, data_dir))


METADATA_ENRICH_SQL = """
    SELECT repo_name, sum(count)::BIGINT AS stars,
        sum(if(hour >= '2025-03-11 12:00:00' AND hour < '2025-03-12 12:00:00', count, 0))::BIGINT
            AS star_count,
        created_at, current_star_count
    FROM hourly_stars LEFT JOIN repo_metadata USING (repo_name) GROUP BY ALL"""


def missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored repositories that have no creation time in the metadata table."""
    totals = repo_totals(read_hourly_counts(spark, data_dir))
    return metadata.without_metadata(totals, read_repo_metadata(spark, data_dir))


IS_GHOST_SQL = "repo_name NOT IN (SELECT repo_name FROM repo_metadata WHERE created_at IS NOT NULL)"

MISSING_METADATA_SQL = f"""
    SELECT repo_name, sum(count)::BIGINT AS stars FROM hourly_stars
    WHERE {IS_GHOST_SQL} GROUP BY ALL"""


def metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged replies into a copy of the metadata table and return the result."""
    table = MetadataTable(spark, create_scratch_folder(spark, "metadata").uri)
    table.load(read_repo_metadata(spark, data_dir))
    table.merge(read_lookup_replies(spark, data_dir))
    return table.read()


METADATA_UPSERT_SQL = f"""
    SELECT repo_name, created_at, current_star_count, fetched_at,
        CASE WHEN reply_id IS NULL THEN 'kept'
            WHEN count(*) OVER (PARTITION BY repo_name) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
    FROM (FROM repo_metadata UNION ALL BY NAME ({DECISIVE_REPLIES_SQL} QUALIFY {IS_LATEST_SQL}))
    QUALIFY row_number() OVER (
        PARTITION BY repo_name ORDER BY fetched_at DESC, reply_id NULLS FIRST) = 1"""


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's lookup status history as validity intervals (SCD Type 2)."""
    return reply_history.availability_history(read_lookup_replies(spark, data_dir))


AVAILABILITY_HISTORY_SQL = f"""
    WITH kept AS ({DECISIVE_REPLIES_SQL} QUALIFY {_IS_LAST_LOGGED_SQL})
    SELECT repo_name, min(fetched_at) AS valid_from, valid_to, lookup_status, count(*) AS replies
    FROM (
        SELECT *, (
            SELECT min(n.fetched_at) FROM kept n WHERE n.repo_name = k.repo_name
                AND n.fetched_at > k.fetched_at AND n.lookup_status <> k.lookup_status) AS valid_to
        FROM kept k)
    GROUP BY ALL"""


def star_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored stars with the change in the reported total between consecutive lookups."""
    replies = read_lookup_replies(spark, data_dir)
    counts = read_hourly_counts(spark, data_dir)
    return reply_history.star_total_drift(replies, counts)


STAR_TOTAL_DRIFT_SQL = f"""
    WITH pairs AS (
        SELECT repo_name, fetched_at AS from_at, lead(fetched_at) OVER by_time AS to_at,
            lead(current_star_count) OVER by_time - current_star_count AS reported_gain
        FROM ({DECISIVE_REPLIES_SQL} AND current_star_count IS NOT NULL
            QUALIFY {_IS_LAST_LOGGED_SQL})
        WINDOW by_time AS (PARTITION BY repo_name ORDER BY fetched_at) QUALIFY to_at IS NOT NULL)
    SELECT *, stored_stars - reported_gain AS drift FROM (
        SELECT *, (
            SELECT coalesce(sum(count), 0)::BIGINT FROM hourly_stars h
            WHERE h.repo_name = p.repo_name AND hour >= from_at AND hour < to_at) AS stored_stars
        FROM pairs p)"""
