"""Graph analyses of the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import WEEK, Instant, utc
from starwake.graph import campaigns, families, overlap, page_rank, rings, scouts
from starwake.queries.common import (
    AS_OF,
    read_repo_events,
    read_repo_metadata,
    read_hourly_counts,
)
from starwake.queries.events import STAR_EVENTS_SQL
from starwake.queries.metadata import IS_GHOST_SQL
from starwake.sources.scratch import create_scratch_folder

_LINKS_SQL = f"""
    SELECT DISTINCT repo_name, actor_id FROM ({STAR_EVENTS_SQL}) WHERE actor_id IS NOT NULL"""


def rename_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repository names linked by renames or name reuse, and sum each group's stored stars."""
    return families.rename_families(
        read_repo_events(spark, data_dir), read_hourly_counts(spark, data_dir)
    )


RENAME_FAMILIES_SQL = """
    WITH RECURSIVE holders AS (
        SELECT DISTINCT repo_id, repo_name FROM repo_events
        WHERE repo_id IS NOT NULL AND repo_name <> ''),
    reached(repo_name, other) AS (
        SELECT DISTINCT repo_name, repo_name FROM holders
        UNION
        SELECT r.repo_name, b.repo_name
        FROM reached r JOIN holders a ON a.repo_name = r.other JOIN holders b USING (repo_id))
    SELECT repo_name, min(other) AS family, count(*) AS family_size,
        coalesce(sum(stars), 0)::BIGINT AS family_stars
    FROM reached
    LEFT JOIN (SELECT repo_name AS other, sum(count) AS stars FROM hourly_stars GROUP BY ALL)
        USING (other)
    GROUP BY ALL"""


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs whose stargazer sets have a Jaccard similarity of at least 0.5."""
    return overlap.shared_audiences(read_repo_events(spark, data_dir))


APPROX_SHARED_AUDIENCES_SQL = f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM ({_LINKS_SQL})
        QUALIFY size >= 10)
    SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM links a JOIN links b ON a.actor_id = b.actor_id AND a.repo_name < b.repo_name
    GROUP BY repo_a, repo_b, a.size, b.size HAVING similarity >= 0.5"""


def ghost_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ghost repositories into connected components linked by shared stargazers."""
    return campaigns.ghost_networks(
        read_repo_events(spark, data_dir), read_repo_metadata(spark, data_dir)
    )


GHOST_NETWORKS_SQL = f"""
    WITH RECURSIVE ghosts AS (FROM ({_LINKS_SQL}) WHERE {IS_GHOST_SQL}),
    linked AS (
        SELECT a.repo_name, b.repo_name AS other
        FROM ghosts a JOIN ghosts b ON a.actor_id = b.actor_id AND a.repo_name <> b.repo_name
        GROUP BY ALL HAVING count(*) >= 3),
    reached(repo_name, other) AS (
        FROM linked
        UNION
        SELECT r.repo_name, l.other FROM reached r JOIN linked l ON l.repo_name = r.other)
    SELECT repo_name, links, min(other) AS network, count(*) AS network_size
    FROM reached
    JOIN (SELECT repo_name, count(*) AS links FROM linked GROUP BY ALL) USING (repo_name)
    GROUP BY ALL"""


def lockstep_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repositories and hours in which groups of accounts starred in lockstep."""
    return rings.lockstep_rings(read_repo_events(spark, data_dir))


def audience_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories with PageRank over the repository-stargazer graph."""
    return page_rank.audience_rank(read_repo_events(spark, data_dir))


def scout_watchlist(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return not-yet-trending repositories starred in the last week by proven early stargazers."""
    root = create_scratch_folder(spark, "scouts").uri
    return scouts.scout_watchlist(
        read_repo_events(spark, data_dir), (utc(as_of) - WEEK).date(), root
    )
