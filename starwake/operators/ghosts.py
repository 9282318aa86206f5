"""Detect ghosts: starred repositories that cannot be looked up, likely deleted or private."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, date_add, expr, last, struct

from starwake.clock import DAY, Instant, Period, floor_day
from starwake.defaults import GHOST_LOOKBACK_DAYS, GHOST_MIN_STARS
from starwake.functions.time import utc_date
from starwake.operators.metadata import (
    parse_non_error_replies,
    look_up,
    without_metadata,
)
from starwake.operators.ranking import order_by_score_desc
from starwake.operators.totals import daily_stars, lookback_totals, range_totals
from starwake.sources.scratch import materialize
from starwake.sources.services import LookupService


def find_candidates(
    counts: DataFrame,
    as_of: Instant,
    lookback_days: int = GHOST_LOOKBACK_DAYS,
    min_stars: int = GHOST_MIN_STARS,
) -> DataFrame:
    """``(repo_name, stars)`` of the names worth checking. The lookback ends right at ``as_of``."""
    totals = range_totals(counts, Period.ending(as_of, lookback_days * DAY))
    return totals.filter(col("stars") >= min_stars)


def ghost_candidates(
    counts: DataFrame,
    metadata: DataFrame,
    as_of: Instant,
    lookback_days: int = GHOST_LOOKBACK_DAYS,
    min_stars: int = GHOST_MIN_STARS,
) -> DataFrame:
    """Return candidates with no creation time in the metadata table, most starred first."""
    candidates = find_candidates(counts, as_of, lookback_days, min_stars)
    return without_metadata(candidates, metadata).orderBy(*order_by_score_desc("stars"))


def look_up_ghosts(
    counts: DataFrame,
    service: LookupService,
    as_of: Instant,
    lookback_days: int = GHOST_LOOKBACK_DAYS,
    min_stars: int = GHOST_MIN_STARS,
    include_errors: bool = True,
) -> DataFrame:
    """Return candidates whose lookup yields no creation time, with the lookup status.

    Only ``not_found`` is ``confirmed``. Set ``include_errors=False`` to exclude failed lookups, so
    that a service outage does not flag every candidate as a ghost.
    """
    candidates = materialize(find_candidates(counts, as_of, lookback_days, min_stars))
    unresolved = look_up(candidates, service).filter("created_at IS NULL")
    if not include_errors:
        unresolved = unresolved.filter("lookup_status != 'error'")
    return candidates.join(unresolved, "repo_name").selectExpr(
        "repo_name",
        "stars",
        "lookup_status",
        "lookup_status = 'not_found' AS confirmed",
    )


def ghost_history(
    counts: DataFrame,
    replies: DataFrame,
    as_of: Instant,
    lookback_days: int = GHOST_LOOKBACK_DAYS,
    min_stars: int = GHOST_MIN_STARS,
) -> DataFrame:
    """Return confirmed ghosts per date through today, using replies fetched before that date."""
    today = floor_day(as_of)
    # Keep one status per repository and day to bound the history size for hot keys.
    daily_statuses = materialize(
        parse_non_error_replies(replies.filter(col("fetched_at") < today))
        .groupBy("repo_name", date_add(utc_date("fetched_at"), 1).alias("report_date"))
        .agg(F.max(struct("fetched_at", "reply_id", "lookup_status")).alias("verdict"))
    )
    not_found = daily_statuses.filter("verdict.lookup_status = 'not_found'")
    daily = daily_stars(counts.filter(col("hour") < today)).join(
        not_found, "repo_name", "semi"
    )
    candidates = (
        lookback_totals(daily, lookback_days, min_stars)
        .withColumnRenamed("window_end", "report_date")
        .filter(col("report_date") <= today.date())
    )
    # As-of join: union totals with statuses, then forward-fill the status per repository.
    repo_window = Window.partitionBy("repo_name").orderBy(
        "report_date", asc_nulls_first("stars")
    )
    return (
        candidates.unionByName(daily_statuses, allowMissingColumns=True)
        .withColumn("verdict", last("verdict", ignorenulls=True).over(repo_window))
        .filter("stars IS NOT NULL AND verdict.lookup_status = 'not_found'")
        .selectExpr(
            "report_date", "repo_name", "stars", "verdict.fetched_at AS checked_at"
        )
    )


def renamed_ghosts(ghosts: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each ghost as ``renamed``, ``gone`` or ``unseen`` by its latest ID's latest name."""
    last_seen = (
        events.filter(
            "repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name != ''"
        )
        .groupBy("repo_id", "repo_name")
        .agg(F.max(struct("created_at", "event_id")).alias("seen"))
    )
    latest_ids = last_seen.groupBy("repo_name").agg(
        expr("max_by(repo_id, struct(seen, repo_id)) AS repo_id")
    )
    latest_names = last_seen.groupBy("repo_id").agg(
        expr("max_by(repo_name, struct(seen, repo_name)) AS current_name")
    )
    # Shared or null IDs can skew the join key. Spark only splits a skewed join if neither side
    # comes directly from an aggregate, hence the rebalance hint.
    ghosts_with_ids = ghosts.join(latest_ids, "repo_name", "left")
    return ghosts_with_ids.join(
        latest_names.hint("rebalance"), "repo_id", "left"
    ).selectExpr(
        "repo_name",
        "stars",
        "repo_id",
        "current_name",
        """CASE WHEN repo_id IS NULL THEN 'unseen'
                WHEN current_name = repo_name THEN 'gone'
                ELSE 'renamed' END AS verdict""",
    )
