"""Repository histories derived from the lookup reply log.

The log can be heavily skewed toward one repository, so no window covers all of a repository's
replies. Replies are first ordered per repository and hourly block. Only each block's boundary rows
enter the per-repository window, so its size is bounded by the number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from starwake.clock import from_epoch
from starwake.functions.time import hour_number
from starwake.operators.metadata import parse_non_error_replies


def availability_history(replies: DataFrame) -> DataFrame:
    """Return the alternating ``found`` and ``not_found`` intervals for each repository.

    Errors are ignored. ``valid_to`` is the next interval's start, or null for the current one.
    """
    deduplicated = _deduplicate_replies(
        parse_non_error_replies(replies), "lookup_status"
    )
    block_window = Window.partitionBy("repo_name", "block").orderBy("fetched_at")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_starts = deduplicated.withColumns(
        {
            "status_before": lag("lookup_status").over(block_window),
            "remaining": count("*").over(full_window)
            - row_number().over(block_window)
            + 1,
        }
    ).filter("NOT lookup_status <=> status_before")
    segments = segment_starts.withColumns(
        {
            "valid_to": lead("fetched_at").over(block_window),
            "replies": col("remaining") - lead("remaining", 1, 0).over(block_window),
        }
    )

    # A segment between two status changes is already a complete interval, so it stays partitioned
    # by block.
    scope = expr("if(status_before IS NOT NULL AND valid_to IS NOT NULL, block, NULL)")
    scope_window = Window.partitionBy("repo_name", "scope").orderBy("fetched_at")
    previous_status = coalesce("status_before", lag("lookup_status").over(scope_window))
    return (
        segments.withColumn("scope", scope)
        .withColumns(
            {
                "is_change": ~col("lookup_status").eqNullSafe(previous_status),
                "valid_to": coalesce("valid_to", lead("fetched_at").over(scope_window)),
            }
        )
        .withColumn("period", count_if("is_change").over(scope_window))
        .groupBy("repo_name", "scope", "period", "lookup_status")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("valid_to", "fetched_at").alias("valid_to"),
            F.sum("replies").alias("replies"),
        )
        .select("repo_name", "valid_from", "valid_to", "lookup_status", "replies")
    )


def star_total_drift(replies: DataFrame, counts: DataFrame) -> DataFrame:
    """Compare the change between consecutive reported totals with the stars stored in between."""
    totals = parse_non_error_replies(replies).filter("current_star_count IS NOT NULL")
    snapshot = struct(
        col("fetched_at").alias("at"), col("current_star_count").alias("total")
    )
    block_window = Window.partitionBy("repo_name", "block").orderBy("fetched_at")
    snapshots = _deduplicate_replies(totals, "current_star_count").select(
        "repo_name",
        "block",
        snapshot.alias("earlier"),
        lead(snapshot).over(block_window).alias("later"),
        (row_number().over(block_window) == 1).alias("is_first"),
    )

    # No hour starts between two snapshots in one block, so only a block's first and last snapshots
    # need to be combined with the stored counts. An hour's count sorts after its block's snapshots.
    timeline = snapshots.selectExpr(
        "*", "if(is_first OR later IS NULL, NULL, block) AS scope", "0L AS count"
    ).unionByName(
        _filter_to_reply_period(counts, replies).select(
            "repo_name", hour_number("hour").alias("block"), "count"
        ),
        allowMissingColumns=True,
    )
    order = ("block", asc_nulls_last("earlier"))
    scope_window = Window.partitionBy("repo_name", "scope").orderBy(*order)
    stars_until_next = lead("stars_before").over(scope_window) - col("stars_before")
    snapshot_pairs = (
        timeline.withColumn("stars_before", F.sum("count").over(scope_window))
        .filter("earlier IS NOT NULL")
        .select(
            "repo_name",
            "earlier",
            coalesce("later", lead("earlier").over(scope_window)).alias("next"),
            when(isnull("later"), stars_until_next).otherwise(0).alias("stored_stars"),
        )
    )
    return snapshot_pairs.filter("next IS NOT NULL").selectExpr(
        "repo_name",
        "earlier.at AS from_at",
        "next.at AS to_at",
        "next.total - earlier.total AS reported_gain",
        "stored_stars",
        "stored_stars - (next.total - earlier.total) AS drift",
    )


def _filter_to_reply_period(counts: DataFrame, replies: DataFrame) -> DataFrame:
    """Filter counts to the reply log's time range, usually a small part of the stored range."""
    epoch_seconds = unix_seconds("fetched_at")
    start, end = replies.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    return counts.filter(
        col("hour").between(from_epoch(start or 0), from_epoch(end or 0))
    )


def _deduplicate_replies(replies: DataFrame, value_col: str) -> DataFrame:
    """Keep the last logged ``value_col`` per repository and timestamp.

    Adds ``block``, the hour number of ``fetched_at`` rounded up to a whole hour.
    """
    previous_microsecond = timestamp_micros(unix_micros("fetched_at") - 1)
    return (
        replies.groupBy("repo_name", "fetched_at")
        .agg(max_by(value_col, "reply_id").alias(value_col))
        .withColumn("block", hour_number(previous_microsecond) + 1)
    )
