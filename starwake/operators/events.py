"""Filters and aggregations for the typed event feed. The filters also support streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from starwake.clock import Period
from starwake.defaults import BOARD_SIZE, FINAL_LAG_HOURS, LEADERBOARD_SIZE, STAR_EVENT
from starwake.functions.time import hour_number, time_bucket, utc_date, within
from starwake.operators.ranking import order_by_score_desc, top_n, top_n_per_group


def filter_valid_events(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """Return events that have a type, a timestamp and a non-empty key."""
    non_null_events = events.filter("event_type IS NOT NULL AND created_at IS NOT NULL")
    return non_null_events.filter(col(key).cast("string") != "")


def star_events(
    events: DataFrame, event_type: str = STAR_EVENT, key: str = "repo_name"
) -> DataFrame:
    """Return valid events of exactly ``event_type``, including duplicates and redeliveries."""
    return filter_valid_events(events, key).filter(col("event_type") == event_type)


def star_links(events: DataFrame) -> DataFrame:
    """Return distinct ``(repo_name, actor_id)`` pairs from star events with a non-null actor."""
    return star_events(events).select("repo_name", "actor_id").dropna().distinct()


def arrival_lag() -> Column:
    """Return the number of complete hours from the start of an event's hour to its arrival."""
    return hour_number("received_at") - hour_number("created_at")


def is_on_time() -> Column:
    """Return whether an event arrived before its hour was finalized."""
    return arrival_lag() < FINAL_LAG_HOURS


def hourly_counts(
    events: DataFrame, event_type: str = STAR_EVENT, key: str = "repo_name"
) -> DataFrame:
    """Aggregate events of one type into ``(hour, <key>, count)``."""
    hour = time_bucket("created_at", "hour").alias("hour")
    return star_events(events, event_type, key).groupBy(hour, key).count()


def event_type_boards(events: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """Return the top ``n`` repositories by event count for each event type and day."""
    daily = (
        filter_valid_events(events)
        .groupBy("event_type", utc_date("created_at").alias("day"), "repo_name")
        .agg(count("*").alias("events"))
    )
    return top_n_per_group(
        daily, ["event_type", "day"], order_by_score_desc("events"), n
    )


def unique_starrer_board(
    events: DataFrame, period: Period, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` by distinct actors, with their distinct event and raw star counts."""
    stars = star_events(events).filter(within("created_at", period))
    # Distinct counts shuffle by repository and value, so a hot key is spread across all tasks.
    totals = stars.groupBy("repo_name").agg(
        count_distinct("actor_id").alias("starrers"), count("*").alias("stars")
    )
    leaderboard = top_n(totals, order_by_score_desc("starrers"), n)
    # Distinct events do not affect the ranking, so count them only for the top n repositories.
    return (
        stars.join(broadcast(leaderboard), "repo_name")
        .groupBy(leaderboard.columns)
        .agg(count_distinct("event_id").alias("events"))
        .select("rank", "repo_name", "starrers", "events", "stars")
    )


def final_lag_profile(
    events: DataFrame, lags: Sequence[int] = (1, 2, 3, 6, 12, 24)
) -> DataFrame:
    """Count late stars per day and lag, if each hour were finalized that long after it started."""
    missed_cols = {lag: f"missed_{lag}" for lag in lags}
    per_repo = (
        star_events(events)
        .withColumn("lag", arrival_lag())
        .groupBy(utc_date("created_at").alias("day"), "repo_name")
        .agg(
            count("*").alias("stars"),
            *(
                count_if(col("lag") >= lag).alias(column)
                for lag, column in missed_cols.items()
            ),
        )
    )
    lag_metrics = [
        struct(
            lit(lag).alias("lag_hours"),
            F.sum(column).alias("missed"),
            count_if(col(column) > 0).alias("repos_affected"),
        )
        for lag, column in missed_cols.items()
    ]
    return (
        per_repo.groupBy("day")
        .agg(F.sum("stars").alias("stars"), array(*lag_metrics).alias("losses"))
        .select("day", "stars", inline("losses"))
        .selectExpr(
            "day",
            "lag_hours",
            "stars",
            "missed",
            "missed / stars AS missed_share",
            "repos_affected",
        )
    )
