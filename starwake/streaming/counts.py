"""Hourly star counts from the live event feed.

The feed must be in arrival order. Lateness is determined by each event's event time and arrival
time, not by the watermark, so results do not depend on batch boundaries. The watermark only closes
hourly windows and evicts their state: no on-time event can arrive behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from starwake.defaults import FINAL_LAG_HOURS
from starwake.functions.time import utc_date
from starwake.operators.events import is_on_time, star_events
from starwake.sources.tables import COUNTS_SCHEMA
from starwake.sources.versioned import Batch
from starwake.streaming.job import StreamJob

# FINAL_LAG_HOURS is measured from the window start; the grace period is measured from its end.
GRACE_HOURS = FINAL_LAG_HOURS - 1


def filter_on_time_stars(events_df: DataFrame) -> DataFrame:
    """Return on-time star events, excluding any timestamped after their arrival (clock skew)."""
    return (
        star_events(events_df).filter("created_at <= received_at").filter(is_on_time())
    )


class FinalHourlyCounts(StreamJob):
    """Appends each hour's counts once, when its window closes, and then evicts its state."""

    schema = COUNTS_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_on_time_stars(stream_df)
            .withWatermark("created_at", f"{GRACE_HOURS} hours")
            .groupBy(window("created_at", "1 hour"), "repo_name")
            .count()
            .selectExpr("window.start AS hour", "repo_name", "count")
        )


class LiveHourlyCounts(FinalHourlyCounts):
    """Upserts counts for open hours on every batch, rewriting only the affected day partitions."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, part_key=utc_date("hour"))

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.merge(batch_df, _upsert_counts, batch)


def _upsert_counts(current: DataFrame, revised: DataFrame) -> DataFrame:
    return current.join(revised, ["hour", "repo_name"], "anti").unionByName(revised)
