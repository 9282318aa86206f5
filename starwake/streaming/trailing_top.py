"""A trailing-window leaderboard, updated hourly from the live event feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from starwake.clock import HOUR, from_epoch, to_epoch
from starwake.defaults import HOT_LIST_SIZE, WINDOW_HOURS
from starwake.functions.time import time_bucket
from starwake.operators.leaderboards import trailing_top
from starwake.operators.tenure import trailing_top_history
from starwake.sources.scratch import cached
from starwake.sources.store import collect_distinct_hours
from starwake.sources.tables import COUNTS_SCHEMA
from starwake.sources.versioned import Batch
from starwake.streaming.counts import GRACE_HOURS, filter_on_time_stars
from starwake.streaming.job import StreamJob


class TrailingTop(StreamJob):
    """Appends each window's leaderboard once, when its last hour closes.

    The feed must be in arrival order. A sliding window aggregation would maintain 24 state rows
    per active repository. This job stores only the hourly counts that unpublished windows still
    need, in a table partitioned by hour, and expires each hour with the last window containing it.
    """

    schema = "window_end timestamp, rank int, repo_name string, star_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        hours: int = WINDOW_HOURS,
        n: int = HOT_LIST_SIZE,
    ):
        super().__init__(spark, root)
        self.recent = self.open_table(
            "recent", COUNTS_SCHEMA, part_key=unix_seconds("hour")
        )
        self.hours = hours
        self.n = n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour = time_bucket("created_at", "hour").alias("hour")
        return filter_on_time_stars(stream_df).select(hour, "repo_name")

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.groupBy("hour", "repo_name").count()) as new_counts_df:
            batch_hours = collect_distinct_hours(new_counts_df)
            if not batch_hours:
                return
            # The stored hours determine which windows are already published, so write them last.
            stored_hours = [from_epoch(int(key)) for key in self.recent.keys()]
            published_end = (
                max(stored_hours) - GRACE_HOURS * HOUR
                if stored_hours
                else min(batch_hours)
            )
            closed_end = max(batch_hours + stored_hours) - GRACE_HOURS * HOUR
            if closed_end > published_end:
                counts_df = self.recent.read().unionByName(new_counts_df)
                self.table.append(
                    self._boards(counts_df, published_end, closed_end), batch
                )
            self._carry(
                new_counts_df, batch_hours, closed_end - (self.hours - 1) * HOUR, batch
            )

    def _boards(
        self, counts_df: DataFrame, published_end: datetime, closed_end: datetime
    ) -> DataFrame:
        if closed_end - published_end > HOUR:
            return trailing_top_history(
                counts_df, closed_end, self.hours, self.n, after=published_end
            )
        leaderboard_df = trailing_top(counts_df, closed_end, self.hours, self.n)
        return leaderboard_df.withColumn("window_end", lit(closed_end))

    def _carry(
        self,
        new_counts_df: DataFrame,
        batch_hours: list[datetime],
        cutoff: datetime,
        batch: Batch,
    ) -> None:
        affected_keys = {str(to_epoch(hour)) for hour in batch_hours}
        expired_keys = {
            key for key in self.recent.keys() if int(key) < to_epoch(cutoff)
        }
        totals_df = (
            self.recent.read(affected_keys)
            .unionByName(new_counts_df)
            .filter(col("hour") >= cutoff)
            .groupBy("hour", "repo_name")
            .agg(F.sum("count").alias("count"))
        )
        self.recent.replace(totals_df, affected_keys | expired_keys, batch)
