"""A live list of ghost repositories: those that receive stars but have no metadata."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starwake.defaults import GHOST_LOOKBACK_DAYS, GHOST_MIN_STARS
from starwake.functions.time import utc_date
from starwake.operators.events import star_events
from starwake.operators.metadata import prefilter_metadata, without_metadata
from starwake.operators.totals import lookback_totals
from starwake.sources.scratch import broadcast_if_small, materialize
from starwake.sources.tables import DAILY_SCHEMA
from starwake.sources.versioned import Batch
from starwake.streaming.job import StreamJob


class GhostWatch(StreamJob):
    """Lists the ghost repositories with at least ``min_stars`` in each date's lookback window.

    Lateness is unbounded, so no watermark could evict state. Daily totals are instead appended to
    a table partitioned by day. Each batch recomputes only its own repositories, in the windows
    that contain an affected day; the metadata and the totals are filtered, not shuffled.
    """

    schema = "window_end date, repo_name string, stars bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        metadata: DataFrame,
        lookback_days: int = GHOST_LOOKBACK_DAYS,
        min_stars: int = GHOST_MIN_STARS,
    ):
        super().__init__(spark, root, part_key=col("window_end"))
        self.daily = self.open_table("daily", DAILY_SCHEMA, part_key=col("day"))
        self.metadata = metadata
        self.lookback_days = lookback_days
        self.min_stars = min_stars

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return star_events(stream_df).select(
            utc_date("created_at").alias("day"), "repo_name"
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate so that a hot repository joins the metadata once per day, not once per star.
        counts_df = batch_df.groupBy("day", "repo_name").agg(count("*").alias("stars"))
        daily_df = materialize(counts_df)
        unmatched_df = materialize(
            without_metadata(daily_df, prefilter_metadata(self.metadata, daily_df))
        )
        days = [
            day.isoformat()
            for (day,) in unmatched_df.select("day").distinct().collect()
        ]
        if not days:
            return
        self.daily.append(unmatched_df, batch)

        repos_df = broadcast_if_small(unmatched_df.select("repo_name"))
        window_ends = _shift_dates(days, range(1, self.lookback_days + 1))
        lookback_df = self.daily.read(
            _shift_dates(window_ends, range(-self.lookback_days, 0))
        )
        affected_df = lookback_df.join(repos_df, "repo_name", "semi")
        totals_df = lookback_totals(affected_df, self.lookback_days, self.min_stars)
        updated_df = totals_df.filter(
            col("window_end").cast("string").isin(window_ends)
        )
        unchanged_df = self.table.read(window_ends).join(repos_df, "repo_name", "anti")
        self.table.replace(unchanged_df.unionByName(updated_df), window_ends, batch)


def _shift_dates(days: Iterable[str], offsets: range) -> list[str]:
    dates = {
        date.fromisoformat(day) + timedelta(offset)
        for day in days
        for offset in offsets
    }
    return sorted(day.isoformat() for day in dates)
