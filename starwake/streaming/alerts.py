"""Acceleration alerts from a stream of hourly counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull

from starwake.defaults import BASELINE_DAYS, MIN_TODAY_STARS
from starwake.functions.ratios import smoothed_ratio
from starwake.functions.time import utc_date
from starwake.operators.acceleration import preceding_mean
from starwake.sources.scratch import broadcast_if_small, materialize
from starwake.sources.tables import DAILY_SCHEMA
from starwake.sources.versioned import Batch
from starwake.streaming.job import StreamJob


class AccelerationAlerts(StreamJob):
    """Appends an alert the first hour each day that a repository spikes above its seven-day mean.

    Counts must arrive in hour order. The only state between batches is a table of daily totals for
    the last eight days. Each batch appends to it and sorts only the rows of its own repositories.
    """

    schema = (
        "day date, repo_name string, alert_hour timestamp, today_stars bigint, avg7 double,"
        " accel double"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_today: int = MIN_TODAY_STARS,
        min_accel: float = 3.0,
    ):
        super().__init__(spark, root)
        self.daily = self.open_table("daily", DAILY_SCHEMA, part_key=col("day"))
        self.min_today = max(min_today, 1)
        self.min_accel = min_accel

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            utc_date("hour").alias("day"),
            "repo_name",
            col("count").alias("stars"),
            "hour",
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        days = [day for (day,) in batch_df.select("day").distinct().collect()]
        if not days:
            return
        # Alerts are evaluated against the pre-batch totals, so write the totals last.
        repos_df = broadcast_if_small(batch_df.select("repo_name"))
        history_df = self.daily.read().join(repos_df, "repo_name", "semi")
        self.table.append(self._alerts(batch_df, history_df), batch)

        cutoff_day = max(days) - timedelta(days=BASELINE_DAYS)
        expired_keys = {
            key for key in self.daily.keys() if key < cutoff_day.isoformat()
        }
        grouped = batch_df.filter(col("day") >= cutoff_day).groupBy("day", "repo_name")
        self.daily.replace(
            grouped.agg(F.sum("stars").alias("stars")), expired_keys, batch
        )

    def _alerts(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        # Stored totals have a null hour, so they sort before the batch's rows for the same day.
        day_window = Window.partitionBy("repo_name", "day").orderBy(
            asc_nulls_first("hour")
        )
        metrics_df = (
            batch_df.unionByName(history_df, allowMissingColumns=True)
            .withColumn("avg7", preceding_mean())
            .withColumn("today_stars", F.sum("stars").over(day_window))
        )
        # A day's total only rises and its mean is fixed, so it crosses the threshold at most once.
        total = col("today_stars")
        crosses_threshold = self._outruns(total) & ~self._outruns(total - col("stars"))
        return metrics_df.filter(isnotnull("hour") & crosses_threshold).withColumns(
            {"alert_hour": col("hour"), "accel": smoothed_ratio(total, "avg7")}
        )

    def _outruns(self, total: Column) -> Column:
        return (total >= self.min_today) & (
            smoothed_ratio(total, "avg7") >= self.min_accel
        )
