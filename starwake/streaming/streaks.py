"""Growth streaks, updated incrementally from a stream of hourly counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, when

from starwake.clock import parse_day
from starwake.defaults import HOT_DAY_STARS, STREAK_DAYS
from starwake.functions.time import utc_date
from starwake.operators.totals import add_daily_stars, daily_stars
from starwake.sources.tables import DAILY_SCHEMA, create_empty_df
from starwake.sources.versioned import Batch
from starwake.streaming.job import StreamJob


class StreakTracker(StreamJob):
    """Tracks runs of complete days that meet ``daily_threshold``. Counts must arrive in hour order.

    A day is complete once a later day's row arrives or :meth:`complete_days_before` finalizes it.
    If ``today`` is set, that day and later ones stay pending regardless of what arrives.

    One table holds three row types so that a batch updates them atomically: ``pending`` totals for
    incomplete days, each repository's ``open`` run (if any), and ``ended`` streaks.
    A batch rewrites the first two and only appends to the third.
    """

    schema = (
        "repo_name string, streak_start date, confirmed_on date, streak_end date,"
        " streak_len bigint, streak_stars bigint, state string"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        today: date | str | None = None,
        streak_days: int = STREAK_DAYS,
        daily_threshold: int = HOT_DAY_STARS,
    ):
        super().__init__(spark, root, part_key=col("state"), regroup=False)
        self.today = date.max if today is None else parse_day(today)
        self.streak_days = streak_days
        self.daily_threshold = daily_threshold

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        latest_day = batch_df.agg(utc_date(F.max("hour"))).first()[0]
        if latest_day is not None:
            self._advance(daily_stars(batch_df), min(latest_day, self.today), batch)

    def complete_days_before(self, day: date | str) -> None:
        """Finalize days before ``day``. The stream must be stopped and have delivered them all."""
        day = parse_day(day)
        if not self.table.read(["pending"]).filter(col("streak_end") < day).isEmpty():
            self._advance(create_empty_df(self.spark, DAILY_SCHEMA), day)

    def read(self) -> DataFrame:
        """Return streaks. ``is_open`` means the repository has no later complete day with data."""
        runs_df = self.table.read(["open", "ended"]).filter(
            col("streak_len") >= self.streak_days
        )
        return runs_df.selectExpr("* EXCEPT (state)", "state = 'open' AS is_open")

    def _advance(
        self,
        daily_df: DataFrame,
        first_incomplete_day: date,
        batch: Batch | None = None,
    ) -> None:
        pending_df = self.table.read(["pending"]).selectExpr(
            "streak_end AS day", "repo_name", "streak_stars AS stars"
        )
        # Represent each day as a one-day run so that it can be merged with the preceding run.
        state = (
            when(col("day") >= first_incomplete_day, "pending")
            .when(col("stars") >= self.daily_threshold, "open")
            .otherwise("cold")
        )
        days_df = (
            add_daily_stars(pending_df, daily_df)
            .withColumn("state", state)
            .selectExpr(
                "repo_name",
                "day AS streak_start",
                "date(NULL) AS confirmed_on",
                "day AS streak_end",
                "1L AS streak_len",
                "stars AS streak_stars",
                "state",
            )
        )
        segments_df = self.table.read(["open"]).unionByName(
            days_df.filter("state != 'pending'")
        )
        updated_df = self._join_runs(segments_df).unionByName(
            days_df.filter("state = 'pending'")
        )
        self.table.replace(updated_df, ["pending", "open"], batch)

    def _join_runs(self, segments_df: DataFrame) -> DataFrame:
        repo_window = Window.partitionBy("repo_name").orderBy("streak_end")
        run_window = Window.partitionBy("repo_name", "run").orderBy("streak_end")
        meets_min_length = F.sum("streak_len").over(run_window) >= self.streak_days
        confirmed_on = coalesce(
            "confirmed_on", when(meets_min_length, col("streak_end"))
        )
        runs_df = (
            segments_df.withColumns(
                {
                    "run": count_if(col("state") == "cold").over(repo_window),
                    "is_last": lead("state").over(repo_window).isNull(),
                }
            )
            .filter("state = 'open'")
            .withColumn("confirmed_on", confirmed_on)
            .groupBy("repo_name", "run")
            .agg(
                F.min("streak_start").alias("streak_start"),
                F.min("confirmed_on").alias("confirmed_on"),
                F.max("streak_end").alias("streak_end"),
                F.sum("streak_len").alias("streak_len"),
                F.sum("streak_stars").alias("streak_stars"),
                expr("if(bool_or(is_last), 'open', 'ended') AS state"),
            )
        )
        open_or_confirmed = (col("state") == "open") | (
            col("streak_len") >= self.streak_days
        )
        return runs_df.filter(open_or_confirmed).drop("run")
