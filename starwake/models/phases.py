"""Segment daily star curves into quiet, rising, peak and fading phases.

Detection uses hysteresis: two thresholds above each repository's baseline, so that noise around one
threshold cannot split a phase. A *surge* is a run of days above the lower threshold, allowing
single-day dips, that reaches the upper threshold at least once. Its peak spans the first to the
last day near its maximum; earlier days are rising and later days fading. All other days are quiet.

The baseline is the rolling median of the repository's preceding days, frozen during a surge. A new
repository's baseline starts at the lower of its first-day level and its initial median, so a launch
that fades is a surge and a flat curve is not.

Days with no stored data at all are treated as outages, not zeros, and extend the previous phase.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from starwake.clock import Instant, utc
from starwake.functions.time import utc_date
from starwake.operators.totals import daily_stars


@dataclass(frozen=True)
class PhaseRules:
    """Phase thresholds, each a multiple of the baseline plus a fixed number of daily stars."""

    raised_factor: float = 1.5
    raised_stars: int = 3
    surge_factor: float = 3.0
    surge_stars: int = 15
    peak_share: float = 0.7
    usual_days: int = 28

    def is_raised(self, level: Column, baseline: Column) -> Column:
        """Return whether the daily level reaches the lower threshold."""
        return level >= baseline * self.raised_factor + self.raised_stars

    def is_surge(self, level: Column, baseline: Column) -> Column:
        """Return whether the daily level reaches the upper threshold."""
        return level >= baseline * self.surge_factor + self.surge_stars


def trend_phases(
    counts: DataFrame, as_of: Instant, rules: PhaseRules = PhaseRules()
) -> DataFrame:
    """Return one row per repository and phase, from its first star to the last stored day.

    ``took_off_on`` is the first day of the repository's first surge, or null if it never had one.
    """
    # Safe to broadcast: one row per calendar day.
    daily_levels = _prepare_daily_levels(counts, rules).join(
        broadcast(_stored_days(counts)), "day"
    )
    by_day = Window.partitionBy("repo_name").orderBy("day")
    is_change = ~col("phase").eqNullSafe(lag("phase").over(by_day))
    return _summarize(
        _label_days(_with_baseline(_curves(daily_levels), rules), as_of, rules)
        .withColumn("is_change", is_change)
        .withColumn("phase_number", count_if("is_change").over(by_day).cast("int"))
    )


def _prepare_daily_levels(counts: DataFrame, rules: PhaseRules) -> DataFrame:
    """Return daily ``stars`` and ``level``, collapsing each repo that cannot surge to one row."""
    could_surge = (
        F.max("stars").over(Window.partitionBy("repo_name")) >= rules.surge_stars
    )
    return (
        daily_stars(counts)
        .withColumn("own_day", when(could_surge, col("day")))
        .groupBy("repo_name", "own_day")
        .agg(
            F.min("day").alias("day"),
            F.sum("stars").alias("stars"),
            F.max("stars").alias("level"),
        )
    )


def _stored_days(counts: DataFrame) -> DataFrame:
    """Return the distinct days that have data, numbered chronologically in ``place``."""
    # These unpartitioned windows hold one row per calendar day, regardless of the store's size.
    by_day = Window.orderBy("day")
    full_window = by_day.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = counts.select(utc_date("hour").alias("day")).distinct()
    return days.select(
        "day",
        row_number().over(by_day).alias("place"),
        lead("day").over(by_day).alias("next_day"),
        count("*").over(full_window).alias("all_days"),
        F.max("day").over(full_window).alias("last_day"),
    )


def _curves(daily_levels: DataFrame) -> DataFrame:
    """Collect each repo's sorted ``days``: at most one entry per day, and one zero entry per gap."""
    by_day = Window.partitionBy("repo_name").orderBy("day")
    next_position = coalesce(lead("place").over(by_day), col("all_days") + 1)
    day = struct("day", "place", "stars", "level", "length")
    return (
        daily_levels.withColumn("gap", next_position - col("place") - 1)
        .selectExpr(
            "repo_name",
            "place",
            "last_day",
            "stack(2, day, stars, level, 1L, next_day, 0L, 0L, gap) AS (day, stars, level, length)",
        )
        .filter("length > 0")
        .groupBy("repo_name", "last_day")
        .agg(sort_array(collect_list(day)).alias("days"))
    )


def _with_baseline(curves: DataFrame, rules: PhaseRules) -> DataFrame:
    """Explode ``days`` into one row per entry, with its baseline level in ``usual``."""
    days = col("days")
    window_days = rules.usual_days

    def median(levels: Column) -> Column:
        return coalesce(get(sort_array(levels, asc=False), window_days // 2), lit(0))

    def make_state(recent: Column, baselines: Column, grace: Column) -> Column:
        return struct(
            recent.alias("recent"), baselines.alias("usuals"), grace.alias("grace")
        )

    def update_state(acc: Column, day: Column) -> Column:
        # A surge ends when its grace period expires: two consecutive days below the lower threshold.
        baseline = median(acc.recent)
        surge_continues = (acc.grace > 0) & rules.is_raised(day.level, baseline)
        in_surge = surge_continues | rules.is_surge(day.level, baseline)
        grace = when(in_surge, 2).otherwise(acc.grace - day.length.cast("int"))
        extended = concat(acc.recent, array_repeat(day.level, day.length.cast("int")))
        recent = when(grace > 0, acc.recent).otherwise(
            F.slice(extended, -window_days, window_days)
        )
        return make_state(recent, array_append(acc.usuals, baseline), grace)

    initial_median = median(
        F.filter(days, lambda day: day.place < days[0].place + window_days).level
    )
    initial_levels = array_repeat(least(days[0].level, initial_median), window_days)
    initial_state = make_state(initial_levels, array().cast("array<bigint>"), lit(0))
    return (
        curves.withColumn("usual", aggregate(days, initial_state, update_state).usuals)
        .select("repo_name", "last_day", inline(arrays_zip("days", "usual")))
        .select("repo_name", "last_day", "days.*", "usual")
    )


def _summarize(labelled: DataFrame) -> DataFrame:
    by_repo = Window.partitionBy("repo_name")
    next_start = lead("start_day").over(by_repo.orderBy("start_day"))
    phases = labelled.groupBy("repo_name", "phase_number", "phase", "last_day").agg(
        F.min("day").alias("start_day"),
        F.sum("stars").alias("stars"),
        F.max("level").alias("best_day_stars"),
    )
    return phases.select(
        "repo_name",
        "phase_number",
        "phase",
        "start_day",
        coalesce(date_sub(next_start, 1), "last_day").alias("end_day"),
        "stars",
        "best_day_stars",
        F.min(expr("if(phase = 'quiet', NULL, start_day)"))
        .over(by_repo)
        .alias("took_off_on"),
    )


def _label_days(curves: DataFrame, as_of: Instant, rules: PhaseRules) -> DataFrame:
    by_day = Window.partitionBy("repo_name").orderBy("day")
    by_run = Window.partitionBy("repo_name", "stretch", "is_up")
    level, baseline = col("judged"), col("usual")

    # The current day is incomplete, so it can show an increase but not yet a decrease.
    previous_level = when(col("day") == utc(as_of).date(), lag("level").over(by_day))
    prev_raised, next_raised = (
        fn("is_raised", 1, False).over(by_day) for fn in (lag, lead)
    )
    near_peak_day = when(level >= col("best") * rules.peak_share, col("day"))
    is_surge = col("is_up") & rules.is_surge(col("best"), baseline)
    phase = (
        when(~is_surge, "quiet")
        .when(col("day") < F.min(near_peak_day).over(by_run), "rising")
        .when(col("day") > F.max(near_peak_day).over(by_run), "fading")
        .otherwise("peak")
    )
    return (
        curves.withColumn("judged", greatest("level", previous_level))
        .withColumn("is_raised", rules.is_raised(level, baseline))
        .withColumn(
            "is_up",
            col("is_raised") | ((col("length") == 1) & prev_raised & next_raised),
        )
        .withColumn("stretch", count_if(~col("is_up")).over(by_day))
        .withColumn("best", F.max(level).over(by_run))
        .withColumn("phase", phase)
    )
