"""Growth curves: stars per time bucket, with running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
)

from starwake.clock import DAY, Instant, Period, floor_day, utc
from starwake.defaults import BASELINE_DAYS, CURVE_DAYS
from starwake.functions.ratios import daily_mean
from starwake.functions.time import hours_between, time_bucket
from starwake.operators.totals import daily_stars, in_period


def bucket_series(counts: DataFrame, freq: str) -> DataFrame:
    """Return ``(repo_name, bucket, stars)`` per UTC hour, day or week, omitting empty buckets."""
    bucket = time_bucket("hour", freq).alias("bucket")
    return counts.groupBy("repo_name", bucket).agg(F.sum("count").alias("stars"))


def running_total(series: DataFrame) -> DataFrame:
    """Add ``cum_stars``, the repository's cumulative stars up to and including each bucket."""
    repo_window = Window.partitionBy("repo_name").orderBy("bucket")
    return series.withColumn("cum_stars", F.sum("stars").over(repo_window))


def star_curves(counts: DataFrame, freq: str = "week") -> DataFrame:
    """Return the growth curves of all repositories."""
    return running_total(bucket_series(counts, freq))


def star_curve(
    counts: DataFrame,
    repo_name: str,
    until: Instant,
    freq: str = "day",
    since: Instant | None = None,
) -> DataFrame:
    """Return one repository's ``(bucket, stars, cum_stars)``, by default for the last 90 days."""
    return star_curve_by_freq(counts, repo_name, until, [freq], since).drop("freq")


def star_curve_by_freq(
    counts: DataFrame,
    repo_name: str,
    until: Instant,
    freqs: Sequence[str],
    since: Instant | None = None,
) -> DataFrame:
    """Compute :func:`star_curve` for several bucket sizes in one scan, labeled by ``freq``."""
    period = Period.between(since or utc(until) - CURVE_DAYS * DAY, until)
    buckets = [
        struct(lit(freq).alias("freq"), time_bucket("hour", freq).alias("bucket"))
        for freq in dict.fromkeys(freqs)
    ]
    return (
        in_period(counts, period)
        .filter(col("repo_name") == repo_name)
        .select(inline(array(*buckets)), "count")
        .groupBy("freq", "bucket")
        .agg(F.sum("count").alias("stars"))
        .withColumn(
            "cum_stars",
            F.sum("stars").over(Window.partitionBy("freq").orderBy("bucket")),
        )
        .orderBy("freq", "bucket")
    )


def dense_daily_curves(
    counts: DataFrame, as_of: Instant, days: int = CURVE_DAYS, min_stars: int = 30
) -> DataFrame:
    """Return zero-filled daily curves for repositories with at least ``min_stars`` in the period.

    Each curve runs from the repository's first day in the period through today. ``avg7`` is the
    mean of the previous seven days, including any that precede the period.
    """
    tomorrow = floor_day(as_of) + DAY
    first_day = (tomorrow - days * DAY).date()
    daily = daily_stars(
        in_period(counts, Period.ending(tomorrow, (days + BASELINE_DAYS) * DAY))
    )

    repo_window = Window.partitionBy("repo_name").orderBy("day")
    full_window = repo_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_in_period = col("day") >= first_day
    period_stars = when(is_in_period, col("stars"))
    next_day = coalesce(lead("day").over(repo_window), lit(tomorrow.date()))
    eligible = daily.withColumns(
        {
            "total": F.sum(period_stars).over(full_window),
            "curve_start": F.min(when(is_in_period, col("day"))).over(full_window),
            "span": datediff(next_day, "day"),
        }
    ).filter(col("total") >= min_stars)

    filled = eligible.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS ahead"
    ).selectExpr(
        "repo_name",
        "date_add(day, ahead) AS day",
        "if(ahead = 0, stars, 0) AS stars",
        "curve_start",
    )
    baseline = F.sum("stars").over(repo_window.rowsBetween(-BASELINE_DAYS, -1))
    curves = filled.withColumns(
        {
            "cum_stars": F.sum(period_stars).over(repo_window),
            "avg7": daily_mean(baseline),
        }
    )
    return curves.filter("day >= curve_start").drop("curve_start")


def star_milestones(
    counts: DataFrame, milestones: Sequence[int] = (100, 1000, 10_000)
) -> DataFrame:
    """Return the hour each repository's stored stars reached each milestone, and the time taken."""
    window = Window.partitionBy("repo_name").orderBy("hour")
    cumulative = counts.withColumns(
        {
            "first_hour": F.min("hour").over(window),
            "stars_then": F.sum("count").over(window),
        }
    )
    return (
        cumulative.filter(col("stars_then") >= min(milestones))
        .select("*", explode(lit(list(milestones))).alias("milestone"))
        .filter("stars_then >= milestone AND stars_then - count < milestone")
        .select(
            "repo_name",
            "milestone",
            "first_hour",
            col("hour").alias("reached_hour"),
            "stars_then",
            hours_between("first_hour", "hour").alias("hours_taken"),
        )
    )
