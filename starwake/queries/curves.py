"""Star growth curves computed from the stored hourly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwake.clock import Instant, utc
from starwake.functions.time import hours_between, time_bucket
from starwake.operators import curves
from starwake.queries.common import AS_OF, DAILY_STARS_SQL, read_hourly_counts

FEATURED_REPO = "zorvane-labs/quillmesh"


def star_curve(
    spark: SparkSession,
    data_dir: str,
    repo_name: str = FEATURED_REPO,
    freqs: Sequence[str] = ("hour", "day", "week"),
    since: Instant | None = None,
    until: Instant = AS_OF,
) -> DataFrame:
    """Return one repository's star counts and running total at each frequency in ``freqs``."""
    counts = read_hourly_counts(spark, data_dir)
    return curves.star_curve_by_freq(counts, repo_name, until, freqs, since)


STAR_CURVE_SQL = f"""
    SELECT freq, date_trunc(freq, hour) AS bucket, sum(count)::BIGINT AS stars,
        (sum(sum(count)) OVER (PARTITION BY freq ORDER BY bucket))::BIGINT AS cum_stars
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS freq FROM hourly_stars)
    WHERE repo_name = '{FEATURED_REPO}'
        AND hour >= '2024-12-12 12:30:00' AND hour < '2025-03-12 12:30:00'
    GROUP BY freq, bucket"""


def bucket_series(spark: SparkSession, data_dir: str, freq: str = "day") -> DataFrame:
    """Resample each repository's star counts to ``freq`` (daily by default)."""
    return curves.bucket_series(read_hourly_counts(spark, data_dir), freq)


BUCKET_SERIES_SQL = (
    f"SELECT repo_name, day::TIMESTAMPTZ AS bucket, stars FROM ({DAILY_STARS_SQL})"
)


def running_total(spark: SparkSession, data_dir: str, freq: str = "day") -> DataFrame:
    """Return each repository's star counts and running total by ``freq`` (daily by default)."""
    return curves.running_total(bucket_series(spark, data_dir, freq))


RUNNING_TOTAL_SQL = f"""
    SELECT *, (sum(stars) OVER (PARTITION BY repo_name ORDER BY bucket))::BIGINT AS cum_stars
    FROM ({BUCKET_SERIES_SQL})"""


def star_curves_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's weekly star counts and running total."""
    return curves.star_curves(read_hourly_counts(spark, data_dir), "week")


STAR_CURVES_ALL_SQL = """
    SELECT repo_name, date_trunc('week', hour) AS bucket, sum(count)::BIGINT AS stars,
        (sum(sum(count)) OVER (PARTITION BY repo_name ORDER BY bucket))::BIGINT AS cum_stars
    FROM hourly_stars GROUP BY repo_name, bucket"""


def dense_daily_curves(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return gap-filled curves of the last 90 days for charting repositories with 30+ stars."""
    return curves.dense_daily_curves(read_hourly_counts(spark, data_dir), as_of)


DENSE_DAILY_CURVES_SQL = f"""
    WITH daily AS ({DAILY_STARS_SQL}),
    dates AS (
        SELECT repo_name,
            unnest(generate_series(min(day), DATE '2025-03-12', INTERVAL 1 DAY))::DATE AS day
        FROM daily WHERE daily.day BETWEEN '2024-12-13' AND '2025-03-12'
        GROUP BY repo_name HAVING sum(stars) >= 30)
    SELECT repo_name, t.day,
        coalesce(sum(d.stars) FILTER (d.day = t.day), 0)::BIGINT AS stars,
        (sum(d.stars) FILTER (d.day BETWEEN '2024-12-13' AND t.day))::BIGINT AS cum_stars,
        coalesce(sum(d.stars) FILTER (d.day BETWEEN t.day - 7 AND t.day - 1), 0) / 7 AS avg7
    FROM dates t JOIN daily d USING (repo_name) GROUP BY repo_name, t.day"""


def star_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours at which each repository reached 100, 1,000 and 10,000 stored stars."""
    return curves.star_milestones(read_hourly_counts(spark, data_dir))


STAR_MILESTONES_SQL = """
    SELECT repo_name, milestone, first_hour, min(hour) AS reached_hour,
        min(total)::BIGINT AS stars_then, date_sub('hour', first_hour, min(hour)) AS hours_taken
    FROM (
        SELECT repo_name, hour, unnest([100, 1000, 10000]) AS milestone,
            min(hour) OVER so_far AS first_hour, sum(count) OVER so_far AS total
        FROM hourly_stars WINDOW so_far AS (PARTITION BY repo_name ORDER BY hour))
    WHERE total >= milestone GROUP BY repo_name, milestone, first_hour"""


def time_buckets(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Add the day start, week start (Monday) and age in hours to each stored row."""
    return read_hourly_counts(spark, data_dir).withColumns(
        {
            "day_start": time_bucket("hour", "day"),
            "week_start": time_bucket("hour", "week"),
            "age_hours": hours_between("hour", lit(utc(as_of))),
        }
    )


TIME_BUCKETS_SQL = """
    SELECT *, date_trunc('day', hour) AS day_start, date_trunc('week', hour) AS week_start,
        date_sub('hour', hour, TIMESTAMPTZ '2025-03-12 12:30:00') AS age_hours
    FROM hourly_stars"""
