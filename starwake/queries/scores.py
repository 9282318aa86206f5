"""Prediction, clustering and scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import DAY, Instant, utc
from starwake.models import ghost_risk, growth, inflation, phases, shapes
from starwake.queries.common import (
    AS_OF,
    read_repo_events,
    read_repo_metadata,
    read_hourly_counts,
)


def breakout_model(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Predict each warm repository's three-day breakout probability for eleven recent days."""
    today = utc(as_of).date()
    return growth.breakout_probabilities(
        read_hourly_counts(spark, data_dir),
        train_through=today - 18 * DAY,
        first_day=today - 14 * DAY,
        last_day=today - 4 * DAY,
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Forecast next-day stars per trending repository for the last week with known outcomes."""
    today = utc(as_of).date()
    return growth.next_day_forecast(
        read_hourly_counts(spark, data_dir),
        train_through=today - 10 * DAY,
        first_day=today - 8 * DAY,
        last_day=today - 2 * DAY,
    )


def ghost_risk_model(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Estimate the ghost probability of this week's candidates using only their star patterns."""
    counts = read_hourly_counts(spark, data_dir)
    metadata = read_repo_metadata(spark, data_dir)
    return ghost_risk.ghost_risk(counts, metadata, as_of)


def curve_shape_clusters(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Group repositories into five clusters by curve shape in the week around their peak day."""
    return shapes.curve_shape_clusters(read_hourly_counts(spark, data_dir), as_of)


def trend_change_points(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Detect each repository's quiet, rising, peak and fading phases, and when its growth began."""
    return phases.trend_phases(read_hourly_counts(spark, data_dir), as_of)


def inflated_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star inflation scores and their signals for repositories with at least ten stars."""
    return inflation.inflation_scores(
        read_repo_events(spark, data_dir), read_repo_metadata(spark, data_dir)
    )
