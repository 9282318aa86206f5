"""Column expressions for the acceleration metric, always computed as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from starwake.defaults import BASELINE_DAYS
from starwake.functions.time import as_column


def daily_mean(baseline_total: Column | str) -> Column:
    """Return the baseline's daily mean, including days with no stars. A null total gives 0."""
    return coalesce(baseline_total, lit(0)) / float(BASELINE_DAYS)


def smoothed_ratio(current: Column | str, baseline: Column | str) -> Column:
    """Return ``current / (baseline + 1)``.

    Smoothing keeps the ratio finite and comparable for repositories with no baseline.
    """
    return as_column(current) / (coalesce(baseline, lit(0.0)) + 1.0)
