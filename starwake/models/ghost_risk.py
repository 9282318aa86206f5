"""Prioritize ghost candidates for lookup using only their star patterns.

Purchased stars arrive in a few dense hours that are days apart, while organic stars rise and
decay gradually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from starwake.clock import DAY, Instant, Period
from starwake.defaults import GHOST_LOOKBACK_DAYS, GHOST_MIN_STARS
from starwake.functions.time import utc_date, within
from starwake.models.regression import fit_logistic_regression
from starwake.operators.metadata import enrich
from starwake.sources.scratch import materialize

_FEATURES = [
    "ln(total)",
    "ln(active_days)",
    "ln(active_hours / active_days)",
    "ln(squares / total)",
    "peak_day / total",
    "peak_hour / total",
    "active_days / span_days",
    "trickle_days / active_days",
]


def ghost_risk(
    counts: DataFrame,
    metadata: DataFrame,
    as_of: Instant,
    lookback_days: int = GHOST_LOOKBACK_DAYS,
    min_stars: int = GHOST_MIN_STARS,
) -> DataFrame:
    """Return each candidate's predicted ghost ``risk`` and its metadata-derived ``is_ghost`` label.

    The model is trained on non-candidate repositories with at least ``min_stars`` in total, so
    candidate metadata cannot leak into training.
    """
    is_recent = within("hour", Period.ending(as_of, lookback_days * DAY))
    daily_stats = counts.groupBy("repo_name", utc_date("hour").alias("day")).agg(
        F.sum("count").alias("total"),
        F.sum(when(is_recent, col("count")).otherwise(0)).alias("stars"),
        count("*").alias("active_hours"),
        F.max("count").alias("peak_hour"),
        F.sum(F.pow("count", 2)).alias("squares"),
    )
    repo_stats = daily_stats.groupBy("repo_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total", "stars", "active_hours", "squares")
        ),
        F.max("peak_hour").alias("peak_hour"),
        F.max("total").alias("peak_day"),
        count("*").alias("active_days"),
        expr("count_if(total <= 3) AS trickle_days"),
        expr("datediff(max(day), min(day)) + 1 AS span_days"),
    )
    eligible = enrich(repo_stats.filter(col("total") >= min_stars), metadata)
    labelled = materialize(eligible.withColumn("is_ghost", isnull("created_at")))

    is_candidate = col("stars") >= min_stars
    risk = fit_logistic_regression(
        labelled.filter(~is_candidate), _FEATURES, col("is_ghost")
    )
    return labelled.filter(is_candidate).select(
        "repo_name", "stars", "is_ghost", risk.alias("risk")
    )
