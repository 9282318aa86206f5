"""Forecast a repository's short-term star growth from the current day and the preceding weeks.

Features use no future data, and the models are trained on days before the ones they score, so the
output is a backtest without look-ahead bias.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    unix_date,
)

from starwake.clock import DAY, parse_day
from starwake.defaults import HOT_DAY_STARS, MIN_TODAY_STARS
from starwake.models.regression import (
    fit_logistic_regression,
    fit_linear_regression,
    with_interaction_terms,
)
from starwake.operators.totals import daily_totals
from starwake.sources.scratch import materialize

_MEASURES = (
    "log1p(stars)",
    "log1p(stars_1_ago)",
    "log1p(stars_2_ago)",
    "log1p(stars_3_ago)",
    "log1p(rest_of_week)",
    "log1p(rest_of_month)",
    "log1p(recent_peak)",
    "active_days / 7",
    "ln(active_hours)",
    "peak_count / stars",
)
_FEATURES = with_interaction_terms(_MEASURES)
# These features saturate, so predicted growth stays bounded far outside the training range.
_SATURATING_FEATURES = with_interaction_terms(
    [f"5 * tanh(({measure}) / 5)" for measure in _MEASURES]
)


def breakout_probabilities(
    counts: DataFrame,
    train_through: date | str,
    first_day: date | str,
    last_day: date | str,
    min_stars: int = 5,
    hot_stars: int = HOT_DAY_STARS,
    horizon_days: int = 3,
) -> DataFrame:
    """Predict the probability of a hot day in the horizon, per repo and day below ``hot_stars``."""
    broke_out = (
        coalesce(F.max("stars").over(_days(1, horizon_days)), lit(0)) >= hot_stars
    )
    history = _with_history(counts, min_stars).withColumn("broke_out", broke_out)
    train_df, test_df = _split(
        history.filter(col("stars").between(min_stars, hot_stars - 1)),
        parse_day(train_through),
        parse_day(first_day),
        parse_day(last_day),
        horizon_days,
    )
    probability = fit_logistic_regression(train_df, _FEATURES, col("broke_out"))
    return test_df.select(
        "repo_name", "day", "stars", "broke_out", probability.alias("probability")
    )


def next_day_forecast(
    counts: DataFrame,
    train_through: date | str,
    first_day: date | str,
    last_day: date | str,
    min_stars: int = MIN_TODAY_STARS,
) -> DataFrame:
    """Forecast next-day stars for each repository and day with at least ``min_stars``."""
    history = _with_history(counts, min_stars).withColumn(
        "next_stars", _stars_over(1, 1)
    )
    train_df, test_df = _split(
        history.filter(col("stars") >= min_stars),
        parse_day(train_through),
        parse_day(first_day),
        parse_day(last_day),
        horizon_days=1,
    )
    growth = log1p("next_stars") - log1p("stars")
    expected_growth = fit_linear_regression(
        train_df, _SATURATING_FEATURES, growth, untrained=lit(0.0)
    )
    forecast = greatest(expm1(log1p("stars") + expected_growth), lit(0.0))
    return test_df.select(
        "repo_name", "day", "stars", "next_stars", forecast.alias("forecast")
    )


def _days(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("repo_name").orderBy("day_number").rangeBetween(start, end)
    )


def _stars_over(start: int, end: int) -> Column:
    return coalesce(F.sum("stars").over(_days(start, end)), lit(0))


def _with_history(counts: DataFrame, min_stars: int) -> DataFrame:
    """Return daily totals with lag features for repos that ever reach ``min_stars`` in a day."""
    peak_stars = F.max("stars").over(Window.partitionBy("repo_name"))
    eligible = (
        daily_totals(counts)
        .withColumn("best", peak_stars)
        .filter(col("best") >= min_stars)
    )
    return eligible.withColumn("day_number", unix_date("day")).withColumns(
        {
            "stars_1_ago": _stars_over(-1, -1),
            "stars_2_ago": _stars_over(-2, -2),
            "stars_3_ago": _stars_over(-3, -3),
            "rest_of_week": _stars_over(-7, -4),
            "rest_of_month": _stars_over(-28, -8),
            "recent_peak": coalesce(F.max("stars").over(_days(-14, -1)), lit(0)),
            "active_days": count("*").over(_days(-7, -1)),
        }
    )


def _split(
    examples: DataFrame,
    train_through: date,
    first_day: date,
    last_day: date,
    horizon_days: int,
) -> tuple[DataFrame, DataFrame]:
    if train_through + horizon_days * DAY > first_day:
        raise ValueError("the training outcomes would reach past the first scored day")
    df, day = materialize(examples), col("day")
    return df.filter(day <= train_through), df.filter(day.between(first_day, last_day))
