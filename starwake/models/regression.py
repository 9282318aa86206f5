"""Ridge regression on a small set of named features.

Fitting aggregates the normal equations across the cluster, so it needs few passes, uses every
training row, and does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, lit

from starwake.sources.scratch import cached


def with_interaction_terms(features: Sequence[str]) -> list[str]:
    """Return the SQL expressions plus all pairwise products, to capture non-linear effects."""
    return [
        *features,
        *(f"({a}) * ({b})" for a, b in combinations_with_replacement(features, 2)),
    ]


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: Column, untrained: Column
) -> Column:
    """Fit least squares, and return the prediction as a native expression of the features."""
    return _fit(train_df, features, label, "gaussian", untrained)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic model, and return the probability as a native expression of the features."""
    return _fit(train_df, features, label, "binomial", lit(0.5))


def _fit(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str,
    untrained: Column,
) -> Column:
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({x})' for x in features)})")
    )
    df = train_df.select(vector.alias("features"), label.cast("double").alias("label"))
    with cached(df):
        n_rows, min_label, max_label = df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if n_rows == 0:
            return untrained
        if min_label == max_label:
            return lit(min_label)
        # Regularization has the weight of one row: it stabilizes small fits, barely affects large.
        model = GeneralizedLinearRegression(
            family=family, regParam=1 / n_rows, tol=0.01
        ).fit(df)
    terms = [
        f"{float(weight)!r}D * ({x})" for weight, x in zip(model.coefficients, features)
    ]
    linear_predictor = expr(" + ".join(terms)) + model.intercept
    return (
        1 / (1 + exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
