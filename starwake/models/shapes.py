"""Cluster star curves into patterns such as one-day spikes, slow growth and sustained peaks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, first, get, lit

from starwake.clock import DAY, Instant, utc
from starwake.defaults import HOT_DAY_STARS
from starwake.operators.totals import daily_stars
from starwake.sources.scratch import materialize


def peak_shapes(
    counts: DataFrame,
    as_of: Instant,
    min_peak: int = HOT_DAY_STARS,
    radius_days: int = 3,
) -> DataFrame:
    """Return each repo's peak day and ``shape``: surrounding daily stars normalized by the peak.

    Peaks whose following days are not yet complete are excluded.
    """
    by_stars_desc = Window.partitionBy("repo_name").orderBy(desc("stars"), "day")
    last_peak_day = utc(as_of).date() - (radius_days + 1) * DAY
    shares = [
        expr(f"sum(if(datediff(day, peak_day) = {offset}, stars, 0)) / peak_stars")
        for offset in range(-radius_days, radius_days + 1)
    ]
    return (
        daily_stars(counts)
        .withColumn("peak_day", first("day").over(by_stars_desc))
        .withColumn("peak_stars", first("stars").over(by_stars_desc))
        .filter((col("peak_stars") >= min_peak) & (col("peak_day") <= last_peak_day))
        .groupBy("repo_name", "peak_day", "peak_stars")
        .agg(array(*shares).alias("shape"))
    )


def curve_shape_clusters(
    counts: DataFrame,
    as_of: Instant,
    num_clusters: int = 5,
    min_peak: int = HOT_DAY_STARS,
) -> DataFrame:
    """Cluster the shapes with k-means. Clusters are numbered from narrowest to widest peak."""
    shapes = materialize(peak_shapes(counts, as_of, min_peak))
    if shapes.isEmpty():
        return shapes.drop("shape").withColumn("cluster", lit(0))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    # The block solver fails when there are fewer distinct shapes than clusters.
    model = KMeans(k=num_clusters, seed=1, tol=0.01, solver="row").fit(features_df)
    peak_widths = np.sum(model.clusterCenters(), axis=1)
    cluster_ranks = lit(peak_widths.argsort().argsort().tolist())
    return model.transform(features_df).select(
        "repo_name",
        "peak_day",
        "peak_stars",
        get(cluster_ranks, "prediction").alias("cluster"),
    )
