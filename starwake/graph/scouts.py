"""Find scouts (accounts that star repositories before they trend) and their recent stars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr

from starwake.clock import parse_day
from starwake.defaults import HOT_DAY_STARS
from starwake.functions.time import utc_date
from starwake.operators.events import star_events
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize
from starwake.sources.versioned import VersionedTable


def scout_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of accounts with at least one hit; ``skill`` is ``hits / (picks + 1)``."""
    return VersionedTable(
        spark, root, "actor_id bigint, picks bigint, hits bigint, skill double"
    )


@frees_scratch
def scout_watchlist(
    events: DataFrame,
    since: date | str,
    scouts_root: str,
    hot_stars: int = HOT_DAY_STARS,
    horizon_days: int = 7,
) -> DataFrame:
    """Write the scouts as of ``since`` and return never-hot repositories they starred from then on.

    Only an account's first star on a repository counts, and a repository is hot from its first day
    with at least ``hot_stars`` such stars. A *pick* is a star before ``since`` on a repository that
    is not yet hot, and a *hit* is a pick that became hot within ``horizon_days``. ``score`` is the
    total skill of a repository's new scouts.
    """
    first_stars = materialize(
        star_events(events)
        .filter("actor_id IS NOT NULL")
        .groupBy("repo_name", "actor_id")
        .agg(F.min(utc_date("created_at")).alias("day"))
    )
    first_hot_days = materialize(
        first_stars.groupBy("repo_name", "day")
        .count()
        .filter(col("count") >= hot_stars)
        .groupBy("repo_name")
        .agg(F.min("day").alias("hot_day"))
    )
    stars_with_hot_day = first_stars.join(
        broadcast_if_small(first_hot_days), "repo_name", "left"
    )
    lead_days = datediff("hot_day", "day")
    is_recent = col("day") >= parse_day(since)

    scouts = scout_table(events.sparkSession, scouts_root)
    scouts.overwrite(
        stars_with_hot_day.filter(~is_recent & (lead_days.isNull() | (lead_days > 0)))
        .groupBy("actor_id")
        .agg(
            count("*").alias("picks"), count_if(lead_days <= horizon_days).alias("hits")
        )
        .filter("hits > 0")
        .withColumn("skill", expr("hits / (picks + 1)"))
    )
    return (
        stars_with_hot_day.filter(is_recent & lead_days.isNull())
        .join(broadcast_if_small(scouts.read()), "actor_id", "left")
        .groupBy("repo_name")
        .agg(
            count("*").alias("starrers"),
            count("skill").alias("scouts"),
            F.sum("skill").alias("score"),
        )
        .filter("scouts > 0")
    )
