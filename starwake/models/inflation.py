"""Score star inflation so that leaderboards can flag or discount a repository.

The score combines explainable signals. Each is a share of the repository's starrers or stars, and
contributes only to the extent that it exceeds the baseline across scored repositories by more than
sampling error:

``burst_share``
    Accounts that starred during a one-hour spike, with few in the surrounding hours.
``crew_share``
    Accounts that took part in such bursts on several repositories.
``throwaway_share``
    Accounts with no other activity in the feed.
``repeat_share``
    Accounts that starred it more than once, excluding duplicate deliveries of an event.
``spam_share``
    Repeat stars from the same account, also excluding duplicate deliveries.
``idle_share``
    Stars that are not matched by any fork, issue, push or other activity.
``removed_share``
    Accounts that starred it before its metadata was fetched, in excess of the reported total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from starwake.defaults import STAR_EVENT
from starwake.functions.time import hour_number
from starwake.operators.events import filter_valid_events
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.sources.scratch import frees_scratch, materialize

# Maximum score each signal can produce alone. A weak signal cannot flag a repository by itself.
SIGNAL_WEIGHTS = {
    "burst_share": 0.6,
    "crew_share": 0.9,
    "throwaway_share": 0.5,
    "repeat_share": 0.6,
    "spam_share": 0.95,
    "idle_share": 0.3,
    "removed_share": 0.3,
}
GHOST_WEIGHT = 0.15

# A burst hour has at least this many accounts, and more than the other hours in the radius combined.
_BURST_ACCOUNTS = 5
_BURST_RADIUS_HOURS = 6
_MIN_COORDINATED_BURSTS = 3


@frees_scratch
def inflation_scores(
    events: DataFrame, metadata: DataFrame, min_stars: int = 10, flag_at: float = 0.5
) -> DataFrame:
    """Return signals, a 0-1 ``score`` and discounted stars per repo with at least ``min_stars``.

    Stars are counted as on the leaderboards, regardless of how many distinct accounts gave them.
    """
    signals = materialize(_compute_signals(events, metadata, min_stars))
    # Inflated repositories can be numerous, so baselines exclude those dominated by bursts or spam.
    baselines = signals.filter(
        "starrers > 0 AND burst_share < 0.5 AND spam_share < 0.5"
    ).agg(
        *(
            percentile_approx(signal, [0.5, 0.9]).alias(signal)
            for signal in SIGNAL_WEIGHTS
        )
    )
    trust = when(col("is_ghost"), 1 - GHOST_WEIGHT).otherwise(1.0)
    for signal, quantiles in baselines.first().asDict().items():
        trust *= 1 - SIGNAL_WEIGHTS[signal] * _excess_score(
            col(signal), *(quantiles or (0.0, 0.0))
        )
    score = col("score")
    return signals.withColumn("score", 1 - trust).withColumns(
        {"flagged": score >= flag_at, "discounted_stars": col("starrers") * (1 - score)}
    )


def _excess_score(share: Column, median: float, p90: float) -> Column:
    """Scale the share's excess over max(p90, median + two standard errors) to the range 0 to 1."""
    noise_bound = median + 2 * sqrt(
        median * (1 - median) / greatest("starrers", lit(1))
    )
    threshold = greatest(noise_bound, lit(p90))
    return when(share > threshold, (share - threshold) / (1 - threshold)).otherwise(0.0)


def _compute_signals(
    events: DataFrame, metadata: DataFrame, min_stars: int
) -> DataFrame:
    interactions = materialize(_aggregate_interactions(events))
    anonymous = interactions.filter("actor_id IS NULL").select("repo_name", "stars")
    identified = interactions.filter("actor_id IS NOT NULL")
    hourly = materialize(_hourly_starrers(identified))
    with_actor_stats = with_group_stats(
        identified.join(
            hourly.filter("is_burst").drop("starrers"), ["repo_name", "hour"], "left"
        ),
        ["actor_id"],
        "repo_name",
        actor_repos=GroupStat(count("*")),
        actor_bursts=GroupStat(count("is_burst")),
    )
    conditions = {
        "burst_share": "is_burst",
        "crew_share": f"actor_bursts >= {_MIN_COORDINATED_BURSTS}",
        "throwaway_share": "actor_repos = 1 AND NOT did_more",
        "repeat_share": "star_events > 1",
    }
    by_repo = with_actor_stats.unionByName(anonymous, allowMissingColumns=True).groupBy(
        "repo_name"
    )
    signals = by_repo.agg(
        F.sum("stars").alias("stars"),
        count("hour").alias("starrers"),
        *(
            expr(
                f"try_divide(count_if(stars > 0 AND {condition}), count(hour)) AS {signal}"
            )
            for signal, condition in conditions.items()
        ),
        expr("1 - try_divide(count(hour), sum(star_events)) AS spam_share"),
        expr(
            "greatest(1 - try_divide(count_if(did_more), count(hour)), 0) AS idle_share"
        ),
    )
    return (
        signals.filter(col("stars") >= min_stars)
        .join(_removed_shares(hourly, metadata), "repo_name", "left")
        .join(metadata.select("repo_name", "created_at"), "repo_name", "left")
        .selectExpr("* EXCEPT (created_at)", "created_at IS NULL AS is_ghost")
        .fillna(0.0, list(SIGNAL_WEIGHTS))
    )


def _aggregate_interactions(events: DataFrame) -> DataFrame:
    """Aggregate events per repository and account; ``hour`` is that of the first star, if any."""
    is_star = col("event_type") == STAR_EVENT
    return (
        filter_valid_events(events)
        .groupBy("repo_name", "actor_id")
        .agg(
            count_if(is_star).alias("stars"),
            count_distinct(when(is_star, col("event_id"))).alias("star_events"),
            F.min(when(is_star, hour_number("created_at"))).alias("hour"),
            bool_or(~is_star).alias("did_more"),
        )
    )


def _hourly_starrers(interactions: DataFrame) -> DataFrame:
    """Count each repository's new starrers per hour and flag burst hours."""
    by_hour = Window.partitionBy("repo_name").orderBy("hour")
    starrers = col("starrers")
    window_sum = F.sum(starrers).over(
        by_hour.rangeBetween(-_BURST_RADIUS_HOURS, _BURST_RADIUS_HOURS)
    )
    return (
        interactions.filter("stars > 0")
        .groupBy("repo_name", "hour")
        .agg(count("*").alias("starrers"))
        .withColumn(
            "is_burst",
            (starrers >= _BURST_ACCOUNTS) & (starrers > window_sum - starrers),
        )
    )


def _removed_shares(hourly: DataFrame, metadata: DataFrame) -> DataFrame:
    starrers_at_fetch = F.sum(
        when(col("hour") < hour_number("fetched_at"), col("starrers"))
    )
    removed_share = 1 - F.max("current_star_count") / starrers_at_fetch
    return (
        hourly.join(metadata, "repo_name")
        .groupBy("repo_name")
        .agg(least(greatest(removed_share, lit(0.0)), lit(1.0)).alias("removed_share"))
    )
