"""Hourly history of the trailing-window leaderboard.

Exploding each row into its 24 windows and aggregating would shuffle 24 times the stored data.
Instead, each repository's rolling total is represented as intervals of constant value, since it
changes only when an hour enters or leaves the window. Intervals that cannot reach the top N are
pruned, and only the rest are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    shiftleft,
)

from starwake.clock import Instant, floor_hour, utc
from starwake.defaults import HOT_LIST_SIZE, WINDOW_HOURS
from starwake.functions.time import from_hour_number, hour_number
from starwake.operators.ranking import order_by_score_desc, top_n_per_group


def trailing_top_history(
    counts: DataFrame,
    as_of: Instant,
    hours: int = WINDOW_HOURS,
    n: int = HOT_LIST_SIZE,
    after: Instant | None = None,
) -> DataFrame:
    """Return ``(window_end, rank, repo_name, star_count)`` per whole hour in ``(after, as_of]``."""
    past_counts = counts.filter(col("hour") < floor_hour(as_of))
    # Repartition once so that the intervals and the rank cutoffs reuse the same shuffle.
    indexed_counts = past_counts.withColumn("hour", hour_number("hour")).repartition(
        "repo_name"
    )
    intervals = _window_count_intervals(indexed_counts, hours).withColumns(
        {
            "first_end": greatest(
                "first_end", hour_number(lit(after and utc(after))) + 1
            ),
            "last_end": least("last_end", hour_number(lit(utc(as_of)))),
        }
    )

    block_hours = max(hours // 2, 1)
    block_intervals = intervals.filter("first_end <= last_end").selectExpr(
        "*",
        f"explode(sequence(floor(first_end / {block_hours}), floor(last_end / {block_hours})))"
        " AS block",
    )
    # Safe to broadcast: there is one cutoff per half window, regardless of the repository count.
    candidates = block_intervals.join(
        broadcast(_rank_cutoffs(indexed_counts, block_hours, n)), "block", "left"
    ).filter(
        "bar IS NULL OR star_count > bar OR (star_count = bar AND repo_name <= bar_name)"
    )
    totals = candidates.selectExpr(
        f"""explode(sequence(greatest(first_end, block * {block_hours}),
                             least(last_end, (block + 1) * {block_hours} - 1))) AS window_end""",
        "repo_name",
        "star_count",
    )
    leaderboards = top_n_per_group(
        totals, ["window_end"], order_by_score_desc("star_count"), n
    )
    return leaderboards.withColumn("window_end", from_hour_number("window_end"))


def hot_list_tenure(
    counts: DataFrame, as_of: Instant, hours: int = WINDOW_HOURS, n: int = HOT_LIST_SIZE
) -> DataFrame:
    """Return each listed repository's first and last appearance, hours listed and best results."""
    # Pack rank and hour into one bigint, because a struct would force a sort-based aggregate.
    rank_hour_key = shiftleft(col("rank").cast("bigint"), 32) + hour_number(
        "window_end"
    )
    return (
        trailing_top_history(counts, as_of, hours, n)
        .groupBy("repo_name")
        .agg(
            F.min("window_end").alias("first_listed"),
            F.max("window_end").alias("last_listed"),
            count("*").alias("hours_listed"),
            F.min("rank").alias("best_rank"),
            min_by("window_end", rank_hour_key).alias("best_rank_at"),
            F.max("star_count").alias("peak_stars"),
        )
    )


def _window_count_intervals(indexed_counts: DataFrame, hours: int) -> DataFrame:
    """Return each repository's ``star_count`` for windows ending in ``[first_end, last_end]``."""
    deltas = indexed_counts.selectExpr(
        "repo_name",
        f"stack(2, hour + 1, count, hour + 1 + {hours}, -count) AS (first_end, change)",
    )
    repo_window = Window.partitionBy("repo_name").orderBy("first_end")
    running_window = repo_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.select(
        "repo_name",
        "first_end",
        (lead("first_end").over(repo_window) - 1).alias("last_end"),
        F.sum("change").over(running_window).alias("star_count"),
    ).filter("star_count > 0")


def _rank_cutoffs(indexed_counts: DataFrame, block_hours: int, n: int) -> DataFrame:
    """Return a lower bound for reaching the top ``n`` in the windows ending in each ``block``.

    Each such window contains the entire previous block, so at least ``n`` repositories match or
    outrank that block's ``n``-th entry.
    """
    next_block = (floor(col("hour") / block_hours) + 1).alias("block")
    totals = indexed_counts.groupBy(next_block, "repo_name").agg(
        F.sum("count").alias("bar")
    )
    cutoffs = top_n_per_group(totals, ["block"], order_by_score_desc("bar"), n).filter(
        col("rank") == n
    )
    return cutoffs.selectExpr("block", "bar", "repo_name AS bar_name")
