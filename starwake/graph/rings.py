"""Detect rings of accounts that star the same repositories within the same hours.

A *slot* is a (repository, hour) pair, and a *visit* is an account's star in a slot. A slot with
many accounts, or an account in many slots, can occur by chance; both together imply coordination.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from starwake.functions.time import from_hour_number, hour_number
from starwake.graph.components import connected_components
from starwake.operators.events import star_events
from starwake.sources.scratch import (
    frees_scratch,
    drop_unused_scratch_tables,
    materialize,
)

_SLOT = ["repo_name", "hour"]


@frees_scratch
def lockstep_rings(
    events: DataFrame, min_actors: int = 8, min_repos: int = 4
) -> DataFrame:
    """Label each dense-core slot with its ring: the component connected by shared actors."""
    visits = (
        star_events(events)
        .filter("actor_id IS NOT NULL")
        .select("repo_name", hour_number("created_at").alias("hour"), "actor_id")
        .distinct()
    )
    core = dense_core(visits, min_actors, min_repos)
    slots = materialize(
        core.groupBy(_SLOT).agg(
            count("*").alias("actors"), F.min("actor_id").alias("node")
        )
    )
    # Linking each actor to the slot's minimum actor id gives the same components as all pairs.
    edges = core.join(slots, _SLOT).select("actor_id", "node")
    actor_components = materialize(connected_components(edges))
    labeled_slots = slots.join(actor_components, "node")
    rings = materialize(
        actor_components.groupBy("component")
        .agg(F.min("node").alias("ring_id"), count("*").alias("ring_actors"))
        .join(
            labeled_slots.groupBy("component").agg(count("*").alias("ring_slots")),
            "component",
        )
    )
    return (
        labeled_slots.join(rings, "component")
        .withColumn("hour", from_hour_number("hour"))
        .select(*_SLOT, "actors", "ring_id", "ring_actors", "ring_slots")
    )


@frees_scratch
def dense_core(visits: DataFrame, min_actors: int, min_repos: int) -> DataFrame:
    """Return the largest subset of visits meeting ``min_actors`` per slot, ``min_repos`` per actor.

    Slots and actors below their threshold are pruned alternately until convergence. The remaining
    keys are materialized before each join, so Spark broadcasts them if they are small enough and
    splits skewed keys otherwise.
    """

    def prune_slots(df: DataFrame) -> DataFrame:
        dense_slots = df.groupBy(_SLOT).count().filter(col("count") >= min_actors)
        return df.join(materialize(dense_slots), _SLOT, "semi")

    def prune_actors(df: DataFrame) -> DataFrame:
        actors = df.groupBy("actor_id").agg(count_distinct("repo_name").alias("repos"))
        return df.join(
            materialize(actors.filter(col("repos") >= min_repos)), "actor_id", "semi"
        )

    row_count = None
    for prune in cycle([prune_slots, prune_actors]):
        visits = materialize(prune(visits))
        drop_unused_scratch_tables(visits)
        prev_row_count = row_count
        row_count = visits.count()
        if row_count in (0, prev_row_count):
            return visits
