"""Migration of stored counts from repository names to repository ids.

A name can be reused by another repository, and a repository can be renamed. Events that have both
a name and an id provide a point-in-time mapping between them. They are first aggregated to one row
per name and hour, so window partition sizes are bounded by the time range, not by event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    first,
    last,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from starwake.functions.time import time_bucket, utc_date
from starwake.sources.scratch import frees_scratch, materialize
from starwake.sources.tables import COUNTS_SCHEMA
from starwake.sources.versioned import VersionedTable


def get_rekeyed_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the migrated table, partitioned by week."""
    schema = f"{COUNTS_SCHEMA}, repo_id bigint, basis string, current_name string, cum_stars bigint"
    return VersionedTable(spark, root, schema, part_key=trunc(utc_date("hour"), "week"))


@frees_scratch
def migrate(counts: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Write the result of :func:`with_repo_ids` to a separate table, and read it back."""
    table = get_rekeyed_table(counts.sparkSession, root)
    table.overwrite(with_repo_ids(counts, events))
    return table.read()


def with_repo_ids(counts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each row's ``repo_id``, that id's ``current_name`` and its running total ``cum_stars``.

    ``basis`` records how the id was resolved: ``seen`` for the name's latest id before the end of
    the hour, ``assumed`` when falling back to its first later id, and ``unknown``, with null
    values, if no event maps the name to an id.
    """
    sort_key = struct("created_at", "event_id", "repo_id", "repo_name")
    valid_events = events.filter(
        "repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name != ''"
    )
    hourly_ids = valid_events.groupBy(
        time_bucket("created_at", "hour").alias("hour"), "repo_name"
    ).agg(
        min_by("repo_id", sort_key).alias("first_id"),
        max_by("repo_id", sort_key).alias("last_id"),
    )
    # Id mapping rows have a null count, so they sort before the stored row for the same hour.
    name_window = Window.partitionBy("repo_name").orderBy(
        "hour", asc_nulls_first("count")
    )
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_id = last("last_id", True).over(running_window)
    first_id = first("first_id", True).over(full_window)
    basis = (
        when(last_id.isNotNull(), "seen")
        .when(first_id.isNotNull(), "assumed")
        .otherwise("unknown")
    )
    rekeyed = materialize(
        counts.unionByName(hourly_ids, allowMissingColumns=True)
        .select(
            *counts.columns,
            coalesce(last_id, first_id).alias("repo_id"),
            basis.alias("basis"),
        )
        .filter("count IS NOT NULL")
    )

    matched = rekeyed.filter("repo_id IS NOT NULL")
    running_total = F.sum(F.sum("count")).over(
        Window.partitionBy("repo_id").orderBy("hour")
    )
    current_names = valid_events.groupBy("repo_id").agg(
        F.max(sort_key)["repo_name"].alias("current_name")
    )
    cumulative = current_names.join(
        matched.groupBy("repo_id", "hour").agg(running_total.alias("cum_stars")),
        "repo_id",
    )
    return rekeyed.filter("repo_id IS NULL").unionByName(
        matched.join(materialize(cumulative), ["repo_id", "hour"]),
        allowMissingColumns=True,
    )
