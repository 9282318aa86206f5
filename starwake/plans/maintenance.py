"""Store maintenance: retention, compaction, imports and reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, when

from starwake.clock import DAY, Instant, utc
from starwake.defaults import COMPACT_AFTER_DAYS, RETENTION_DAYS
from starwake.functions.time import is_in_hours
from starwake.operators.coverage import count_differences, hour_volumes
from starwake.operators.lines import count_star_lines
from starwake.sources.archive import Archive
from starwake.sources.flat_cache import scan_cache
from starwake.sources.scratch import materialize
from starwake.sources.store import HourlyStore, collect_distinct_hours

log = logging.getLogger(__name__)


def find_expired_hours(
    store: HourlyStore, as_of: Instant, keep_days: int = RETENTION_DAYS
) -> list[datetime]:
    """Return the stored hours that began strictly more than ``keep_days`` ago, without deleting them."""
    return [hour for hour in store.hours() if hour < utc(as_of) - keep_days * DAY]


def remove_hours(store: HourlyStore, hours: Sequence[datetime]) -> DataFrame:
    """Delete the given hours, and return before and after counts for every previously stored hour.

    Deleted rows remain only in retired directories, or are physically removed if this run wrote them.
    """
    volumes_before = materialize(hour_volumes(store.read())).toDF(
        "hour", "rows_before", "stars_before"
    )
    store.drop(hours)
    store.purge()
    store.table.sweep()
    log.info("removed %d hours", len(hours))
    volumes_after = hour_volumes(store.read())
    return volumes_before.join(volumes_after, "hour", "left").select(
        "hour",
        is_in_hours("hour", hours).alias("expired"),
        "rows_before",
        "stars_before",
        coalesce("repos", lit(0)).alias("rows_after"),
    )


def run_maintenance(
    store: HourlyStore, as_of: Instant, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Purge expired hours, compact old weeks, and return the obsolete directories and manifests.

    The list is also written to ``retired.txt`` in the store for external cleanup. Each step is
    atomic, so an interrupted run is safe to retry.
    """
    store.drop(find_expired_hours(store, as_of, keep_days))
    store.compact(before=utc(as_of) - COMPACT_AFTER_DAYS * DAY)
    store.purge()
    retired_paths = store.table.retired()
    store.table.folder.write_text(
        "retired.txt", "".join(f"{path}\n" for path in retired_paths)
    )
    log.info("%d folders and manifests are no longer needed", len(retired_paths))
    return retired_paths


def compact_old_weeks(
    store: HourlyStore, as_of: Instant, min_age_days: int = COMPACT_AFTER_DAYS
) -> DataFrame:
    """Compact each week that ended at least ``min_age_days`` ago into one partition.

    Return statistics for all partitions.
    """
    weeks = store.compact(before=utc(as_of) - min_age_days * DAY)
    store.table.sweep()
    log.info("compacted %d weeks", len(weeks))
    return describe_partitions(store)


def describe_partitions(store: HourlyStore) -> DataFrame:
    """Return hour, row and star counts per partition, computed from its active data files."""
    return (
        store.read_files()
        .groupBy("unit_kind", "unit_start")
        .agg(
            count_distinct("hour").alias("hours"),
            count("*").alias("row_count"),
            F.sum("count").alias("stars"),
        )
    )


def import_flat_cache(
    store: HourlyStore, cache_rows: DataFrame, as_of: Instant
) -> DataFrame:
    """Import cached hours missing from the store, and return all stored rows with their ``source``."""
    counts, files = scan_cache(cache_rows)
    missing_hours = set(collect_distinct_hours(files.filter("hour IS NOT NULL"))) - set(
        store.hours()
    )
    imported_hours = store.add(
        counts.filter(is_in_hours("hour", missing_hours)), as_of, unit="day"
    )
    log.info("imported %d hours", len(imported_hours))
    source = when(is_in_hours("hour", imported_hours), "imported").otherwise("stored")
    return store.read().withColumn("source", source)


def reconcile(
    counts: DataFrame, archive: Archive, hours: Sequence[datetime]
) -> DataFrame:
    """Recount the requested hours available in both the store and the archive; return mismatches."""
    requested_counts = counts.filter(is_in_hours("hour", hours))
    stored_hours = collect_distinct_hours(requested_counts)
    lines, fetch_errors = archive.fetch(stored_hours)
    comparable_counts = requested_counts.filter(~is_in_hours("hour", fetch_errors))
    return count_differences(comparable_counts, count_star_lines(lines))
