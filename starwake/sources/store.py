"""Hourly star counts per repository, stored as zstd-compressed Parquet.

Each hour is written once, in full. Ingestion writes one partition per hour, compaction one per
week, and bulk loads may use daily or monthly partitions. The manifest lists each partition's hours,
so ingestion planning, partition pruning and expiring hours read no data files. Its size depends on
the time range rather than the row count: about 30 KB for a compacted year.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    from_json,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from starwake.clock import Instant, Period, floor_week, from_epoch, to_epoch, utc
from starwake.functions.time import (
    HOUR_SECONDS,
    is_in_hours,
    at_hour,
    time_bucket,
    utc_date,
    within,
)
from starwake.sources.tables import COUNTS_SCHEMA
from starwake.sources.versioned import Manifest, VersionedTable

_COUNT_COLUMNS = ("hour", "repo_name", "count")


class StorePartition(NamedTuple):
    """Partition metadata. Hours are epoch seconds; ``dropped`` hours are excluded from reads."""

    kind: str
    hours: list[int]
    dropped: list[int]

    def without(self, hours: set[int]) -> StorePartition:
        """Return a copy with the given hours marked as dropped."""
        removed = hours.intersection(self.hours)
        return StorePartition(
            self.kind,
            sorted(set(self.hours) - removed),
            sorted(removed.union(self.dropped)),
        )


class HourlyStore:
    """A table of ``(hour, repo_name, count)`` under a root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = VersionedTable(
            spark, root, f"{COUNTS_SCHEMA}, stored_at timestamp"
        )

    def hours(self) -> list[datetime]:
        """Return the committed hours in sorted order. Partially written hours are excluded."""
        return [
            from_epoch(hour)
            for hour in sorted(
                _get_partition_hours(_parse_partitions(self.table.manifest()))
            )
        ]

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current version of the counts.

        Filters on ``hour`` prune partitions. Passing ``period`` also skips file listing for
        partitions outside that period.
        """
        return self.read_detailed(period).select(*_COUNT_COLUMNS)

    def read_detailed(self, period: Period | None = None) -> DataFrame:
        """Like :meth:`read`, with each row's ``stored_at``, ``unit_kind`` and ``unit_start``."""
        partitions = _parse_partitions(self.table.manifest())
        if period is None:
            return self._scan(partitions, prunable=True)
        matching_partitions = _filter_partitions(
            partitions, lambda hour: from_epoch(hour) in period
        )
        return self._scan(matching_partitions).filter(within("hour", period))

    def add(
        self, counts_df: DataFrame, stored_at: Instant | None = None, unit: str = "hour"
    ) -> list[datetime]:
        """Append the hours that are not yet stored and return them. Existing hours never change."""
        manifest = self.table.manifest()
        existing_hours = _get_partition_hours(_parse_partitions(manifest))
        new_partitions = _exclude_hours(
            self._stage(_with_stored_at(counts_df, stored_at), unit), existing_hours
        )
        if new_partitions:
            self._commit(manifest, _parse_partitions(manifest) | new_partitions)
        return [
            from_epoch(hour) for hour in sorted(_get_partition_hours(new_partitions))
        ]

    def replace(self, counts_df: DataFrame, stored_at: Instant | None = None) -> None:
        """Overwrite the hours present in ``counts_df``. Intended for explicit data repairs."""
        manifest = self.table.manifest()
        staged = self._stage(_with_stored_at(counts_df, stored_at), "hour")
        self._commit(
            manifest,
            _exclude_hours(_parse_partitions(manifest), _get_partition_hours(staged))
            | staged,
        )

    def drop(self, hours: Iterable[datetime]) -> None:
        """Soft-delete whole hours without rewriting any files.

        Partitions left empty are removed from the manifest.
        """
        manifest = self.table.manifest()
        remaining = _exclude_hours(
            _parse_partitions(manifest), set(map(to_epoch, hours))
        )
        if remaining != _parse_partitions(manifest):
            self._commit(manifest, remaining)

    def purge(self) -> None:
        """Rewrite partitions with dropped hours so that no live file contains those hours."""
        manifest = self.table.manifest()
        partitions = _parse_partitions(manifest)
        clean = {
            path: partition
            for path, partition in partitions.items()
            if not partition.dropped
        }
        for kind in {
            partition.kind for partition in partitions.values() if partition.dropped
        }:
            stale = {
                path: p
                for path, p in partitions.items()
                if p.dropped and p.kind == kind
            }
            clean |= self._stage(self._scan(stale), kind, _get_partition_hours(stale))
        if clean != partitions:
            self._commit(manifest, clean)

    def compact(self, before: Instant) -> list[datetime]:
        """Compact each week that ended by ``before`` into one partition and return their Mondays.

        Weeks already stored as one weekly partition with no dropped hours are skipped. The new
        partitions are committed atomically, so an interrupted compaction is safe to rerun.
        """
        manifest = self.table.manifest()
        partitions = _parse_partitions(manifest)
        cutoff = floor_week(before)
        by_week: dict[datetime, list[StorePartition]] = {}
        for partition in partitions.values():
            for week in set(map(_week_start, partition.hours)):
                by_week.setdefault(week, []).append(partition)
        weeks = {
            week
            for week, (first, *others) in by_week.items()
            if week < cutoff and (others or first.kind != "week" or first.dropped)
        }
        if weeks:
            hours_to_compact = {
                hour
                for hour in _get_partition_hours(partitions)
                if _week_start(hour) in weeks
            }
            source_partitions = _exclude_hours(
                partitions, _get_partition_hours(partitions) - hours_to_compact
            )
            staged = self._stage(
                self._scan(source_partitions), "week", hours_to_compact
            )
            self._commit(
                manifest, _exclude_hours(partitions, hours_to_compact) | staged
            )
        return sorted(weeks)

    def read_files(self) -> DataFrame:
        """Read all rows in the live files, including dropped hours, with partition metadata."""
        partitions = _parse_partitions(self.table.manifest())
        return self._scan(
            {
                path: partition._replace(dropped=[])
                for path, partition in partitions.items()
            }
        )

    def _commit(
        self, base_manifest: Manifest, partitions: dict[str, StorePartition]
    ) -> None:
        manifest_entries = {
            path: [kind, _encode_hour_ranges(hours), _encode_hour_ranges(dropped)]
            for path, (kind, hours, dropped) in partitions.items()
        }
        self.table.commit(base_manifest, manifest_entries)

    def _scan(
        self, partitions: dict[str, StorePartition], prunable: bool = False
    ) -> DataFrame:
        scan_groups: dict[tuple[str, tuple[int, ...]], dict[str, StorePartition]] = {}
        for path, partition in partitions.items():
            scan_groups.setdefault((partition.kind, tuple(partition.dropped)), {})[
                path
            ] = partition
        scans = [
            (self._prunable_scan(group, kind) if prunable else self.table.scan(group))
            .filter(~is_in_hours("hour", map(from_epoch, dropped)))
            .withColumns({"unit_kind": lit(kind), "unit_start": _partition_start(kind)})
            for (kind, dropped), group in (scan_groups or {("hour", ()): {}}).items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def _prunable_scan(
        self, partitions: dict[str, StorePartition], kind: str
    ) -> DataFrame:
        """Scan partitions of one granularity so a filter on ``hour`` becomes a partition filter.

        Hourly partitions derive ``hour`` from the partition key. Coarser ones are semi-joined with
        a calendar of their hours: Spark pushes the filter to the calendar and dynamically prunes
        the partitions that do not match.
        """
        df = self.table.scan(partitions, key_type="bigint")
        if kind == "hour":
            return df.withColumn("hour", timestamp_seconds("part")).drop("part")
        hours_array = from_json(
            lit(str(sorted(_get_partition_hours(partitions)))), "array<bigint>"
        )
        calendar_df = (
            self.spark.range(1, numPartitions=1)
            .select(explode(hours_array).alias("second"))
            .select(timestamp_seconds("second").alias("hour"))
            .withColumn("part", unix_seconds(_partition_start(kind)))
        )
        return df.join(broadcast(calendar_df), ["part", "hour"], "semi").drop("part")

    def _stage(
        self, df: DataFrame, kind: str, hours: set[int] | None = None
    ) -> dict[str, StorePartition]:
        """Stage new partitions, reading ``hours`` back from the files if not already known."""
        # Monthly partitions are few enough for a bulk load to write them without a shuffle.
        partition_key = unix_seconds(_partition_start(kind))
        repartition = kind != "month"
        staged = self.table.stage(
            df, partition_key, repartition, order=("hour", "repo_name")
        )
        starts = sorted((int(start), path) for path, start in staged.items())
        if kind == "hour":
            hours = {start for start, _ in starts}
        elif hours is None:
            hours = set(map(to_epoch, collect_distinct_hours(self.table.scan(staged))))
        sorted_hours = sorted(hours)
        offsets = [bisect_left(sorted_hours, start) for start, _ in starts] + [
            len(sorted_hours)
        ]
        return {
            path: StorePartition(kind, sorted_hours[low:high], [])
            for (_, path), (low, high) in zip(starts, pairwise(offsets))
        }


def collect_distinct_hours(df: DataFrame) -> list[datetime]:
    """Collect the sorted, distinct ``hour`` values. The time range bounds the result size."""
    hour_rows = df.select(unix_seconds("hour")).distinct().collect()
    return sorted(from_epoch(seconds) for (seconds,) in hour_rows)


def _partition_start(kind: str) -> Column:
    if kind == "month":
        return at_hour(trunc(utc_date("hour"), "month"))
    return time_bucket("hour", kind)


def _with_stored_at(counts_df: DataFrame, stored_at: Instant | None) -> DataFrame:
    return counts_df.withColumn("stored_at", lit(stored_at and utc(stored_at)))


def _week_start(hour: int) -> datetime:
    return floor_week(from_epoch(hour))


def _parse_partitions(manifest: Manifest) -> dict[str, StorePartition]:
    return {
        path: StorePartition(
            kind, _decode_hour_ranges(hours), _decode_hour_ranges(dropped)
        )
        for path, (kind, hours, dropped) in manifest.parts.items()
    }


def _encode_hour_ranges(hours: list[int]) -> list[int | list[int]]:
    """Encode consecutive hours as ``[first, last]`` ranges and isolated hours as scalars."""
    hour_set = set(hours)
    starts = [hour for hour in hours if hour - HOUR_SECONDS not in hour_set]
    ends = [hour for hour in hours if hour + HOUR_SECONDS not in hour_set]
    return [
        first if first == last else [first, last] for first, last in zip(starts, ends)
    ]


def _decode_hour_ranges(ranges: list[int | list[int]]) -> list[int]:
    bounds = (entry if isinstance(entry, list) else (entry, entry) for entry in ranges)
    return [
        hour for first, last in bounds for hour in range(first, last + 1, HOUR_SECONDS)
    ]


def _get_partition_hours(partitions: dict[str, StorePartition]) -> set[int]:
    return {hour for partition in partitions.values() for hour in partition.hours}


def _filter_partitions(
    partitions: dict[str, StorePartition], predicate: Callable[[int], bool]
) -> dict[str, StorePartition]:
    return {
        path: partition
        for path, partition in partitions.items()
        if any(map(predicate, partition.hours))
    }


def _exclude_hours(
    partitions: dict[str, StorePartition], hours: set[int]
) -> dict[str, StorePartition]:
    updated = {path: partition.without(hours) for path, partition in partitions.items()}
    return {path: partition for path, partition in updated.items() if partition.hours}
