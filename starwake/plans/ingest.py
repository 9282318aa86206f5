"""Incremental ingestion from an archive into the store.

Only missing hours are fetched and parsed. An hour is stored once it is finalized and has stars; an
hour that is provisional, empty or unavailable stays missing, so the next run retries it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from starwake.clock import Instant, Period, latest_final_hour
from starwake.defaults import WINDOW_HOURS
from starwake.functions.time import is_in_hours
from starwake.operators.coverage import calendar_hours, hour_volumes
from starwake.operators.lines import count_star_lines
from starwake.sources.archive import Archive, FolderArchive
from starwake.sources.store import HourlyStore, collect_distinct_hours

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The requested hours grouped by outcome. Field names are also backfill ``outcome`` values.

    Attributes:
        kept: Hours that were already stored.
        filled: Hours stored by this run.
        empty: Hours whose file contained no stars.
        unavailable: Hours whose file could not be fetched, mapped to the reason.
        provisional: Missing hours that are not finalized yet.
    """

    kept: list[datetime]
    filled: list[datetime]
    empty: list[datetime]
    unavailable: dict[datetime, str]
    provisional: list[datetime]


def ingest_hours(
    store: HourlyStore,
    archive: Archive,
    hours: Iterable[datetime],
    as_of: Instant | None,
) -> IngestReport:
    """Compute and store star counts for the requested hours that are missing and finalized.

    If ``as_of`` is None, every hour is treated as finalized. Use this for files known to be complete.
    """
    requested, stored = set(hours), set(store.hours())
    missing = requested - stored
    log.info(
        "%d hours: %d stored, %d missing",
        len(requested),
        len(requested & stored),
        len(missing),
    )
    finalized = {
        hour for hour in missing if as_of is None or hour <= latest_final_hour(as_of)
    }
    lines, fetch_errors = archive.fetch(finalized)
    fetched = finalized - set(fetch_errors)
    ingested = store.add(count_star_lines(lines), as_of) if fetched else []
    return IngestReport(
        kept=sorted(requested & stored),
        filled=ingested,
        empty=sorted(fetched - set(ingested)),
        unavailable=fetch_errors,
        provisional=sorted(missing - finalized),
    )


def ingest_folder(store: HourlyStore, archive_dir: str, as_of: Instant) -> IngestReport:
    """Ingest every finalized hour that has a file in ``archive_dir``."""
    archive = FolderArchive(store.spark, archive_dir)
    return ingest_hours(store, archive, archive.hours(), as_of)


def ingest_window(
    store: HourlyStore, archive: Archive, as_of: Instant, hours: int = WINDOW_HOURS
) -> tuple[DataFrame, IngestReport]:
    """Update the store for the trailing window, and return the window's counts with a report.

    Each row's ``source`` is ``stored``, ``ingested`` (by this call) or ``provisional``. Provisional
    rows are returned but not persisted, because their file may still change.
    """
    window = Period.hours_before(as_of, hours)
    report = ingest_hours(store, archive, window.hours(), as_of)
    source = when(is_in_hours("hour", report.filled), "ingested").otherwise("stored")
    finalized = store.read(window).withColumn("source", source)
    provisional = count_star_lines(archive.fetch(report.provisional).lines)
    return (
        finalized.unionByName(provisional.withColumn("source", lit("provisional"))),
        report,
    )


def fill_missing_hours(
    stored_counts: DataFrame, archive: Archive, hours: Iterable[datetime]
) -> DataFrame:
    """Union the stored counts with archive counts for any requested hours that are missing.

    An hour that is already stored is used as is, and its archive file is never read.
    """
    lines, _ = archive.fetch(set(hours) - set(collect_distinct_hours(stored_counts)))
    return stored_counts.unionByName(count_star_lines(lines))


def backfill(
    store: HourlyStore, archive: Archive, period: Period, as_of: Instant
) -> DataFrame:
    """Backfill the period's missing hours, and return each hour's ``outcome`` and stored volume."""
    report = ingest_hours(store, archive, period.hours(), as_of)
    outcome = coalesce(
        *(
            when(is_in_hours("hour", hours), name)
            for name, hours in vars(report).items()
        )
    )
    outcomes = calendar_hours(store.spark, period).withColumn("outcome", outcome)
    return outcomes.join(hour_volumes(store.read(period)), "hour", "left").fillna(0)
