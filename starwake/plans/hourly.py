"""The hourly job: ingest, maintain the store, then rank, enrich, summarize and publish the hot list."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant, utc
from starwake.defaults import HOT_LIST_SIZE, RETENTION_DAYS, SUMMARY_COUNT, WINDOW_HOURS
from starwake.operators.leaderboards import rank_by_creation_time, trailing_top
from starwake.operators.metadata import look_up_materialized
from starwake.operators.summaries import PROMPT_TEMPLATE, annotate_top
from starwake.plans.ingest import ingest_window
from starwake.plans.maintenance import run_maintenance
from starwake.sources.archive import Archive, open_archive
from starwake.sources.scratch import frees_scratch, materialize
from starwake.sources.services import LookupService, ModelChain
from starwake.sources.snapshots import SnapshotStore
from starwake.sources.store import HourlyStore

log = logging.getLogger(__name__)

HOT_LIST_SCHEMA = "repo_name string, star_count bigint, created_at timestamp, current_star_count bigint"


def get_hot_list_snapshots(
    spark: SparkSession, output_dir: str, annotated: bool = False
) -> SnapshotStore:
    """Return the hot list snapshot store under ``output_dir``."""
    schema = f"{HOT_LIST_SCHEMA}, ai_summary string" if annotated else HOT_LIST_SCHEMA
    return SnapshotStore(spark, f"{output_dir}/hot_list", schema)


def publish_hot_list(spark: SparkSession, output_dir: str) -> date | None:
    """Copy the latest hot list snapshot to ``<output_dir>/site/latest``, and return its date."""
    return get_hot_list_snapshots(spark, output_dir).publish_latest(
        f"{output_dir}/site"
    )


@frees_scratch
def run_hourly(
    spark: SparkSession,
    as_of: Instant,
    archive: Archive | str,
    store_dir: str,
    output_dir: str,
    service: LookupService,
    models: ModelChain | None = None,
    *,
    window_hours: int = WINDOW_HOURS,
    size: int = HOT_LIST_SIZE,
    keep_days: int = RETENTION_DAYS,
    summaries: int = SUMMARY_COUNT,
    template: str = PROMPT_TEMPLATE,
    system_message: str | None = None,
) -> DataFrame:
    """Run the job for one ``as_of`` time and return the hot list, newest repository first.

    The list is written under ``<output_dir>/hot_list`` and copied to ``<output_dir>/site/latest``,
    unless it is empty. If ``models`` is given, the top entries also get an ``ai_summary``. Every
    run purges and compacts the store; see `maintenance.run_maintenance`.
    """
    store = HourlyStore(spark, store_dir)
    source = open_archive(spark, archive) if isinstance(archive, str) else archive
    counts, _ = ingest_window(store, source, as_of, window_hours)
    top_repos = materialize(trailing_top(counts, as_of, window_hours, size))
    run_maintenance(store, as_of, keep_days)

    enriched = top_repos.join(
        look_up_materialized(top_repos, service), "repo_name"
    ).select(*top_repos.columns, "created_at", "current_star_count", "lookup_status")
    if models is not None:
        enriched = annotate_top(
            materialize(enriched), models, template, summaries, system_message
        )
    ranked = materialize(rank_by_creation_time(enriched, size))
    hot_list = ranked.drop("lookup_status").orderBy("position").limit(size)

    status_counts = Counter(
        status for (status,) in ranked.select("lookup_status").collect()
    )
    log.log(
        logging.WARNING if "error" in status_counts else logging.INFO,
        "lookups: %s",
        dict(status_counts),
    )
    if not status_counts:
        log.warning("no stars in the window; nothing is published")
    else:
        snapshots = get_hot_list_snapshots(
            spark, output_dir, annotated=models is not None
        )
        snapshots.write(hot_list, utc(as_of).date())
        publish_hot_list(spark, output_dir)
    return hot_list
