"""Continuous ingestion of hourly archive files from a landing directory."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwake.defaults import ARCHIVE_SUFFIX
from starwake.functions.names import base_name, hour_of_file_name
from starwake.plans.ingest import ingest_hours
from starwake.sources.archive import FolderArchive
from starwake.sources.store import HourlyStore, collect_distinct_hours

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_ingest(
    store: HourlyStore, landing_dir: str, checkpoint_dir: str, **trigger: Any
) -> StreamingQuery:
    """Ingest each hourly file once, however late it arrives. Files must be complete when they land.

    The stream only tracks file arrivals; file contents go through the same integrity check and
    parser as in scheduled ingestion. Stored hours are never rewritten, so batch retries are
    idempotent. Corrupt files are reported and left for a backfill.
    """
    archive = FolderArchive(store.spark, landing_dir)

    def ingest_batch(files_df: DataFrame, _batch_id: int) -> None:
        report = ingest_hours(
            store, archive, collect_distinct_hours(files_df), as_of=None
        )
        for hour, reason in report.unavailable.items():
            # The source emits each file only once, so a read error must fail the batch.
            if reason.startswith("failed"):
                raise OSError(f"reading the file of {hour} {reason}")

    arrivals_df = (
        store.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(
            archive.folder.uri, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", maxFileAge="36500d"
        )
        .select(hour_of_file_name(base_name("path")).alias("hour"))
        .dropna()
    )
    writer = arrivals_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        (writer.trigger(**trigger) if trigger else writer)
        .foreachBatch(ingest_batch)
        .start()
    )
