"""Read flat caches: hourly ``(repo_name, count)`` Parquet files with the hour only in the name."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from starwake.clock import parse_hour_file_name
from starwake.defaults import CACHE_SUFFIX
from starwake.functions.names import base_name, hour_of_file_name
from starwake.sources.files import Folder
from starwake.sources.tables import SCHEMAS, create_empty_df
from starwake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class CacheScan(NamedTuple):
    """Hourly counts ``(hour, repo_name, count)`` and per-file stats ``(file_path, rows, hour)``."""

    counts: DataFrame
    files: DataFrame

    @property
    def skipped(self) -> DataFrame:
        """``(file_path, rows)`` for files whose names cannot be parsed as an hour."""
        return self.files.filter("hour IS NULL").drop("hour")

    def report_skipped(self, root: str) -> DataFrame:
        """Write the skipped files to a report table, log their count, and return the table."""
        report = VersionedTable(
            self.files.sparkSession, root, "file_path string, rows bigint"
        )
        report.overwrite(self.skipped)
        if total := report.read().count():
            log.warning(
                "skipped %d files that name no hour; they are listed in %s", total, root
            )
        return report.read()


def read_cache_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read a cache folder's hourly files as ``(file_path, repo_name, count)``.

    Entries with other names are logged and never opened, since they may not be Parquet.
    """
    folder, paths = Folder(spark, location), []
    for name in folder.glob("*"):
        if parse_hour_file_name(name, CACHE_SUFFIX, allow_padding=True):
            paths.append(folder / name)
        else:
            log.warning("skipped %s: its name gives no hour", folder / name)
    if not paths:
        return create_empty_df(spark, SCHEMAS["cache_rows"])
    df = spark.read.schema("repo_name string, count bigint").parquet(*paths)
    return df.select("_metadata.file_path", "repo_name", "count")


def with_file_hour(cache_df: DataFrame) -> DataFrame:
    """Add ``hour`` parsed from the file name, or null if invalid. Folder names are ignored."""
    hour = hour_of_file_name(base_name("file_path"), CACHE_SUFFIX, allow_padding=True)
    # explode() blocks predicate pushdown, so downstream filters do not each re-parse the name.
    return cache_df.withColumn("hour", explode(array(hour)))


def scan_cache(cache_df: DataFrame) -> CacheScan:
    """Aggregate cache rows into hourly counts. Files for hour ``5`` and ``05`` are summed."""
    valid_df = with_file_hour(cache_df).filter("hour IS NOT NULL")
    return CacheScan(
        counts=valid_df.groupBy("hour", "repo_name").agg(F.sum("count").alias("count")),
        files=with_file_hour(
            cache_df.groupBy("file_path").agg(count("*").alias("rows"))
        ),
    )
