"""The event archive: one gzipped JSON-lines file per UTC hour, named ``YYYY-MM-DD-H.json.gz``.

An archive is backed by a folder, a URL or a pair of tables. All three load each hour completely or
not at all, and a missing or corrupt file never fails a job.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import BinaryIO, NamedTuple, Protocol
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    when,
)

from starwake.clock import Instant, hour_file_name, parse_hour_file_name, utc
from starwake.defaults import ARCHIVE_SUFFIX, MAX_DOWNLOADS
from starwake.functions.names import hour_of_file_name
from starwake.sources.files import Folder
from starwake.sources.gzip_check import (
    FileCheckResult,
    check_download,
    check_files,
    check_in_place,
)
from starwake.sources.scratch import create_scratch_folder
from starwake.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Minimum and maximum bytes of uncompressed text that one task should parse.
TEXT_PER_TASK = (16 << 20, 1 << 30)
DOWNLOAD_TIMEOUT_SECONDS = 120


class FetchResult(NamedTuple):
    """The ``(hour, line)`` rows of successfully fetched hours, and error messages for the rest.

    Each message starts with ``absent``, ``damaged`` or, if the file could not be read, ``failed``.
    """

    lines: DataFrame
    problems: dict[datetime, str]


class Archive(Protocol):
    """Interface for fetching raw event lines by hour."""

    def fetch(self, hours: Iterable[datetime]) -> FetchResult:
        """Fetch only the given hours, requesting each by file name."""


class FolderArchive:
    """An archive of hourly files in a folder that the executors can read."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def hours(self) -> list[datetime]:
        """Return the sorted hours that have a file, ignoring unrecognized file names."""
        names = self.folder.glob(f"*{ARCHIVE_SUFFIX}")
        return sorted(
            filter(None, (parse_hour_file_name(name, ARCHIVE_SUFFIX) for name in names))
        )

    def fetch(self, hours: Iterable[datetime]) -> FetchResult:
        """Validate and read the requested hourly files in place, without listing the folder."""
        check = partial(check_in_place, self.folder.uri)
        parallelism = self.spark.sparkContext.defaultParallelism
        return _load_checked_files(
            self.spark, check_files(self.spark, _file_names(hours), check, parallelism)
        )


class RemoteArchive:
    """Hourly files under a base URL. Pass ``open_url`` to add credentials, a proxy or retries."""

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        max_downloads: int = MAX_DOWNLOADS,
        open_url: Callable[[str], BinaryIO] | None = None,
    ):
        self.spark = spark
        self.base_url = base_url.rstrip("/")
        self.max_downloads = max_downloads
        self.open_url = open_url or partial(urlopen, timeout=DOWNLOAD_TIMEOUT_SECONDS)

    def fetch(self, hours: Iterable[datetime]) -> FetchResult:
        """Download each file once on the executors, then read it from shared scratch space."""
        download_dir = create_scratch_folder(self.spark, "downloads")
        check = partial(check_download, self.open_url, self.base_url, download_dir.uri)
        checks = check_files(self.spark, _file_names(hours), check, self.max_downloads)
        return _load_checked_files(self.spark, checks)


class RecordedArchive:
    """An archive backed by the ``archive_lines`` and ``archive_files`` tables.

    If ``as_of`` is set, only files published by that time are served.
    """

    def __init__(
        self, lines: DataFrame, files: DataFrame, as_of: Instant | None = None
    ):
        self.lines = lines
        self.files = (
            files if as_of is None else files.filter(col("published_at") <= utc(as_of))
        )

    def sound_hours(self) -> DataFrame:
        """Return ``(file_name, hour)`` for each valid hourly file."""
        valid_files = self.files.filter(is_sound())
        return valid_files.select(
            "file_name", hour_of_file_name("file_name").alias("hour")
        ).dropna()

    def all_lines(self) -> DataFrame:
        """Return the ``(line_id, hour, line)`` rows of all valid hourly files."""
        # Safe to broadcast: there is at most one file per calendar hour, regardless of line count.
        lines = self.lines.join(broadcast(self.sound_hours()), "file_name")
        return lines.select("line_id", "hour", "line")

    def fetch(self, hours: Iterable[datetime]) -> FetchResult:
        """Read the lines for the given hours, pushing the file name filter down to the scan."""
        names = _file_names(hours)
        matching_files = self.files.filter(col("file_name").isin(names))
        errors = dict.fromkeys(names, "absent")
        for file in matching_files.withColumn("is_sound", is_sound()).collect():
            if file.is_sound:
                del errors[file.file_name]
            elif file.http_status == 200:
                errors[file.file_name] = f"damaged: {file.gzip_state}"
            elif file.http_status != 404:
                errors[file.file_name] = f"failed: status {file.http_status}"
        valid_names = [name for name in names if name not in errors]
        lines = self.lines.filter(col("file_name").isin(valid_names))
        return FetchResult(
            lines.select(hour_of_file_name("file_name").alias("hour"), "line"),
            _key_errors_by_hour(errors),
        )


def open_archive(spark: SparkSession, location: str) -> Archive:
    """Return a ``RemoteArchive`` for an HTTP(S) URL, otherwise a ``FolderArchive``."""
    if location.startswith(("http://", "https://")):
        return RemoteArchive(spark, location)
    return FolderArchive(spark, location)


def is_sound() -> Column:
    """Return a null-safe predicate for ``archive_files`` rows with HTTP 200 and valid gzip data."""
    return expr("http_status <=> 200 AND gzip_state <=> 'ok'")


def _file_names(hours: Iterable[datetime]) -> list[str]:
    return sorted({hour_file_name(hour, ARCHIVE_SUFFIX) for hour in hours})


def _key_errors_by_hour(errors: dict[str, str]) -> dict[datetime, str]:
    for name, error in errors.items():
        log.log(
            logging.INFO if error == "absent" else logging.WARNING,
            "%s: %s",
            name,
            error,
        )
    return {
        parse_hour_file_name(name, ARCHIVE_SUFFIX): error
        for name, error in errors.items()
    }


def _load_checked_files(
    spark: SparkSession, checks: Sequence[FileCheckResult]
) -> FetchResult:
    """Read the files that passed validation and report errors for the rest.

    Gzip is not splittable, so oversized files are repartitioned to parse their lines in parallel.
    """
    valid_files = [file for file in checks if not file.problem]
    bytes_per_core = (
        sum(file.text_bytes for file in valid_files)
        / spark.sparkContext.defaultParallelism
    )
    bytes_per_task = min(max(bytes_per_core, TEXT_PER_TASK[0]), TEXT_PER_TASK[1])
    lines = _read_lines(
        spark, [file for file in valid_files if file.text_bytes <= 2 * bytes_per_task]
    )
    if oversized_files := [
        file for file in valid_files if file.text_bytes > 2 * bytes_per_task
    ]:
        num_partitions = math.ceil(
            2 * sum(file.text_bytes for file in oversized_files) / bytes_per_task
        )
        lines = lines.unionByName(
            _read_lines(spark, oversized_files).repartition(num_partitions)
        )
    return FetchResult(
        lines,
        _key_errors_by_hour(
            {file.name: file.problem for file in checks if file.problem}
        ),
    )


def _read_lines(spark: SparkSession, files: Sequence[FileCheckResult]) -> DataFrame:
    def read_text(paths: list[str], line_expr: Column) -> DataFrame:
        raw_lines = spark.read.schema("line string").text(paths, lineSep="\n")
        return raw_lines.select(
            hour_of_file_name("_metadata.file_name"), line_expr
        ).toDF("hour", "line")

    # Spark strips a leading byte order mark (BOM), so restore it on the first row. Read on its own,
    # each file is one partition, whose rows are numbered from 0 in the low 33 bits of the ID.
    bom_prefix = when(
        monotonically_increasing_id() % (1 << 33) == 0, "\ufeff"
    ).otherwise("")
    scans = [
        read_text([file.path], concat(bom_prefix, "line"))
        for file in files
        if file.has_bom
    ]
    if paths_without_bom := [file.path for file in files if not file.has_bom]:
        scans.append(read_text(paths_without_bom, col("line")))
    return reduce(
        DataFrame.union,
        scans or [create_empty_df(spark, "hour timestamp, line string")],
    )
