"""Date-partitioned CSV snapshots of a leaderboard, and a published copy of the latest one.

Each snapshot is written to a staging directory and then moved over the previous one using fixed
file names. A failed run therefore leaves the previous snapshot in place, links stay valid, and
other files are untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from itertools import groupby
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from starwake.clock import parse_day
from starwake.sources.files import Folder
from starwake.sources.tables import columns_of, create_empty_df

# RFC 4180 CSV that preserves quotes, line breaks, and leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A nullValue that never occurs in the data makes unquoted empty fields null and quoted ones "".
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": uuid4().hex,
    "mode": "FAILFAST",
}

_PARTITION_PREFIX = "snapshot_date="
_PUBLISHED_DIR = "latest"
_DATE_FILE = f"{_PUBLISHED_DIR}/_SNAPSHOT_DATE"
_PART_FILE_GLOB = "part-?????.csv"


class SnapshotStore:
    """One board's snapshots, each in ``<root>/snapshot_date=YYYY-MM-DD/part-00000.csv``.

    A board too large for one task continues in further parts, each with a header.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)
        self._columns = [name for name, _ in columns_of(schema)]

    def write(self, df: DataFrame, day: date | str) -> None:
        """Write one date's snapshot, preserving row order. Empty input still writes a header."""
        _write_in_place(
            df.select(self._columns).write, self.folder, _partition_name(day)
        )

    def write_history(self, df: DataFrame, sort_columns: Sequence[str]) -> None:
        """Write a top-N leaderboard per ``snapshot_date`` in ``df``. Other dates are unchanged."""
        snapshots_df = (
            df.repartition(self.spark.sparkContext.defaultParallelism, "snapshot_date")
            .sortWithinPartitions("snapshot_date", *sort_columns)
            .select(*self._columns, "snapshot_date")
        )
        _write_in_place(snapshots_df.write.partitionBy("snapshot_date"), self.folder)

    def dates(self) -> list[date]:
        """Return the sorted snapshot dates, using only the directory listing."""
        snapshot_dates = set()
        for path in self.folder.glob(
            f"{_PARTITION_PREFIX}????-??-??/{_PART_FILE_GLOB}"
        ):
            with suppress(ValueError):
                snapshot_dates.add(
                    parse_day(dirname(path).removeprefix(_PARTITION_PREFIX))
                )
        return sorted(snapshot_dates)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read snapshots for the given dates (all by default) with a ``snapshot_date`` column."""
        schema = f"snapshot_date date, {self.schema}"
        paths = [
            self.folder / _partition_name(day)
            for day in (self.dates() if days is None else days)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self._reader().option("basePath", self.folder.uri).csv(paths, schema)
        return df.select("snapshot_date", *self._columns)

    def publish_latest(self, site_dir: str) -> date | None:
        """Copy the snapshot with the latest date to ``<site_dir>/latest`` and return that date.

        If there are no snapshots, write nothing and return None.
        """
        latest_date = max(self.dates(), default=None)
        if latest_date is not None:
            target = Folder(self.spark, site_dir)
            # Read all fields as strings so the copy keeps whatever columns that date's run wrote.
            raw_df = self._reader().csv(self.folder / _partition_name(latest_date))
            if (
                len(
                    self.folder.glob(
                        f"{_partition_name(latest_date)}/{_PART_FILE_GLOB}"
                    )
                )
                > 1
            ):
                indexed_df = raw_df.withColumn("_line", monotonically_increasing_id())
                raw_df = indexed_df.orderBy("_metadata.file_name", "_line").drop(
                    "_line"
                )
            _write_in_place(raw_df.write, target, _PUBLISHED_DIR)
            target.write_text(_DATE_FILE, latest_date.isoformat())
        return latest_date

    def read_published(self, site_dir: str) -> DataFrame:
        """Read the published snapshot with its ``snapshot_date``; empty if none was published."""
        target = Folder(self.spark, site_dir)
        if not target.exists(_DATE_FILE):
            return self.read([])
        day = parse_day(target.read_text(_DATE_FILE))
        df = self._reader().csv(target / _PUBLISHED_DIR, self.schema)
        return df.select(lit(day).alias("snapshot_date"), *self._columns)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            pathGlobFilter=_PART_FILE_GLOB, **_CSV_READ_OPTIONS
        )


def _partition_name(day: date | str) -> str:
    return f"{_PARTITION_PREFIX}{parse_day(day)}"


def _write_in_place(writer: DataFrameWriter, root: Folder, subfolder: str = "") -> None:
    """Write CSV to a subfolder of ``root``, or to one per partition for a partitioned writer."""
    staging_root = f"_staging-{uuid4().hex}"
    try:
        writer.options(**_CSV_OPTIONS).csv(root / f"{staging_root}/{subfolder}")
        for staged_dir, files in groupby(root.glob(f"{staging_root}/*/*.csv"), dirname):
            _move_part_files(
                root,
                list(files),
                staged_dir,
                staged_dir.removeprefix(f"{staging_root}/"),
            )
    finally:
        root.fs.delete(root.path(staging_root), True)


def _move_part_files(
    root: Folder, files: Sequence[str], staged_dir: str, target_dir: str
) -> None:
    is_new = not root.exists(target_dir)
    part_paths = [
        f"{staged_dir if is_new else target_dir}/part-{n:05d}.csv"
        for n in range(len(files))
    ]
    for file, part_path in zip(files, part_paths):
        root.rename(file, part_path, overwrite=True)
    if is_new:
        root.rename(staged_dir, target_dir)
        return
    for stale_path in set(root.glob(f"{target_dir}/{_PART_FILE_GLOB}")) - set(
        part_paths
    ):
        root.write_text(stale_path, "")
