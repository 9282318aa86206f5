"""Tables derived from raw archive lines: typed events, audit counts and quarantined lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from starwake.functions.time import utc_date
from starwake.operators.lines import class_counts, classify_lines, typed_events
from starwake.sources.archive import Archive
from starwake.sources.scratch import materialize
from starwake.sources.versioned import VersionedTable

EVENT_SCHEMA = (
    "line_id bigint, hour timestamp, event_type string, actor_login string, repo_name string,"
    " owner string, name string, created_at timestamp"
)
QUARANTINE_SCHEMA = "file_name string, line_id bigint, reason string, line string"


def event_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the event table, partitioned by day: ``read(["2025-03-11"])`` scans only that day."""
    # Lines are read file by file, so they can be partitioned by day without a shuffle.
    return VersionedTable(
        spark, root, EVENT_SCHEMA, part_key=utc_date("hour"), regroup=False
    )


def build_event_table(lines: DataFrame, root: str) -> DataFrame:
    """Parse ``(line_id, hour, line)`` rows into the event table, and return that table."""
    table = event_table(lines.sparkSession, root)
    table.overwrite(typed_events(lines))
    return table.read()


def quarantine_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of lines rejected by the last audit, with their rejection reasons."""
    return VersionedTable(spark, root, QUARANTINE_SCHEMA)


def audit_lines(
    archive_lines: DataFrame, archive_files: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Quarantine malformed lines and stars with no repository name; count lines by file and class."""
    is_invalid = col("line_class").isin("bad_line", "nameless_star")
    # Materialize so that each line is parsed once. Valid lines keep only two low-cardinality columns.
    classified = materialize(
        classify_lines(archive_lines).select(
            "file_name",
            "line_class",
            when(is_invalid, struct("line_id", "line")).alias("raw"),
        )
    )
    quarantine_table(archive_lines.sparkSession, quarantine_dir).overwrite(
        classified.filter(is_invalid).selectExpr(
            "file_name", "line_class AS reason", "raw.*"
        )
    )
    return class_counts(classified, archive_files)


def inspect_hours(
    spark: SparkSession, archive: Archive, hours: Sequence[datetime]
) -> DataFrame:
    """Return each hour's file integrity, fetch error (``problem``), and total and bad line counts."""
    lines, fetch_errors = archive.fetch(hours)
    requested_hours = spark.createDataFrame(
        pa.table(
            {"hour": hours, "problem": [fetch_errors.get(hour) for hour in hours]}
        ),
        "hour timestamp, problem string",
    )
    line_counts = (
        classify_lines(lines)
        .groupBy("hour")
        .agg(
            count("*").alias("lines"),
            expr("count_if(line_class = 'bad_line') AS bad_lines"),
        )
    )
    file_status = requested_hours.withColumn("is_intact", isnull("problem"))
    return file_status.join(line_counts, "hour", "left").fillna(0)
