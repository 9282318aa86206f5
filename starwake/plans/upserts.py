"""Jobs that upsert corrections into a table. An interrupted merge leaves the old version readable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    trunc,
    when,
)

from starwake.functions.time import time_bucket, utc_date
from starwake.operators.events import hourly_counts, is_on_time, star_events
from starwake.operators.metadata import merge_replies
from starwake.sources.scratch import materialize
from starwake.sources.tables import SCHEMAS
from starwake.sources.versioned import Batch, VersionedTable


class MetadataTable:
    """The repository dimension table. ``action`` records how the last merge affected each row."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, root, f"{SCHEMAS['repo_metadata']}, action string"
        )

    def load(self, metadata: DataFrame) -> None:
        """Initialize the table with a full load of existing metadata."""
        self.table.overwrite(metadata.withColumn("action", lit("inserted")))

    def merge(self, responses: DataFrame) -> None:
        """Merge lookup responses into the table, ignoring failed and stale ones."""
        self.table.overwrite(merge_replies(self.read(), responses))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()


class CorrectedCounts:
    """Finalized hourly counts, corrected for stars that arrived after their hour had closed.

    The table is partitioned by day, and a batch rewrites only the affected partitions. Each row
    stores its late stars by arrival week, so merging a week again overwrites that week's count.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "hour timestamp, repo_name string, on_time bigint, late map<date, bigint>"
        )
        self.table = VersionedTable(spark, root, schema, part_key=utc_date("hour"))

    def load_on_time(self, events: DataFrame) -> None:
        """Upsert on-time counts from the full event history, preserving merged late stars."""
        counts = materialize(hourly_counts(events.filter(is_on_time())))
        batch = Batch("on time", counts.agg(F.sum("count")).first()[0] or 0)
        self._upsert(counts, batch, "on_time", col("count"))

    def merge_late(self, events: DataFrame) -> None:
        """Merge late-arriving stars from the full event history, in one batch per arrival week.

        The batch number is the week's star count, so a week is merged again only if it has gained
        stars, regardless of their reported arrival time.
        """
        week = trunc(utc_date("received_at"), "week").alias("week")
        hour = time_bucket("created_at", "hour").alias("hour")
        late_events = star_events(events).filter(~is_on_time())
        counts = materialize(late_events.groupBy(week, hour, "repo_name").count())
        other_weeks = map_filter(
            "late", lambda week_start, _: week_start != col("week")
        )
        week_entry = create_map("week", "count")
        merged = coalesce(map_concat(other_weeks, week_entry), week_entry)
        for week_start, stars in sorted(counts.groupBy("week").sum("count").collect()):
            batch = Batch(f"late {week_start}", stars)
            self._upsert(
                counts.filter(col("week") == week_start), batch, "late", merged
            )

    def read(self) -> DataFrame:
        """Return ``(hour, repo_name, count, late_count)``, where ``count`` includes late stars."""
        late_sql = "coalesce(aggregate(map_values(late), 0L, (total, stars) -> total + stars), 0)"
        return self.table.read().selectExpr(
            "hour",
            "repo_name",
            f"coalesce(on_time, 0) + {late_sql} AS count",
            f"{late_sql} AS late_count",
        )

    def _upsert(
        self, counts: DataFrame, batch: Batch, column: str, value: Column
    ) -> None:
        def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
            new_value = when(isnotnull("count"), value).otherwise(col(column))
            return current.join(updates, ["hour", "repo_name"], "full").withColumn(
                column, new_value
            )

        if not self.table.manifest().includes(batch):
            self.table.merge(counts, apply_updates, batch)
