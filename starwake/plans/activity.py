"""A table of daily sketches for estimating distinct active repositories over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.operators.sketches import active_repos, daily_repo_sketches
from starwake.sources.versioned import VersionedTable


class ActivitySketches:
    """Stores one row of at most about 16 KB per day, regardless of the repository count."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, root, "day date, stars bigint, sketch binary"
        )

    def update(self, counts: DataFrame) -> None:
        """Upsert a sketch for each day in ``counts``, which must contain complete days."""
        updates = daily_repo_sketches(counts)
        self.table.overwrite(
            self.table.read().join(updates, "day", "anti").unionByName(updates)
        )

    def active_repos(self) -> DataFrame:
        """Return stars and approximate distinct repository counts per day, week and month."""
        return active_repos(self.table.read())
