"""Ad hoc SQL over the hourly store."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from starwake.sources.store import HourlyStore


class CountsView:
    """Expose the store as the temporary view ``hourly_counts(hour, repo_name, count)``.

    The view is a snapshot of the store as of the last refresh, so successive queries see consistent
    data while new hours are ingested. Previously returned DataFrames keep their original snapshot.
    """

    def __init__(self, store: HourlyStore, name: str = "hourly_counts"):
        self.store = store
        self.name = name
        self.refresh()

    def refresh(self) -> None:
        """Update the view to the current version of the store."""
        self.store.read().createOrReplaceTempView(self.name)

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Run a Spark SQL statement, binding ``:name`` placeholders to the named parameters."""
        return self.store.spark.sql(statement, args=parameters)
