"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starwake.session import is_local
from starwake.sources.files import Folder

# Broadcast join threshold, assuming a table with a few small columns.
MAX_BROADCAST_ROWS = 500_000

# Tables materialized so far in the innermost active `frees_scratch` scope.
_materialized_tables: ContextVar[list[Folder]] = ContextVar("saved_tables")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/starwake-{purpose}-{uuid4().hex}"
    )
    folder.fs.mkdirs(folder.path())
    folder.fs.deleteOnExit(folder.path())
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates lineage like ``checkpoint()`` and gives the planner accurate size statistics, so
    it broadcasts the table only when it is small and can split skewed joins against it otherwise.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    _materialized_tables.get([]).append(folder)
    rows.write.mode("append").parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row threshold."""
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete its scratch tables on return, except those its result reads.

    The result may be a DataFrame, a tuple of DataFrames, or None.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        tables: list[Folder] = []
        token = _materialized_tables.set(tables)
        try:
            result = job(*args, **kwargs)
            drop_unused_scratch_tables(
                *([result] if isinstance(result, DataFrame) else result or ())
            )
            return result
        finally:
            _materialized_tables.reset(token)
            _materialized_tables.get([]).extend(tables)

    return wrapper


def drop_unused_scratch_tables(*needed: DataFrame) -> None:
    """Delete tables in the current `frees_scratch` scope that no ``needed`` DataFrame reads."""
    tables = _materialized_tables.get()
    used_dirs = (
        {file.split("/")[-2] for df in needed for file in df.inputFiles()}
        if tables
        else ()
    )
    for folder in [
        table for table in tables if table.uri.rpartition("/")[2] not in used_dirs
    ]:
        folder.fs.cancelDeleteOnExit(folder.path())
        folder.fs.delete(folder.path(), True)
        tables.remove(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
