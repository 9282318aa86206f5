"""Add group statistics to every row of a table with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from starwake.session import get_shuffle_partitions
from starwake.sources.scratch import materialize


class GroupStat(NamedTuple):
    """A partial aggregate per salt bucket, and the function that merges the partial results."""

    per_slice: Column
    merge: Callable[[str], Column] = F.sum


def with_group_stats(
    df: DataFrame, keys: Sequence[str], salt_by: str, **stats: GroupStat
) -> DataFrame:
    """Add each group's statistics to its rows without processing a whole group in one task.

    A window over the keys would shuffle each group to one task, and adaptive execution cannot split
    a join against an aggregate. Instead, groups are salted by the column ``salt_by``, the partial
    aggregates are merged, and the totals are joined back on the keys and salt. Rows with equal
    ``salt_by`` values share a bucket, so that column's distinct counts can also be summed. The keys
    must not be null.
    """
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(stat.per_slice.alias(name) for name, stat in stats.items())
    )
    group_window = Window.partitionBy(*keys)
    merge_exprs = {
        name: stat.merge(name).over(group_window) for name, stat in stats.items()
    }
    totals = partial_aggs.withColumns(merge_exprs)
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def with_group_size(df: DataFrame, key: str, size_col: str, at_least: int) -> DataFrame:
    """Keep groups with ``at_least`` rows or more, adding the group size as ``size_col``.

    Use when most groups are below the threshold. Rows and sizes are materialized first, so the join
    is between two plain tables: Spark broadcasts the sizes if small, and otherwise splits hot keys.
    """
    materialized = materialize(df)
    sizes = (
        materialized.groupBy(key)
        .agg(count("*").alias(size_col))
        .filter(col(size_col) >= at_least)
    )
    return materialized.join(materialize(sizes), key)
