"""1-based ranking. Include a tie-breaker in every sort order to keep results deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from starwake.session import get_shuffle_partitions
from starwake.sources.scratch import materialize

Order = Sequence[Column | str]


def order_by_score_desc(score_col: str) -> Order:
    """Return a sort order of descending score, with ties broken by ``repo_name``."""
    return [desc(score_col), "repo_name"]


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``; no task processes a whole group.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the
    shuffle. For larger ``n``, this function salts each group and applies the limit per salt bucket.
    """
    spark = df.sparkSession
    value_cols = [name for name in df.columns if name not in group_cols]

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.select(*group_cols, rank.alias("rank"), *value_cols).filter(
            col("rank") <= n
        )

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *group_cols,
            pmod(xxhash64(*value_cols), lit(get_shuffle_partitions(spark))),
        )
    return rank_and_limit(df, *group_cols)


def rank_all(df: DataFrame, group_col: str, order: Order) -> DataFrame:
    """Add each row's ``rank`` within its group, for groups of any size.

    Rows are range-partitioned, sorted and materialized with their positions. A row's rank is its
    position in its partition plus the number of its group's rows in all preceding partitions.
    """
    indexed = materialize(
        df.orderBy(group_col, *order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    sizes = indexed.groupBy(group_col, "_partition").agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    rows_before = (
        F.sum("size").over(Window.partitionBy(group_col).orderBy("_partition"))
        - sizes.size
    )
    offsets = sizes.select(
        group_col, "_partition", (rows_before - sizes.first_place).alias("_offset")
    )
    return indexed.join(offsets, [group_col, "_partition"]).select(
        group_col,
        expr("int(_offset + _place + 1) AS rank"),
        *(name for name in df.columns if name != group_col),
    )
