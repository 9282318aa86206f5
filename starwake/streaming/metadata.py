"""The current metadata table, built from an unordered stream of lookup replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from starwake.operators.metadata import parse_non_error_replies
from starwake.sources.versioned import Batch
from starwake.streaming.job import StreamJob

_REPLY_COLUMNS = (
    "fetched_at",
    "reply_id",
    "lookup_status",
    "created_at",
    "current_star_count",
)


class LiveMetadata(StreamJob):
    """Upserts each repository's latest non-error reply and the time it was last found.

    Rewriting the whole dimension table for a small batch is too expensive, so it is merge-on-read.
    Upserts are stored alongside the base (``settled``) rows and compacted into them once they
    exceed ``compaction_ratio`` of the base size or ``max_deltas`` batches.
    """

    schema = (
        "repo_name string, lookup_status string, created_at timestamp, current_star_count bigint,"
        " fetched_at timestamp, last_found_at timestamp, reply_id bigint, layer string"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compaction_ratio: float = 0.25,
        max_deltas: int = 100,
    ):
        super().__init__(spark, root, part_key=col("layer"), regroup=False)
        self.fold_share = compaction_ratio
        self.max_unsettled = max_deltas

    def transform(self, stream_df: DataFrame) -> DataFrame:
        found_at = expr("if(lookup_status = 'found', fetched_at, NULL)")
        return parse_non_error_replies(stream_df).withColumn("last_found_at", found_at)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        layer = "upserts" if self.table.keys() else "settled"
        self.table.append(
            _get_latest_replies(batch_df).withColumn("layer", lit(layer)), batch
        )
        delta_sizes = self.table.part_sizes("upserts")
        base_sizes = self.table.part_sizes("settled")
        if len(delta_sizes) > self.max_unsettled or sum(
            delta_sizes
        ) > self.fold_share * sum(base_sizes):
            self.table.overwrite(
                _get_latest_replies(self.table.read()).withColumn(
                    "layer", lit("settled")
                )
            )

    def read(self) -> DataFrame:
        """Return one row per repository that has received a non-error reply."""
        base_df = self.table.read(["settled"])
        delta_df = self.table.read(["upserts"])
        # Spark broadcasts the upserts while they are small, which avoids shuffling the base rows.
        updated_df = _get_latest_replies(
            base_df.join(delta_df, "repo_name", "semi").unionByName(delta_df)
        )
        unchanged_df = base_df.join(delta_df, "repo_name", "anti").drop("layer")
        return unchanged_df.unionByName(updated_df).drop("reply_id")


def _get_latest_replies(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("repo_name")
        .agg(
            F.max(struct(*_REPLY_COLUMNS)).alias("reply"),
            F.max("last_found_at").alias("last_found_at"),
        )
        .select("repo_name", "reply.*", "last_found_at")
    )
