"""Deduplication of redelivered events and repeated stars in the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from starwake.operators.events import star_events
from starwake.streaming.job import StreamJob


class FirstStars(StreamJob):
    """Appends each account's first star on a repository once, from a feed in arrival order.

    Duplicates can arrive arbitrarily late, so every (repository, account) key stays in the state
    store. A batch costs one lookup per key instead of a join against the full history.
    ``dropDuplicates`` would keep an arbitrary row within a batch; aggregating keeps the earliest.
    """

    schema = "repo_name string, actor_id bigint, received_at timestamp"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch start time and is stable across retries.
        return (
            star_events(stream_df)
            .filter("actor_id IS NOT NULL")
            .withColumn("batch_time", current_timestamp())
            .groupBy("repo_name", "actor_id")
            .agg(
                F.min("received_at").alias("received_at"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
        )
