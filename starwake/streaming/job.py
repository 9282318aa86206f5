"""Base class for streaming jobs: checkpointing, table management and exactly-once writes."""

from __future__ import annotations

from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwake.session import configured, get_fixed_partition_count
from starwake.sources.scratch import frees_scratch
from starwake.sources.versioned import Batch, VersionedTable

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A running job deletes the files that it has replaced once they are this many versions old.
KEEP_VERSIONS = 100
# A table partition is compacted once it has more than this many parts.
MAX_PARTS = 32

# A query copies the session config at startup, so jobs sharing a session must start one at a time.
_QUERY_START_LOCK = Lock()


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under one shared root folder.

    Spark retries the last batch after a failure. Each table records the batches it has committed,
    so a retry completes the missing writes without creating duplicates.
    """

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, **options: Any):
        self.spark = spark
        self.root = root
        self._tables: list[VersionedTable] = []
        self.table = self.open_table("result", self.schema, **options)

    def open_table(self, name: str, schema: str, **options: Any) -> VersionedTable:
        """Open and register a job table; ``options`` are passed to :class:`VersionedTable`."""
        self._tables.append(
            VersionedTable(self.spark, f"{self.root}/{name}", schema, **options)
        )
        return self._tables[-1]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""
        self.table.append(batch_df, batch)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    @frees_scratch
    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch as the ``foreachBatch`` callback."""
        batch = Batch("stream", batch_id)
        if all(table.manifest().includes(batch) for table in self._tables):
            # The batch is already committed, but Spark must still run it to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        self.write(batch_df, batch)
        for table in self._tables:
            table.fold_parts(MAX_PARTS)
            table.sweep(KEEP_VERSIONS)

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.process_batch)
        )
        query_conf = _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(self.spark)),
            # No-data batches only close windows, which update mode has already emitted.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.output_mode == "append"
            ),
        }
        with _QUERY_START_LOCK, configured(self.spark, query_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
