"""File-based streaming sources, and table replay for backfilling a new job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from starwake.sources.scratch import create_scratch_folder
from starwake.streaming.job import StreamJob


def read_feed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files recursively from ``path``. Files must be complete when they land."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def replay(
    job: StreamJob, df: DataFrame, order_col: str, num_chunks: int = 3
) -> DataFrame:
    """Replay ``df`` through the job in ``order_col`` order and return the job's result.

    The input is split into chunks of roughly equal size. The job processes one chunk and stops,
    so it resumes from its checkpoint every time.
    """
    feed = create_scratch_folder(job.spark, "feed")
    sort_key = col(order_col).cast("bigint")
    quantiles = [index / num_chunks for index in range(1, num_chunks + 1)]
    upper_bounds = df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    chunk_id = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        feed / "waiting"
    )

    feed.fs.mkdirs(feed.path("landed"))
    stream_df = read_feed(job.spark, feed / "landed", df.schema)
    for index in range(num_chunks):
        if feed.exists(f"waiting/delivery={index}"):
            feed.rename(f"waiting/delivery={index}", f"landed/{index}")
            job.catch_up(stream_df)
    return job.read()
