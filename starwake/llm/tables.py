"""Corpus table schemas, and the handling of null texts and ids shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starwake.sources.scratch import broadcast_if_small, materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from every row, dropping other columns to avoid name collisions.

    Also sets a small Arrow batch size unless the session already configures one: a task holds
    several off-heap copies of each batch, and Spark's default is suited to short rows.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF_KEY, conf.get(_BATCH_BYTES_CONF_KEY, "8m"))
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null id, as cross-document operators need one."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, keeping all columns of ``docs``."""
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return docs.join(rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "anti")
