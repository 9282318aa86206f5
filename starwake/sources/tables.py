"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COUNTS_SCHEMA = "hour timestamp, repo_name string, count bigint"
DAILY_SCHEMA = "day date, repo_name string, stars bigint"

SCHEMAS = {
    "archive_lines": "line_id bigint, file_name string, line string",
    "archive_files": "file_name string, published_at timestamp, http_status int, gzip_state string",
    "hourly_stars": COUNTS_SCHEMA,
    "cache_rows": "file_path string, repo_name string, count bigint",
    "repo_events": (
        "event_id bigint, event_type string, repo_id bigint, repo_name string, actor_id bigint,"
        " created_at timestamp, received_at timestamp"
    ),
    "repo_metadata": (
        "repo_name string, created_at timestamp, current_star_count bigint, fetched_at timestamp"
    ),
    "lookup_replies": (
        "reply_id bigint, repo_name string, fetched_at timestamp, http_status int, body string"
    ),
    "model_replies": (
        "call_id bigint, repo_name string, model_name string, http_status int, content string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@cache
def columns_of(schema: str) -> tuple[tuple[str, str], ...]:
    """Return the name and SQL type of each column in a DDL schema."""
    fields = StructType.fromDDL(schema)
    return tuple((field.name, field.dataType.simpleString()) for field in fields)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer eliminates from any plan that uses it."""
    null_exprs = (
        f"cast(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns_of(schema)
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
