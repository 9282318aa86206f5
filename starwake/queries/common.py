"""Shared query helpers: default as-of time, table readers, scratch stores and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant, utc
from starwake.sources.archive import RecordedArchive
from starwake.sources.recorded import (
    build_recorded_lookup_service,
    build_recorded_model_chain,
)
from starwake.sources.scratch import create_scratch_folder
from starwake.sources.services import LookupService, ModelChain, get_fallback_order
from starwake.sources.store import HourlyStore
from starwake.sources.tables import read_table

# Default reference timestamp that queries use as the current time.
AS_OF = utc("2025-03-12T12:30:00Z")

PREFERRED_MODEL = "cedar"
DEFAULT_MODELS = ("alder", "birch", "cedar", "dogwood", "elm")


def read_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly star counts table."""
    return read_table(spark, data_dir, "hourly_stars")


def read_repo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed events table."""
    return read_table(spark, data_dir, "repo_events")


def read_repo_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the repository dimension table."""
    return read_table(spark, data_dir, "repo_metadata")


def read_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metadata service's reply log."""
    return read_table(spark, data_dir, "lookup_replies")


def load_recorded_lookup_service(spark: SparkSession, data_dir: str) -> LookupService:
    """Load a metadata lookup service that replays recorded replies."""
    return build_recorded_lookup_service(read_lookup_replies(spark, data_dir))


def load_recorded_models(spark: SparkSession, data_dir: str) -> ModelChain:
    """Load a fallback chain of text models that replays recorded replies."""
    replies = read_table(spark, data_dir, "model_replies")
    return build_recorded_model_chain(
        replies, get_fallback_order(PREFERRED_MODEL, DEFAULT_MODELS)
    )


def load_recorded_archive(
    spark: SparkSession, data_dir: str, as_of: Instant | None = None
) -> RecordedArchive:
    """Load a snapshot of the archive at ``as_of``, or all files if ``as_of`` is None."""
    lines = read_table(spark, data_dir, "archive_lines")
    files = read_table(spark, data_dir, "archive_files")
    return RecordedArchive(lines, files, as_of)


def create_empty_store(spark: SparkSession) -> HourlyStore:
    """Create an empty store in a scratch folder."""
    return HourlyStore(spark, create_scratch_folder(spark, "store").uri)


def create_store_from_counts(counts: DataFrame, unit: str = "week") -> HourlyStore:
    """Load counts into a new scratch store, in weekly units by default like a maintained store."""
    store = create_empty_store(counts.sparkSession)
    store.add(counts, unit=unit)
    return store


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp with a time zone, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def json_text_sql(document: str, path: str) -> str:
    """Build SQL that extracts the string at a JSON path, returning null for non-string values."""
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def file_hour_sql(
    name_col: str, suffix: str = r"\.json\.gz", tens_pattern: str = "1?"
) -> str:
    """Build SQL that parses the hour timestamp from a file name."""
    pattern = rf"'^(\d{{4}}-\d\d-\d\d)-({tens_pattern}\d|2[0-3]){suffix}$'"
    return f"""(try_cast(regexp_extract({name_col}, {pattern}, 1) AS DATE)::TIMESTAMPTZ
        + to_hours(try_cast(regexp_extract({name_col}, {pattern}, 2) AS INT)))"""


def totals_sql(since: str, until: str, total_col: str = "stars") -> str:
    """Build SQL that sums stored stars per repository over ``[since, until)``."""
    return f"""
        SELECT repo_name, sum(count)::BIGINT AS {total_col} FROM hourly_stars
        WHERE hour >= '{since}' AND hour < '{until}' GROUP BY ALL"""


def ranked_sql(subquery: str, score_col: str, n: int, partition_by: str = "") -> str:
    """Build SQL that ranks rows by score and keeps the top ``n``, overall or per partition."""
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""
        SELECT (row_number() OVER ({partition} ORDER BY {score_col} DESC, repo_name))::INT AS rank, *
        FROM ({subquery}) QUALIFY rank <= {n}"""


# All SQL assumes the session time zone is UTC.
DAILY_STARS_SQL = """
    SELECT hour::DATE AS day, repo_name, sum(count)::BIGINT AS stars
    FROM hourly_stars GROUP BY ALL"""

OWNER_AND_NAME_SQL = """
    if(contains(repo_name, '/'), split_part(repo_name, '/', 1), NULL) AS owner,
    if(contains(repo_name, '/'), substr(repo_name, strpos(repo_name, '/') + 1), NULL) AS name"""
