"""Helpers shared by the tests."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.clock import utc
from starwake.sources.tables import SCHEMAS
from starwake.sources.versioned import VersionedTable

# Disable automatic broadcast joins and avoid truncating metadata in query plans.
NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


def get_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL or named schema. Timestamps may be UTC strings."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    arrow_schema = to_arrow_schema(spark_schema)
    records = [
        {
            field.name: (
                utc(value) if value and pa.types.is_timestamp(field.type) else value
            )
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_duckdb_sql(
    data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> int:
    """Assert column names, types and rows match exactly, ignoring order; return the row count."""
    actual = actual_df.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert [field.type for field in actual.schema] == [
        field.type for field in expected.schema
    ]
    actual_rows = Counter(collect_rows(actual))
    expected_rows = Counter(collect_rows(expected))
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
    return actual.num_rows


@contextmanager
def stopped_before_commit(target: VersionedTable) -> Iterator[None]:
    """Inject and expect a commit failure after data files are written but before the manifest."""
    with mock.patch.object(target, "commit", side_effect=OSError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            yield
