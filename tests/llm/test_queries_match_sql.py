import pytest

from starwake.llm import queries
from starwake.llm.tables import SCHEMAS
from tests.support import assert_same_rows, get_data_dir, run_duckdb_sql


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "url_verdicts"])
def test_query_matches_reference_sql(spark, name):
    data_dir = get_data_dir("sf0.01")
    sql = getattr(queries, f"{name.upper()}_SQL")
    result = getattr(queries, name)(spark, data_dir)
    assert assert_same_rows(result, run_duckdb_sql(data_dir, sql, SCHEMAS)) > 0
