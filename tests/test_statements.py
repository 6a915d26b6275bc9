"""Tests that each query with a SQL equivalent returns the same columns, types and rows as that SQL."""

import pytest

from tallyhouse.queries import named_queries
from tallyhouse.queries.statements import has_sql_statement, build_sql_statement
from tests.support.spark import (
    MANY_PARTITIONS,
    configured,
    get_physical_plan,
    run_checks_concurrently,
)
from tests.support.tables import assert_df_equal, run_duckdb_sql, write_tables

SQL_QUERY_NAMES = [name for name in named_queries() if has_sql_statement(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare each selected query with DuckDB on one dataset and return the completed futures."""
    dataset_name = request.param
    data_dir = request.getfixturevalue(request.param)

    def check_query(name):
        expected = run_duckdb_sql(data_dir, build_sql_statement(name))
        assert expected.num_rows > 0 or dataset_name == "empty_dir"
        result_df = named_queries()[name](spark, data_dir)
        assert_df_equal(result_df, expected)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    with configured(spark, MANY_PARTITIONS if dataset_name == "messy_dir" else {}):
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_statement(comparisons, name):
    comparisons[name].result()
