"""Compare each Spark query with its reference SQL statement, if any, run in DuckDB."""

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_tables_equal, run_sql, settings
from wardlens.catalog import all_queries, sql_statements
from wardlens.runtime.scratch import scratch_scope
from wardlens.runtime.sizing import SOLVER_ROWS

QUERIES = all_queries()
STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    with scratch_scope():
        assert_tables_equal(
            QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
        )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    # A linear fit on values from 0 to 1e7 loses 7 of a double's 16 digits to cancellation.
    tolerance = 1e-7 if name == "series_forecast" else 1e-9
    with scratch_scope():
        assert_tables_equal(
            QUERIES[name](spark, odd_dir), run_sql(STATEMENTS[name], odd_dir), tolerance
        )


@pytest.mark.parametrize(
    "name",
    ["undersupplied_clusters", "hops_to_icu_supply", "fill_map_gaps", "rake_ward_beds"],
)
def test_iterative_queries_match_between_in_task_and_join_based_solvers(
    spark, data_dir, name
):
    with scratch_scope():
        in_task_result = QUERIES[name](spark, data_dir).toArrow()
        with settings(spark, {SOLVER_ROWS.setting: "3"}):
            assert_tables_equal(QUERIES[name](spark, data_dir), in_task_result)
