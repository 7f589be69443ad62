"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import settings
from wardlens.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            QUERIES[query_name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_to_a_single_pruned_scan(plan_of):
    (scan,) = re.findall(
        "FileScan.*observations.parquet.*", plan_of("staffing_by_state")
    )
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in ("In(table_code", "EqualTo(year,2023)", "EqualTo(dimension_1"):
        assert predicate in pushed_filters
    assert "statistic" not in read_schema and "value_flag" not in read_schema


def test_salting_preserves_column_pruning(plan_of, as_large):
    plan = plan_of("lookup_population")
    assert "_salt" in plan
    assert "struct<id:bigint,region:string,unit:string,value:double>" in plan


@pytest.mark.parametrize(
    "name", ["period_endpoints", "duplicate_cells", "reconcile_breakdowns"]
)
def test_partial_aggregation_runs_before_first_shuffle(plan_of, either_size, name):
    assert "partial_max" in plan_of(name).rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    [
        "parse_values",
        "indicator_coverage",
        "audit_sample",
        "summary_lines",
        "label_point",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_of(name))


def test_audit_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("audit_sample"))
