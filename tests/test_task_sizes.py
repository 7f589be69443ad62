"""Tests that large tables are processed in fixed-size tasks without changing the results."""

import re

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests import builders
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_tables_equal, run_sql, settings, collect_sorted_tuples
from wardlens.catalog import all_queries, sql_statement
from wardlens.operators import joins
from wardlens.operators.partitioning import apply_partitioned_by_key
from wardlens.runtime import sizing
from wardlens.sources import outputs
from wardlens.sources.store import Store

QUERIES = all_queries()
TASK_ROWS = 200
SMALL_TASK_SETTINGS = {
    sizing.SMALL_INPUT_BYTES.setting: "0",
    sizing.TASK_ROWS.setting: str(TASK_ROWS),
}
SMALL_BROADCAST_SETTINGS = {
    sizing.BROADCAST_BYTES.setting: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        yield


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def filtered(monkeypatch) -> list[tuple[int, int]]:
    """Record the (passed, rejected) fact row counts for each Bloom filter applied."""
    row_counts = []
    original_split = joins._split_by_bloom_filter

    def split_and_count(*args):
        split_dfs = original_split(*args)
        row_counts.append(tuple(df.count() for df in split_dfs))
        return split_dfs

    monkeypatch.setattr(joins, "_split_by_bloom_filter", split_and_count)
    return row_counts


@pytest.fixture
def saved(monkeypatch) -> dict[str, list[str]]:
    """Record the result of ``get_shuffle_origins`` for each saved table."""
    origins_by_table = {}
    original_writers = outputs.parquet_writers

    def record_shuffle_origins(tables):
        origins_by_table.update(
            {name: get_shuffle_origins(df) for name, df in tables.items()}
        )
        return original_writers(tables)

    monkeypatch.setattr(outputs, "parquet_writers", record_shuffle_origins)
    return origins_by_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_origins(df) -> list[str]:
    """Return the origin of each shuffle exchange in the physical plan."""
    return re.findall(
        r"Exchange \w+partitioning.*\), ([A-Z_]+),", get_executed_plan(df)
    )


def test_task_count_scales_with_row_count(spark):
    for total_rows in (2000, 8000):
        counts_df = apply_partitioned_by_key(
            spark.range(total_rows), ["id"], lambda df: df.groupBy("id").count()
        )
        assert get_shuffle_origins(counts_df) == ["REPARTITION_BY_NUM"]
        partition_sizes = [
            size
            for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == total_rows
            and max(partition_sizes) < 1.5 * TASK_ROWS
        )


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    skewed_df = spark.range(8000).selectExpr("if(id % 4 = 0, id, NULL) AS key")
    input_dfs = []

    def count_by_key(df):
        input_dfs.append(df)
        return df.groupBy("key").count()

    assert collect_sorted_tuples(
        apply_partitioned_by_key(skewed_df, ["key"], count_by_key)
    ) == collect_sorted_tuples(skewed_df.groupBy("key").count())
    repartitioned_df, hot_key_df = input_dfs
    assert repartitioned_df.filter("key IS NULL").isEmpty() and not get_shuffle_origins(
        hot_key_df
    )
    assert hot_key_df.count() < 6000 + TASK_ROWS


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_shuffles_only_facts_passing_bloom_filter(
    spark, filtered, how, nulls_match
):
    fact_df = spark.range(10_000).selectExpr(
        "id", "nullif(id % 5000, 0) AS key", "'a' AS label"
    )
    dimension_df = spark.range(0, 6000, 10).selectExpr(
        "nullif(id, 0) AS key", "'a' AS label", "id v"
    )
    join_args = fact_df, dimension_df, ["key", "label"], how
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        joined_df = joins.sparse_lookup(*join_args, nulls_match=nulls_match)
        assert get_shuffle_origins(joined_df) == ["REPARTITION_BY_NUM"] * 2
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            joins.join_on(*join_args, nulls_match=nulls_match)
        )
    ((passed, rejected),) = filtered
    assert 1000 <= passed < 1400 and passed + rejected == 10_000


def test_store_write_is_balanced_for_single_publisher_and_year(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.load(builders.observations(spark, [{}] * 2400))
    rows_per_file = dict(
        store.observations().groupBy(input_file_name()).count().collect()
    )
    assert (
        sum(rows_per_file.values()) == 2400
        and max(rows_per_file.values()) < 1.5 * TASK_ROWS
    )


def test_alerts_filter_out_unrevised_cells_before_join(spark, odd_dir, filtered):
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        alerts_df = QUERIES["stream_revision_alerts"](spark, odd_dir)
    assert_tables_equal(
        alerts_df, run_sql(sql_statement("stream_revision_alerts"), odd_dir)
    )
    assert filtered and all(passed < rejected for passed, rejected in filtered)


def test_republish_merges_without_joining_unrevised_cells(spark, odd_dir, filtered):
    with settings(
        spark, {sizing.SMALL_INPUT_BYTES.setting: str(sizing.SMALL_INPUT_BYTES.default)}
    ):
        expected = QUERIES["republish_report"](spark, odd_dir).toArrow()
    with settings(spark, {sizing.BROADCAST_BYTES.setting: "10000"}):
        assert_tables_equal(QUERIES["republish_report"](spark, odd_dir), expected)
    assert sum(rejected > 0 for _, rejected in filtered) == 2


GROUPED_QUERIES = (
    "duplicate_cells",
    "index_to_base",
    "series_forecast",
    "series_breaks",
    "value_outliers",
    "year_over_year",
    "series_gap_fill",
    "minmax_scale",
    "median_split",
    "rank_regions",
    "period_endpoints",
    "reconcile_region_totals",
    "reconcile_breakdowns",
    "regional_extremes",
)


@pytest.mark.parametrize("name", GROUPED_QUERIES)
def test_grouped_query_uses_single_repartition(spark, data_dir, odd_dir, name):
    with settings(spark, {sizing.TASK_ROWS.setting: "10000"}):
        assert get_shuffle_origins(QUERIES[name](spark, data_dir)) == [
            "REPARTITION_BY_NUM"
        ]
    # A linear fit over values from 0 to 1e7 loses 7 of a double's 16 digits to cancellation.
    tolerance = 1e-7 if name == "series_forecast" else 1e-9
    assert_tables_equal(
        QUERIES[name](spark, odd_dir), run_sql(sql_statement(name), odd_dir), tolerance
    )


def test_repair_store_deduplicates_with_single_repartition(spark, data_dir, saved):
    with settings(spark, {sizing.TASK_ROWS.setting: "10000"}):
        cleaned_df = QUERIES["repair_store"](spark, data_dir)
    assert_tables_equal(cleaned_df, run_sql(sql_statement("repair_store"), data_dir))
    assert saved["observations.parquet"] == ["REPARTITION_BY_NUM"]


def test_carry_series_uses_single_repartition(spark, data_dir, saved):
    with settings(
        spark, {sizing.SMALL_INPUT_BYTES.setting: str(sizing.SMALL_INPUT_BYTES.default)}
    ):
        expected = QUERIES["carry_series"](spark, data_dir).toArrow()
    limits = {sizing.TASK_ROWS.setting: "10000", sizing.BROADCAST_BYTES.setting: "5000"}
    with settings(spark, limits):
        assert_tables_equal(QUERIES["carry_series"](spark, data_dir), expected)
    assert saved["series"] == ["REPARTITION_BY_NUM"]
