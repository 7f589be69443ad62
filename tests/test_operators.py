"""Join, grouping and row numbering tests: correctness on small and large plans, and data skew."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from tests.support import settings, collect_sorted_tuples
from wardlens.operators import groups
from wardlens.operators.constraints import ConstraintError, Constraints
from wardlens.operators.groups import group_rows, group_rows_by_member_counts
from wardlens.operators.joins import detect_hot_keys, lookup
from wardlens.operators.numbering import number_rows_in_blocks, with_row_number
from wardlens.runtime import sizing
from wardlens.sources.tables import local_table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("left", False, [(1, "A"), (2, "A"), (3, None), (4, None)]),
        ("inner", True, [(1, "A"), (2, "A"), (4, "none")]),
        ("left_semi", False, [(1,), (2,)]),
        ("left_anti", True, [(3,)]),
    ],
)
def test_lookup(spark, either_size, how, nulls_match, expected):
    fact_df = local_table(
        spark, [(1, "a"), (2, "a"), (3, ""), (4, None)], "n int, key string"
    )
    dim_df = local_table(
        spark, [("a", "A"), ("c", "C"), (None, "none")], "key string, v string"
    )
    joined_df = lookup(fact_df, dim_df, ["key"], how, nulls_match=nulls_match)
    assert collect_sorted_tuples(joined_df.drop("key")) == expected


def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark, as_large):
    fact_df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 4 = 0, id, -1) AS key")
    dim_df = spark.range(-1, 8000).selectExpr("id AS key", "id * 2 AS twice")
    with settings(spark, NO_COALESCE_SETTINGS):
        joined_df = lookup(fact_df, dim_df, ["key"]).select(
            spark_partition_id(), "twice"
        )
        partition_sizes = Counter(row[0] for row in joined_df.collect())
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 6000


def test_lookup_broadcasts_only_below_size_threshold(spark, as_large):
    fact_df = spark.range(100)
    dim_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS wide")
    for threshold, expect_broadcast in (("200000", True), ("50000", False)):
        with settings(spark, {sizing.BROADCAST_BYTES.setting: threshold}):
            plan = (
                lookup(fact_df, dim_df, ["id"])
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_uniform_distribution_has_no_hot_keys(spark):
    fact_df = spark.range(0, 123_457, 1, 4)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "8000", sizing.GROUP_ROWS.setting: "3"}
    ):
        assert detect_hot_keys(fact_df, ["id"]) is None


def test_lookup_broadcasts_only_hot_keys_of_large_dimension(spark, as_large):
    fact_df = spark.range(8000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
    dim_df = spark.range(-1, 4000).selectExpr("id AS key", "id * 2 AS twice")
    with settings(spark, {sizing.BROADCAST_BYTES.setting: "1000"}):
        joined_df = lookup(fact_df, dim_df, ["key"])
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan and "SortMergeJoin" in plan and "_salt" not in plan
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        fact_df.join(dim_df, "key", "left")
    )


def test_rows_are_materialized_only_if_member_count_exceeds_limit(
    spark, as_large, monkeypatch
):
    df = spark.range(12).selectExpr("id", "id % 4 AS even", "least(id, 1) AS skewed")
    assert (
        group_rows_by_member_counts(
            df, ["skewed", "even"], df.select("skewed")
        ).oversized
        is None
    )
    assert (
        group_rows_by_member_counts(
            df, ["skewed"], df.select("skewed")
        ).oversized.count()
        == 11
    )
    monkeypatch.delattr(groups, "materialize")
    assert (
        group_rows_by_member_counts(df, ["even", "skewed"], df.select("even")).fitting
        is df
    )


def test_block_numbering_distributes_hot_key_across_partitions(spark, either_size):
    df = spark.range(100_000).selectExpr(
        "if(id < 9, NULL, 'hot') AS sheet", "id * 3 AS line"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered = number_rows_in_blocks(df, ["sheet", "line"], "n", counted=["sheet"])
        checks_df = numbered.rows.selectExpr(
            "n = line / 3 + 1", "spark_partition_id()"
        ).distinct()
        is_correct, partition_ids = zip(*collect_sorted_tuples(checks_df))
    assert all(is_correct) and len(partition_ids) > 1
    assert (numbered.total, numbered.filled) == (100_000, {"sheet": 99_991})


def test_only_oversized_groups_are_split(spark, as_large):
    df = spark.range(12).selectExpr("id", "id % 4 AS even", "least(id, 1) AS skewed")
    assert group_rows(df, ["even"]).oversized is None
    assert group_rows(df, ["skewed"]).oversized.count() == 11


def test_group_row_limit_applies_to_small_inputs(spark):
    df = spark.range(12).selectExpr("id", "least(id, 1) AS skewed")
    with settings(spark, {sizing.GROUP_ROWS.setting: "3"}):
        assert sizing.is_small_input(df)
        assert group_rows(df, ["skewed"]).oversized.count() == 11


def test_ranking_distributes_hot_group_even_when_all_scores_tie(spark, as_large):
    df = spark.range(8000).selectExpr("id", "'hot' AS key", "0d AS score")
    with settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = group_rows(df, ["key"]).with_place(["score", "id"]).rows
        rows = ranked_df.select(
            "id", "place", spark_partition_id().alias("task")
        ).collect()
    assert all(row.place == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) > 1


def test_group_columns_match_brute_force(spark, either_size):
    rng = random.Random(2)
    keys = ["hot"] * 120 + [None] * 31 + ["pair"] * 2 + ["lone"]
    values = [float(rng.choice([0, 0, rng.randint(-9, 99)])) for _ in keys]
    rows = list(zip(keys, values, range(len(keys))))
    order_by = [desc("score"), "n"]
    result = (
        group_rows(local_table(spark, rows, "key string, score double, n int"), ["key"])
        .with_place(order_by)
        .with_running_sum(order_by, "score", "so_far")
        .with_next("place", "n", "next_n")
        .with_median("score", "median")
        .with_stats(size=count("*"))
    )
    expected = []
    for key in set(keys):
        sorted_group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        _, scores, row_ids = zip(*sorted_group)
        stats = statistics.median(scores), len(row_ids)
        window_rows = zip(
            row_ids,
            range(1, len(row_ids) + 1),
            accumulate(scores),
            [*row_ids[1:], None],
        )
        expected += [(*window_row, *stats) for window_row in window_rows]
    assert collect_sorted_tuples(result.rows.drop("key", "score")) == sorted(expected)


@pytest.mark.parametrize("size", [0, 2, 1000])
def test_row_numbers_are_contiguous_across_range_partitions(spark, size):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_row_number(
            spark.range(size).repartition(3), [desc("id")], "number"
        )
    assert collect_sorted_tuples(numbered_df) == [(n, size - n) for n in range(size)]


def test_results_are_unchanged_after_shuffle_output_loss(spark, as_large):
    df = spark.range(0, 3000, 1, 6).selectExpr("id", "least(id % 7, 2) AS key")
    grouped = group_rows(with_row_number(df, [desc("id")], "number"), ["key"])
    result_df = grouped.with_place(["number"]).with_stats(size=count("*")).rows
    expected = collect_sorted_tuples(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_tuples(result_df) == expected


def test_constraints(spark):
    constraints = Constraints("t", required=("key", "text"), unique=("key",))
    rows = [(1, ""), (1, "b"), (1, None), (None, "c"), (None, "d"), (2, "e")]
    invalid_df = local_table(spark, rows, "key int, text string")
    assert collect_sorted_tuples(
        constraints.report(invalid_df),
        "rule",
        "column_name",
        "checked_rows",
        "violations",
    ) == [
        ("not_null", "key", 6, 2),
        ("not_null", "text", 6, 1),
        ("unique", "key", 6, 2),
    ]
    assert Counter(
        collect_sorted_tuples(
            constraints.offending_rows(invalid_df), "rule", "column_name"
        )
    ) == {
        ("not_null", "key"): 2,
        ("not_null", "text"): 1,
        ("unique", "key"): 3,
    }
    with pytest.raises(ConstraintError, match="t.key breaks unique in 2 rows"):
        constraints.enforce(invalid_df)
    assert (
        collect_sorted_tuples(constraints.report(invalid_df.limit(0)), "passed")
        == [(True,)] * 3
    )
