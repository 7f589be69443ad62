"""Test the in-task and join-based graph algorithms and raking against brute-force results."""

import pytest

from tests import brute_force
from tests.support import approx_values, settings, collect_sorted_tuples
from wardlens.operators import graphs
from wardlens.operators.iterative import solve_groups
from wardlens.operators.raking import rake
from wardlens.runtime.sizing import SOLVER_ROWS
from wardlens.sources.tables import local_table

EDGES_SCHEMA = "graph bigint, node string, neighbour string"


def make_bidirectional_edges(paths: dict[int, list[str]]) -> list[tuple]:
    """Build each graph's edges in both directions from paths whose characters are the nodes."""
    edges = [
        (g, *edge)
        for g, graph_paths in paths.items()
        for path in graph_paths
        for edge in zip(path, path[1:])
    ]
    return sorted({*edges, *((graph, b, a) for graph, a, b in edges)})


def test_components_use_smallest_label_by_code_point(spark, either_size):
    edges = make_bidirectional_edges(
        {1: ["kdäqZmbx", "uvwu", "\U0001f3e5\uffee"], 2: ["kq"]}
    )
    actual = collect_sorted_tuples(
        graphs.connected_components(local_table(spark, edges, EDGES_SCHEMA))
    )
    assert actual == sorted(
        [(1, node, "Z") for node in "kdäqZmbx"]
        + [(1, node, "u") for node in "uvw"]
        + [(1, node, "\uffee") for node in "\U0001f3e5\uffee"]
        + [(2, node, "k") for node in "kq"]
    )


def test_nearest_source_breaks_ties_by_label(spark, either_size):
    edges_df = local_table(
        spark,
        make_bidirectional_edges({1: ["zabcy", "bd", "pq"], 2: ["za"]}),
        EDGES_SCHEMA,
    )
    sources_df = local_table(
        spark, [(1, "z"), (1, "y"), (2, "a")], "graph bigint, node string"
    )
    assert collect_sorted_tuples(graphs.nearest_sources(edges_df, sources_df)) == [
        (1, "a", 1, "z"),
        (1, "b", 2, "y"),
        (1, "c", 1, "y"),
        (1, "d", 3, "y"),
        (1, "y", 0, "y"),
        (1, "z", 0, "z"),
        (2, "a", 0, "a"),
        (2, "z", 1, "a"),
    ]


def test_nearest_sources_is_empty_without_sources(spark, either_size):
    edges_df = local_table(spark, make_bidirectional_edges({1: ["abcd"]}), EDGES_SCHEMA)
    assert graphs.nearest_sources(edges_df, edges_df.limit(0)).isEmpty()


def compute_estimates(spark, edges, known_values):
    outgoing_edges = [
        (g, a, b, known_values.get((g, b)))
        for g, a, b in edges
        if (g, a) not in known_values
    ]
    estimates_df = graphs.harmonic_values(
        local_table(spark, outgoing_edges, f"{EDGES_SCHEMA}, known double")
    )
    return {(graph, node): estimate for graph, node, estimate in estimates_df.collect()}


def test_unknown_nodes_are_imputed_with_mean_of_neighbours(spark, either_size):
    edges = make_bidirectional_edges(
        {1: ["AabcB", "ac", "CdeD", "Af", "xyz"], 2: ["Aa"], 3: ["xy"]}
    )
    known_values = {
        (1, "A"): 0.0,
        (1, "B"): 8e9,
        (1, "C"): 0.001,
        (1, "D"): 0.004,
        (2, "A"): -5.0,
    }
    expected = brute_force.solve_harmonic_values(edges, known_values)
    assert expected[1, "x"] is None
    assert compute_estimates(spark, edges, known_values) == approx_values(expected)


def test_harmonic_values_converge_on_long_chain_of_unknown_nodes(spark):
    nodes = [f"{n:04}" for n in range(1001)]
    estimates = compute_estimates(
        spark,
        make_bidirectional_edges({1: [nodes]}),
        {(1, nodes[0]): 0.0, (1, nodes[-1]): 1000.0},
    )
    assert estimates == pytest.approx(
        {(1, node): int(node) for node in nodes[1:-1]}, rel=1e-8
    )


def test_raking_matches_brute_force(spark, either_size):
    row_targets = {"a": 30.0, "b": 80.0}
    column_targets = {"x": 40.0, "y": 50.0, "z": 10.0}
    tables = {
        1: {
            ("a", "x"): 1.0,
            ("a", "y"): 2.0,
            ("b", "x"): 3.0,
            ("b", "y"): 1.0,
            ("b", "z"): 9.0,
        },
        2: {("a", "x"): 5.0},
    }
    cells = [
        (t, r, c, v, row_targets[r], column_targets[c])
        for t in tables
        for (r, c), v in tables[t].items()
    ]
    schema = """t int, row string, column string,
        start double, row_target double, column_target double"""
    raked_cells = rake(local_table(spark, cells, schema), ["t"], sweeps=2).collect()
    assert {cell[:3]: cell.estimate for cell in raked_cells} == pytest.approx(
        {
            (t, *cell): estimate
            for t, initial_values in tables.items()
            for cell, estimate in brute_force.rake_to_margins(
                initial_values, row_targets, column_targets, sweeps=2
            ).items()
        }
    )


def test_solver_row_limit_also_applies_to_small_inputs(spark):
    df = spark.range(12).selectExpr("least(id, 1) AS graph", "'task' AS solver")
    with settings(spark, {SOLVER_ROWS.setting: "3"}):
        result_df = solve_groups(
            df,
            ["graph"],
            "graph bigint, solver string",
            in_task=lambda table: table.select(["graph", "solver"]),
            with_joins=lambda large_groups_df: large_groups_df.selectExpr(
                "graph", "'joins' AS solver"
            ),
        )
    assert set(collect_sorted_tuples(result_df)) == {(0, "task"), (1, "joins")}


def test_bfs_materializes_one_table_per_level(spark, as_large, monkeypatch):
    calls = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )
    monkeypatch.delattr(graphs, "lookup")
    chain_df = local_table(
        spark, make_bidirectional_edges({1: ["abcde"]}), EDGES_SCHEMA
    )
    edges_df = chain_df.selectExpr("*", "node = 'a' AS is_source")
    assert collect_sorted_tuples(graphs._multi_source_bfs(edges_df), "hops") == [
        (hops,) for hops in range(5)
    ]
    assert len(calls) == 5
