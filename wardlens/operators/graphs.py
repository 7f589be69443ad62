"""Algorithms over many undirected graphs stored in a single edge table.

An edge table has the columns ``graph`` (bigint), ``node`` and ``neighbour`` (strings), and lists
each edge once in each direction. Graphs that fit in one task are solved in memory; larger ones use
iterative joins, with the state checkpointed to shared storage after every iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull

from wardlens.operators import kernels
from wardlens.operators.iterative import solve_groups
from wardlens.operators.joins import detect_hot_keys, lookup, salted_join
from wardlens.runtime.scratch import IterationScratch, materialize

NODE = ("graph", "node")
AREA = ("graph", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, the smallest node label reachable from it."""
    return solve_groups(
        edges,
        ["graph"],
        "graph bigint, node string, component string",
        in_task=kernels.components,
        with_joins=components_by_stars,
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each node that can reach one.

    Ties between equidistant sources are broken by the smallest label.
    """

    def solve(df: DataFrame, by: tuple[str, ...], with_joins) -> DataFrame:
        schema = "graph bigint, node string, hops int, source string"
        kernel = kernels.nearest_sources
        return solve_groups(df, by, schema, in_task=kernel, with_joins=with_joins)

    def solve_by_component(oversized_df: DataFrame) -> DataFrame:
        components_df = components_by_stars(oversized_df.drop("is_source"))
        return solve(lookup(oversized_df, components_df, NODE), AREA, _multi_source_bfs)

    flagged_df = lookup(
        edges, sources.select(*NODE, lit(True).alias("is_source")), NODE
    )
    return solve(
        flagged_df.na.fill({"is_source": False}), ("graph",), solve_by_component
    )


def harmonic_values(edges: DataFrame) -> DataFrame:
    """Compute an ``estimate`` for each unknown node that equals the mean of its neighbours.

    ``edges`` holds the outgoing edges of unknown nodes, with the neighbour's value in ``known``,
    or null if the neighbour is also unknown. A component with no known neighbour stays null.
    """

    def solve(df: DataFrame, by: tuple[str, ...], with_joins) -> DataFrame:
        schema = "graph bigint, node string, estimate double"
        kernel = kernels.harmonic_values
        return solve_groups(df, by, schema, in_task=kernel, with_joins=with_joins)

    def solve_by_component(oversized_df: DataFrame) -> DataFrame:
        components_df = connected_components(
            oversized_df.filter("known IS NULL").drop("known")
        )
        labelled_df = lookup(oversized_df, components_df, NODE).withColumn(
            "component", coalesce("component", "node")
        )
        return solve(labelled_df, AREA, _solve_conjugate_gradient)

    return solve(edges, ("graph",), solve_by_component)


def components_by_stars(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` using only joins, for nodes of any orderable type.

    The edges are rewired until each component is a star around its smallest node. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a long path converges in a logarithmic number of iterations.
    """
    scratch = IterationScratch()
    star_edges = edges.filter("neighbour < node")
    while not _is_star_forest(star_edges):
        with scratch.step():
            star_edges = _small_star(_large_star(star_edges))
    nodes_df = edges.select(*NODE).distinct().join(star_edges, list(NODE), "left")
    return nodes_df.select(*NODE, coalesce("neighbour", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges are directed from the larger node to the smaller one.
    """
    reversed_df = lookup(_reverse_edges(edges), _min_neighbours(edges), NODE)
    rewired_df = reversed_df.selectExpr(
        "graph", "neighbour", "coalesce(smallest, node)"
    )
    return materialize(rewired_df.toDF(*NODE, "neighbour").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = lookup(edges, _min_neighbours(edges), NODE)
    rewired_df = with_min_df.selectExpr(
        "graph", "if(neighbour = smallest, node, neighbour)", "smallest"
    )
    return materialize(rewired_df.toDF(*NODE, "neighbour").distinct())


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("graph", "neighbour AS node", "node AS neighbour")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*NODE).agg(F.min("neighbour").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = edges.unionByName(_reverse_edges(edges)).groupBy(*NODE)
    degrees_df = edges_by_node.agg(
        count("*").alias("links"), expr("bool_or(neighbour < node) AS is_leaf")
    )
    return degrees_df.filter("is_leaf AND links > 1").isEmpty()


def _multi_source_bfs(edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, with one join and one materialization per level.

    The state shrinks as the search proceeds. Once a node is reached, its edges are labelled with
    its ``source``, propagate it at the next level, and then collapse into one row for the node.
    """
    is_hot_key = detect_hot_keys(edges, NODE)
    scratch = IterationScratch()
    level = 0
    state = edges.selectExpr(
        *NODE,
        "neighbour",
        "if(is_source, 0, NULL) AS hops",
        "if(is_source, node, NULL) AS source",
    )
    while not (frontier_df := state.filter(col("hops") == level)).isEmpty():
        level += 1
        reached_df = frontier_df.groupBy("graph", col("neighbour").alias("node")).agg(
            lit(level).alias("hops"), F.min("source").alias("source")
        )
        unvisited_df = state.filter("hops IS NULL").select(*NODE, "neighbour")
        settled_df = state.filter("neighbour IS NULL").drop("neighbour")
        visited_df = settled_df.union(frontier_df.drop("neighbour").distinct())
        with scratch.step():
            updated_df = salted_join(unvisited_df, reached_df, NODE, "left", is_hot_key)
            state = materialize(
                updated_df.unionByName(visited_df, allowMissingColumns=True)
            )
    return state.filter("hops IS NOT NULL").drop("neighbour")


def _solve_conjugate_gradient(edges: DataFrame) -> DataFrame:
    """Solve the ``harmonic_values`` system by conjugate gradient, with one edge join per iteration.

    The iteration count is linear in a component's diameter; repeated averaging would be quadratic.
    """
    interior_edges = materialize(
        edges.filter("known IS NULL").select(*NODE, "neighbour")
    )
    is_hot_key = detect_hot_keys(interior_edges, NODE)
    bounds_df = edges.groupBy(*AREA).agg(
        F.min("known").alias("lowest"),
        F.max("known").alias("highest"),
        expr("coalesce(nullif(max(abs(known)), 0d), 1d) AS scale"),
    )
    sums_df = edges.groupBy(*AREA, "node").agg(
        count("*").alias("degree"), zeroifnull(F.sum("known")).alias("known_sum")
    )
    nodes_df = materialize(lookup(sums_df, bounds_df, AREA))

    # Normalize each component to unit scale so that one convergence threshold suits all of them.
    state = nodes_df.selectExpr(
        *NODE,
        "degree",
        "0d AS estimate",
        "known_sum / scale AS residual",
        "0d AS direction",
    )
    error = previous_error = _total(state, "residual * residual / degree")
    scratch = IterationScratch()
    threshold = error * kernels.RESIDUAL_REDUCTION_TOLERANCE
    while error > threshold:
        direction = expr("residual / degree") + error / previous_error * col(
            "direction"
        )
        with scratch.step():
            updated_df = state.withColumn("direction", direction)
            state = materialize(
                _apply_laplacian(updated_df, interior_edges, is_hot_key)
            )
        step_size = error / _total(state, "direction * effect")
        state = state.withColumns(
            {
                "estimate": col("estimate") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("effect"),
            }
        )
        previous_error = error
        error = _total(state, "residual * residual / degree")

    clamped_estimate = "least(greatest(estimate * scale, lowest), highest)"
    return nodes_df.join(state.select(*NODE, "estimate"), list(NODE)).selectExpr(
        *NODE, f"if(lowest IS NULL, NULL, {clamped_estimate}) AS estimate"
    )


def _apply_laplacian(
    state: DataFrame, edges: DataFrame, is_hot_key: Column | None
) -> DataFrame:
    """Multiply the ``direction`` vector by the graph Laplacian and add the result as ``effect``."""
    neighbour_sums_df = (
        salted_join(edges, state.select(*NODE, "direction"), NODE, "inner", is_hot_key)
        .groupBy("graph", col("neighbour").alias("node"))
        .agg(F.sum("direction").alias("pull"))
    )
    product = expr("degree * direction - zeroifnull(pull)")
    return (
        state.join(neighbour_sums_df, list(NODE), "left")
        .withColumn("effect", product)
        .drop("pull")
    )


def _total(df: DataFrame, expression: str) -> float:
    return df.agg(F.sum(expr(expression))).first()[0] or 0.0
