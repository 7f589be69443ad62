"""In-memory array kernels. Each processes one bucket of groups that fits in a single task."""

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# The conjugate gradient solver stops once the squared residual has shrunk by this factor.
RESIDUAL_REDUCTION_TOLERANCE = 1e-24


def _dense_ids(*columns: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by the given columns."""
    ids = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        ids = np.unique(ids * (len(ids) + 1) + ranks, return_inverse=True)[1]
    return ids


def _index_edges(
    edges: pa.Table, dst_labels: pa.ChunkedArray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a node table sorted by label, and each edge's source and destination index in it."""
    graphs = pa.chunked_array(edges["graph"].chunks * 2)
    endpoints = pa.chunked_array(edges["node"].chunks + dst_labels.chunks)
    src, dst = np.split(_dense_ids(graphs, endpoints), 2)
    return edges.take(np.unique(src, return_index=True)[1]), src, dst


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def components(edges: pa.Table) -> pa.Table:
    """Compute ``graphs.connected_components`` for one bucket of graphs."""
    nodes, src, dst = _index_edges(edges, edges["neighbour"])
    component_ids = nodes["node"].take(_find_component_roots(len(nodes), src, dst))
    return nodes.select(["graph", "node"]).append_column("component", component_ids)


def nearest_sources(edges: pa.Table) -> pa.Table:
    """Compute ``graphs.nearest_sources`` for one bucket of graphs using breadth-first search."""
    nodes, src, dst = _index_edges(edges, edges["neighbour"])
    neighbours = dst[np.argsort(src)].tolist()
    offsets = [0, *np.bincount(src).cumsum().tolist()]

    # Sources are enqueued in label order, so ties go to the smallest label.
    queue = deque(np.flatnonzero(nodes["is_source"].to_numpy()).tolist())
    visited = {source: (0, source) for source in queue}
    while queue:
        node = queue.popleft()
        hops, source = visited[node]
        for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
            if neighbour not in visited:
                visited[neighbour] = (hops + 1, source)
                queue.append(neighbour)

    hops, sources = np.array(list(visited.values()), dtype=np.int32).reshape(-1, 2).T
    reachable = nodes.select(["graph", "node"]).take(
        np.fromiter(visited, dtype=np.int64)
    )
    return reachable.append_column("hops", pa.array(hops)).append_column(
        "source", nodes["node"].take(sources)
    )


def harmonic_values(edges: pa.Table) -> pa.Table:
    """Compute ``graphs.harmonic_values`` for one bucket of graphs or connected components."""
    is_known = pc.is_valid(edges["known"])
    unknown_or_self = pc.if_else(is_known, edges["node"], edges["neighbour"])
    nodes, src, dst = _index_edges(edges, unknown_or_self)
    size = len(nodes)
    is_boundary = is_known.to_numpy()
    boundary_values = edges["known"].to_numpy()[is_boundary]
    roots = _find_component_roots(size, src, dst)
    degree = np.bincount(src)

    def component_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bincount(roots, left * right, size)[roots]

    # Jacobi-preconditioned conjugate gradient, with separate step sizes per connected component.
    estimate = np.zeros(size)
    residual = np.bincount(src[is_boundary], boundary_values, size)
    direction = residual / degree
    error = component_dot(residual, direction)
    tolerance = error * RESIDUAL_REDUCTION_TOLERANCE
    while (active := error > tolerance).any():
        matvec = degree * direction - np.bincount(
            src[~is_boundary], direction[dst[~is_boundary]], size
        )
        alpha = np.divide(
            error, component_dot(direction, matvec), out=np.zeros(size), where=active
        )
        estimate = estimate + alpha * direction
        residual = residual - alpha * matvec
        previous_error = error
        error = component_dot(residual, residual / degree)
        beta = np.divide(error, previous_error, out=np.zeros(size), where=active)
        direction = residual / degree + beta * direction

    lower = np.full(size, np.inf)
    upper = np.full(size, -np.inf)
    np.minimum.at(lower, roots[src[is_boundary]], boundary_values)
    np.maximum.at(upper, roots[src[is_boundary]], boundary_values)
    clipped = pa.array(
        estimate.clip(lower[roots], upper[roots]), mask=np.isinf(lower[roots])
    )
    return nodes.select(["graph", "node"]).append_column("estimate", clipped)


def raked(cells: pa.Table, by: Sequence[str], sweeps: int) -> pa.Table:
    """Compute ``raking.rake`` for one bucket of tables."""
    table_ids = pa.chunked_array([_dense_ids(*cells.select(by).columns)])
    margins = [
        (_dense_ids(table_ids, cells[axis]), cells[f"{axis}_target"].to_numpy())
        for axis in ("row", "column")
    ]
    estimate = cells["start"].to_numpy()
    for margin_ids, target in margins * sweeps:
        estimate = estimate / np.bincount(margin_ids, estimate)[margin_ids] * target
    return cells.select([*by, "row", "column", "start"]).append_column(
        "estimate", pa.array(estimate)
    )
