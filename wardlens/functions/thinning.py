"""Douglas-Peucker simplification of a feature's rings, with topology conflict detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlens.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_RESULT_SCHEMA = (
    "rings array<array<array<double>>>, conflicts array<struct<x: double, y: double>>"
)


def simplify_rings(rings: Column, pinned_indices: Column, tolerance: float) -> Column:
    """Simplify closed rings within ``tolerance``, returning a ``(rings, conflicts)`` struct.

    ``rings`` holds the retained ``[x, y]`` positions. A ring's endpoints and the vertices at its
    ``pinned_indices`` are always retained, and the section between two of them simplifies the same
    way in either direction. ``conflicts`` lists the dropped vertices of each simplified edge that
    intersects another edge of the feature or moves to the other side of one of its rings.
    """

    def simplify_batch(features: pa.Array, pinned: pa.Array) -> pa.Array:
        flat_rings = features.flatten()
        pinned = pinned.flatten()
        x, y = (flat_rings.flatten().field(axis).to_numpy() for axis in "xy")
        points = x + 1j * y
        ring_offsets = _offsets(flat_rings)
        feature_offsets = _offsets(features)
        keep_mask = np.zeros(len(x), dtype=bool)
        keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
        keep_mask[
            ring_offsets[:-1].repeat(pinned.value_lengths())
            + pinned.flatten().to_numpy()
        ] = True
        keep_mask = _douglas_peucker(points, keep_mask, tolerance)

        conflicts = []
        for start, end in zip(feature_offsets, feature_offsets[1:]):
            span = slice(ring_offsets[start], ring_offsets[end])
            conflict_points = _find_topology_conflicts(
                points[span],
                keep_mask[span],
                ring_offsets[start : end + 1] - span.start,
            )
            conflicts.append(
                [{"x": point.real, "y": point.imag} for point in conflict_points]
            )
        coordinates = np.column_stack([x[keep_mask], y[keep_mask]]).ravel()
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(coordinates) + 1, 2), coordinates
        )
        for offsets in (
            np.append(0, keep_mask.cumsum())[ring_offsets],
            feature_offsets,
        ):
            nested = pa.ListArray.from_arrays(offsets, nested)
        fields = [nested, pa.array(conflicts, flat_rings.type)]
        return pa.StructArray.from_arrays(fields, ["rings", "conflicts"])

    return arrow_udf(simplify_batch, _RESULT_SCHEMA)(rings, pinned_indices)


def _offsets(list_array: pa.ListArray) -> np.ndarray:
    return np.append(0, list_array.value_lengths().to_numpy().cumsum())


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Split each section between kept points at its farthest point until all are within tolerance.

    Points are complex numbers. Section endpoints are sorted to make the result independent of
    direction.
    """
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        kept_indices = np.flatnonzero(keep_mask)
        section_ids = np.searchsorted(kept_indices, candidates)
        start, end = np.sort(
            [points[kept_indices[section_ids - 1]], points[kept_indices[section_ids]]],
            axis=0,
        )
        chord = end - start
        offset = points[candidates] - start
        length_sq = chord.real**2 + chord.imag**2
        projection = (offset.real * chord.real + offset.imag * chord.imag) / np.where(
            length_sq, length_sq, 1
        )
        distance = np.abs(offset - projection.clip(0, 1) * chord)
        max_distance = np.zeros(len(kept_indices))
        np.fmax.at(max_distance, section_ids, distance)
        needs_split = max_distance[section_ids] > tolerance
        keep_mask[candidates] = needs_split & (distance == max_distance[section_ids])
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask


def _find_topology_conflicts(
    points: np.ndarray, keep_mask: np.ndarray, ring_offsets: np.ndarray
) -> np.ndarray:
    """Return the dropped points of the simplified edges that change one feature's topology."""
    if keep_mask.all():
        return points[:0]
    kept_indices = np.flatnonzero(keep_mask)
    edge_ids = keep_mask.cumsum() - 1
    edges = np.flatnonzero(~np.isin(kept_indices + 1, ring_offsets))
    edge_starts = points[kept_indices[edges]]
    edge_ends = points[kept_indices[edges + 1]]
    has_conflict = np.zeros(len(kept_indices), dtype=bool)
    has_conflict[edges] = _find_intersecting_edges(edge_starts, edge_ends)

    # Even-odd rule: a ring lies between a simplified edge and the section it replaces if a ray cast
    # from the ring crosses the two an odd number of times in total.
    for start, end in zip(ring_offsets, ring_offsets[1:]):
        ray_origin = (points[start] + points[kept_indices[edge_ids[start] + 1]]) / 2
        crossings = np.bincount(
            edge_ids[:-1],
            _ray_crossings(ray_origin, points[:-1], points[1:]),
            len(kept_indices),
        )
        crossings[edges] += _ray_crossings(ray_origin, edge_starts, edge_ends)
        crossings[edge_ids[start] : edge_ids[end - 1]] = 0
        has_conflict |= crossings % 2 == 1
    return points[~keep_mask & has_conflict[edge_ids]]


def _find_intersecting_edges(
    edge_starts: np.ndarray, edge_ends: np.ndarray
) -> np.ndarray:
    """Flag edges that intersect another without sharing an endpoint, using a west-to-east sweep."""
    west, east = np.sort([edge_starts, edge_ends], axis=0)
    order = np.argsort(west)
    has_intersection = np.zeros(len(edge_starts), dtype=bool)
    west, east = west[order], east[order]
    overlap_end = np.searchsorted(west, east, "right")
    active, step = np.arange(len(order)), 1
    while len(active := active[active + step < overlap_end[active]]):
        a = west[active]
        b = east[active]
        c = west[active + step]
        d = east[active + step]
        intersects = (_orientation(a, b, c) * _orientation(a, b, d) <= 0) & (
            _orientation(c, d, a) * _orientation(c, d, b) <= 0
        )
        hits = active[intersects & (a != c) & (a != d) & (b != c) & (b != d)]
        has_intersection[order[hits]] = has_intersection[order[hits + step]] = True
        step += 1
    return has_intersection


def _ray_crossings(
    point: complex, edge_starts: np.ndarray, edge_ends: np.ndarray
) -> np.ndarray:
    """Flag the edges crossed by a ray cast north from the point."""
    west, east = np.sort([edge_starts, edge_ends], axis=0)
    return (
        (west.real <= point.real)
        & (point.real < east.real)
        & (_orientation(west, east, point) < 0)
    )


def _orientation(
    start: np.ndarray, end: np.ndarray, point: np.ndarray | complex
) -> np.ndarray:
    """Return 1 if the point is left of the line from start to end, -1 if right, 0 if collinear."""
    return np.sign((np.conj(end - start) * (point - start)).imag)
