"""Topology-preserving boundary simplification for interactive maps.

Simplifying rings independently would keep different vertices of a shared border, creating gaps and
overlaps. To avoid this, junctions are first found across all of a publisher's files and pinned.
Neighbours then share the same arc between two pinned points and simplify it identically. If that
would make a feature's rings intersect, the arc's vertices are also pinned, in all rings using them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, expr, posexplode

from wardlens.functions import geometry
from wardlens.functions.thinning import simplify_rings
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import with_pushdown_barrier
from wardlens.plans.maps.outlines import with_polygons
from wardlens.runtime.scratch import IterationScratch, materialize
from wardlens.schemas import FEATURE

_RING_KEY = (*FEATURE, "polygon_at", "ring_at")
_POINT_KEY = ("publisher_id", "x", "y")


def simplify_boundaries(features: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Simplify each feature's GeoJSON ``coordinates`` and add position counts before and after.

    No dropped vertex lies more than ``tolerance`` degrees from the new outline. All rings, holes
    and islands are kept in order, closed and without elevation, and no new intersections arise
    between a feature's rings. Non-polygon features pass through unchanged.
    """
    features = materialize(features.drop("feature"))
    all_rings = materialize(_open_rings(features))
    rings = all_rings.filter("size(ring) > 0")
    scratch = IterationScratch()
    pinned_points = _find_pinned_points(rings)
    while True:
        with scratch.step():
            pinned_points = materialize(pinned_points)
            simplified = materialize(
                _simplify_features(rings, pinned_points, tolerance)
            )
        conflicts = simplified.selectExpr("publisher_id", "inline(conflicts)")
        if conflicts.isEmpty():
            break
        pinned_points = pinned_points.union(conflicts)

    simplified_rings = simplified.selectExpr(
        *FEATURE, "inline(arrays_zip(polygon_at, ring_at, rings))"
    )
    empty_rings = all_rings.filter("size(ring) = 0").select(*_RING_KEY, array())
    geometries = (
        simplified_rings.union(empty_rings)
        .toDF(*_RING_KEY, "ring")
        .repartition(*FEATURE)
        .groupBy(*FEATURE, "polygon_at")
        .agg(expr("sort_array(collect_list(struct(ring_at, ring))).ring AS polygon"))
        .groupBy(*FEATURE)
        .agg(
            expr(
                "sort_array(collect_list(struct(polygon_at, polygon))).polygon AS polygons"
            )
        )
    )
    simplified_json = expr(
        "if(geometry_type = 'Polygon', to_json(polygons[0]), to_json(polygons))"
    )
    positions_before = geometry.position_count(col("coordinates"))
    return (
        features.join(geometries, list(FEATURE), "left")
        .withColumns(
            {
                "positions_before": positions_before,
                "coordinates": coalesce(simplified_json, "coordinates"),
            }
        )
        .selectExpr(
            *features.columns,
            "positions_before",
            "coalesce(array_size(flatten(flatten(polygons))), positions_before) AS positions_after",
        )
    )


def _simplify_features(
    rings: DataFrame, pinned_points: DataFrame, tolerance: float
) -> DataFrame:
    """Return each feature's simplified ``rings``, their indices, and ``conflicts`` to pin next."""
    vertices = rings.selectExpr(
        *_RING_KEY, "publisher_id", "posexplode(ring) AS (vertex_at, point)"
    )
    pinned_indices = (
        lookup(vertices.select("*", "point.*"), pinned_points, _POINT_KEY, "left_semi")
        .groupBy(*_RING_KEY)
        .agg(collect_list("vertex_at").alias("pins"))
    )
    ring_struct = expr(
        "struct(polygon_at, ring_at, array_append(ring, ring[0]) AS closed, pins)"
    )
    by_feature = rings.join(pinned_indices, list(_RING_KEY)).groupBy(
        *FEATURE, "publisher_id"
    )
    return (
        by_feature.agg(collect_list(ring_struct).alias("parts"))
        .withColumn(
            "thin", simplify_rings(col("parts.closed"), col("parts.pins"), tolerance)
        )
        .select(*FEATURE, "publisher_id", "parts.polygon_at", "parts.ring_at", "thin.*")
    )


def _open_rings(features: DataFrame) -> DataFrame:
    """Return one row per ring, without its closing point or consecutive duplicate points."""
    exploded_polygons = posexplode(geometry.valid_polygons(col("polygons"))).alias(
        "polygon_at", "polygon"
    )
    raw_rings = (
        with_polygons(features)
        .select(*FEATURE, "publisher_id", exploded_polygons)
        .selectExpr("*", "posexplode(polygon) AS (ring_at, positions)")
    )
    deduplicate_expr = (
        "filter(given, (point, i) -> point != given[(i + 1) % size(given)])"
    )
    parsed_rings = with_pushdown_barrier(
        raw_rings, "given", geometry.positions_to_ring(col("positions"))
    )
    return parsed_rings.withColumn("ring", expr(deduplicate_expr)).selectExpr(
        *_RING_KEY,
        "publisher_id",
        "if(size(ring) = 0, slice(given, 1, 1), ring) AS ring",
    )


def _find_pinned_points(rings: DataFrame) -> DataFrame:
    """Find the junction points, plus three anchor points per ring that stop it collapsing."""
    distance = "hypot(p.x - ring[0].x, p.y - ring[0].y)"
    with_farthest = with_pushdown_barrier(
        rings, "far", _highest_scoring_point(distance)
    )
    area = "abs((far.x - p.x) * (ring[0].y - p.y) - (far.y - p.y) * (ring[0].x - p.x))"
    vertices = (
        with_pushdown_barrier(with_farthest, "wide", _highest_scoring_point(area))
        .selectExpr("*", "posexplode(ring) AS (i, point)")
        .selectExpr(
            "publisher_id",
            "point.*",
            "i = 0 OR point = far OR point = wide AS spans",
            "ring[pmod(i - 1, size(ring))] AS behind",
            "ring[pmod(i + 1, size(ring))] AS ahead",
        )
        .withColumn(
            "course", expr("xxhash64(least(behind, ahead), greatest(behind, ahead))")
        )
    )
    is_pinned = expr("bool_or(spans) OR min(course) != max(course) AS pinned")
    return vertices.groupBy(*_POINT_KEY).agg(is_pinned).filter("pinned").drop("pinned")


def _highest_scoring_point(score_expr: str) -> Column:
    """Return the ring's point ``p`` that maximises the SQL expression ``score_expr``."""
    return expr(
        f"array_max(transform(ring, p -> struct({score_expr} AS score, p AS point))).point"
    )
