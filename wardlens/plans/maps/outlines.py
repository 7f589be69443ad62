"""Outlines, label points and bounds of boundary features, computed from per-row geometry arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlens.functions import geometry
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import with_pushdown_barrier
from wardlens.schemas import FEATURE

EXTENT_COLUMNS = ("x_min", "x_max", "y_min", "y_max", "aspect")

_MARGIN_DEGREES = 0.3


def with_polygons(features: DataFrame) -> DataFrame:
    """Add the parsed ``polygons`` column, null for malformed or non-polygon geometries."""
    parsed = geometry.polygons(col("geometry_type"), col("coordinates"))
    return with_pushdown_barrier(features, "polygons", parsed)


def with_rings(features: DataFrame) -> DataFrame:
    """Add each feature's exterior ``rings``. A feature may have none."""
    rings = geometry.exterior_rings(col("polygons"))
    return with_pushdown_barrier(with_polygons(features), "rings", rings).drop(
        "polygons"
    )


def exterior_vertices(features: DataFrame) -> DataFrame:
    """Return one row per exterior ring vertex, with 1-based ring and vertex indices."""
    rings = with_rings(features).selectExpr(
        *FEATURE, "posexplode(rings) AS (ring_at, ring)"
    )
    vertices = rings.selectExpr(
        *FEATURE, "ring_at", "posexplode(ring) AS (vertex_at, point)"
    )
    return vertices.selectExpr(
        *FEATURE,
        "ring_at + 1 AS ring_index",
        "vertex_at + 1 AS vertex_index",
        "point.*",
    )


def with_label_point(feature_rings: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region's ``code`` and label position, the mean of its largest ring's vertices."""
    with_code = lookup(
        feature_rings, states.selectExpr("region AS name", "code"), ["name"]
    )
    main_ring = expr("if(code IS NULL, NULL, get(rings, ring_index - 1))")
    return (
        with_code.withColumn("ring_index", geometry.largest_ring_index(col("rings")))
        .withColumn("main_ring", main_ring)
        .withColumns(
            {
                f"label_{axis}": geometry.vertex_mean(col("main_ring"), axis)
                for axis in "xy"
            }
        )
    )


def label_points(features: DataFrame, states: DataFrame) -> DataFrame:
    """Return the label point of each feature that matches a known region and has an outline."""
    feature_rings = with_rings(features).filter("size(flatten(rings)) > 0")
    labelled = with_label_point(feature_rings, states).filter("code IS NOT NULL")
    return labelled.selectExpr(
        *FEATURE,
        "code",
        "ring_index",
        "bigint(size(main_ring)) AS vertex_count",
        "label_x",
        "label_y",
    )


def map_extents(feature_rings: DataFrame) -> DataFrame:
    """Compute each publisher's padded bounding box and aspect ratio from ``with_rings`` output."""
    points = feature_rings.selectExpr("publisher_id", "inline(flatten(rings))")
    return points.groupBy("publisher_id").agg(
        (F.min("x") - _MARGIN_DEGREES).alias("x_min"),
        (F.max("x") + _MARGIN_DEGREES).alias("x_max"),
        (F.min("y") - _MARGIN_DEGREES).alias("y_min"),
        (F.max("y") + _MARGIN_DEGREES).alias("y_max"),
        geometry.map_aspect_ratio(F.min("y"), F.max("y")).alias("aspect"),
    )
