"""Array expressions for GeoJSON coordinates. A ring is an ``array<struct<x, y>>`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    concat,
    cos,
    flatten,
    forall,
    from_json,
    greatest,
    least,
    lit,
    radians,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

_MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
_NUMERIC_ARRAY_PATTERN = r"\A[-+0-9.eE,\[\]\s]*+\z"
_POSITION_PATTERN = r"\[\s*+[-0-9][-+0-9.eE,\s]*+\]"
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# A degree of longitude approaches zero length near the poles, so cap the aspect ratio at 10.
_MIN_COSINE = 0.1


def position_count(coordinates: Column) -> Column:
    """Count the positions in a coordinates JSON string, at any nesting depth."""
    without_strings = regexp_replace(coordinates, _QUOTED_STRING_PATTERN, "null")
    return zeroifnull(regexp_count(without_strings, lit(_POSITION_PATTERN))).cast(
        "long"
    )


def polygons(geometry_type: Column, coordinates: Column) -> Column:
    """Parse Polygon or MultiPolygon coordinates into a MultiPolygon array of raw positions.

    Returns null for other geometry types and for coordinates whose nesting does not match the type.
    """
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    return from_json(
        when(coordinates.rlike(_NUMERIC_ARRAY_PATTERN), multipolygon_json),
        _MULTIPOLYGON_TYPE,
    )


def valid_polygons(multipolygon: Column) -> Column:
    """Return the non-empty polygons; null if any position, even in a hole, is missing x or y."""
    all_have_xy = forall(
        flatten(flatten(multipolygon)), lambda position: size(position) >= 2
    )
    return when(all_have_xy, F.filter(multipolygon, lambda polygon: size(polygon) > 0))


def positions_to_ring(positions: Column) -> Column:
    """Convert raw positions to ``(x, y)`` structs, dropping any elevation."""
    return transform(
        positions, lambda pos: struct(pos[0].alias("x"), pos[1].alias("y"))
    )


def exterior_rings(multipolygon: Column) -> Column:
    """Return the exterior ring of each valid polygon, vertices unchanged. Holes are dropped."""
    return coalesce(
        transform(
            valid_polygons(multipolygon), lambda polygon: positions_to_ring(polygon[0])
        ),
        array(),
    )


def largest_ring_index(rings: Column) -> Column:
    """Return the 1-based index of the first ring with the most vertices; null if there is none."""
    sizes = transform(rings, array_size)
    return array_position(sizes, array_max(sizes)).cast("int")


def vertex_mean(ring: Column, axis: str) -> Column:
    """Return the unweighted mean of a ring's ``x`` or ``y``, including any closing vertex."""
    total = aggregate(ring[axis], lit(0.0), lambda acc, value: acc + value)
    return try_divide(total, array_size(ring))


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as sorted ``(low, high)`` vertex pairs, including last to first."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % size(ring)]
        return struct(
            least(vertex, next_vertex).alias("low"),
            greatest(vertex, next_vertex).alias("high"),
        )

    return transform(ring, build_edge)


def map_aspect_ratio(south: Column, north: Column) -> Column:
    """Return the height-to-width ratio of a degree that preserves shapes between two latitudes."""
    cosine = F.abs(cos(radians((south + north) / 2)))
    return when(cosine.isNotNull(), 1 / greatest(lit(_MIN_COSINE), cosine))
