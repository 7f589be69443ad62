"""Boundary features joined to regional metrics. Features without a value are kept, unshaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    to_json,
)

from wardlens.functions.numbers import min_max_scale
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import stack_rows
from wardlens.plans.maps import outlines
from wardlens.runtime.scratch import materialize, materialize_if_needed
from wardlens.schemas import FEATURE, PUBLISHER, REGION
from wardlens.sources.versions import Writer

# Supported map metrics, each mapped to the availability flag of its source table.
METRICS = {
    "beds_per_100k": "has_capacity",
    "icu_beds_per_100k": "has_capacity",
    "beds_per_nursing_fte": "has_staffing",
}

_REGION_NAME_KEY = ("publisher_id", "name")


def choropleth(
    features: DataFrame,
    supply: DataFrame,
    states: DataFrame,
    metric: str = "beds_per_100k",
    by: Sequence[str] = PUBLISHER,
) -> DataFrame:
    """Build choropleth data for each publisher, or finer ``by`` group, with ``metric`` values.

    Shades are min-max scaled over all values in the group, including regions with no boundary.
    """
    if metric not in METRICS:
        raise LookupError(
            f"Unknown map metric {metric!r}. Choose from: {', '.join(METRICS)}"
        )
    values = supply.selectExpr(*by, "region AS name", f"{metric} AS value")
    values = materialize_if_needed(values.filter("value IS NOT NULL"))
    feature_rings = materialize(
        outlines.with_rings(features).select(*FEATURE, *_REGION_NAME_KEY, "rings")
    )
    map_bounds = (
        values.groupBy(*by)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .join(outlines.map_extents(feature_rings), "publisher_id", "left")
    )
    map_features = lookup(
        outlines.with_label_point(feature_rings, states), map_bounds, PUBLISHER, "inner"
    )
    return lookup(map_features, values, [*by, "name"]).select(
        *FEATURE,
        *by,
        "code",
        "value",
        min_max_scale("value", "low", "high").alias("shade"),
        expr("bigint(size(flatten(rings))) AS vertex_count"),
        "label_x",
        "label_y",
        *outlines.EXTENT_COLUMNS,
        "rings",
    )


def metric_map(features: DataFrame, supply: DataFrame) -> DataFrame:
    """Return one row per feature and metric its publisher reports, with value and display name."""
    supply = materialize_if_needed(supply)
    availability = supply.groupBy("publisher_id").agg(
        *[bool_or(flag).alias(flag) for flag in sorted(set(METRICS.values()))]
    )
    region_metrics = supply.selectExpr(
        "publisher_id",
        "region AS name",
        "if(has_capacity, name_en, NULL) AS name_en",
        *METRICS,
    )
    joined = lookup(
        lookup(features, availability, PUBLISHER, "inner"),
        region_metrics,
        _REGION_NAME_KEY,
    )
    metric_rows = [(metric, col(flag), col(metric)) for metric, flag in METRICS.items()]
    unpivoted = stack_rows(
        joined, ["*"], ["metric", "offered", "value"], metric_rows
    ).filter("offered")
    return unpivoted.selectExpr(
        *FEATURE,
        "metric",
        "publisher_id",
        "coalesce(name_en, name) AS display_name",
        "value",
        "feature",
    )


def boundary_coverage(features: DataFrame, capacity: DataFrame) -> DataFrame:
    """Flag each region or feature name as shaded, missing an outline or rate, or duplicated."""
    drawable = outlines.with_rings(features).filter(
        "name IS NOT NULL AND size(flatten(rings)) > 0"
    )
    outline_counts = drawable.groupBy(
        "publisher_id", col("name").alias("region")
    ).count()
    status = """CASE
        WHEN count IS NULL THEN 'no_outline'
        WHEN beds_per_100k IS NULL THEN 'no_rate'
        WHEN count > 1 THEN 'repeated_outline'
        ELSE 'shaded'
    END AS status"""
    joined = capacity.join(outline_counts, list(REGION), "full")
    return joined.selectExpr(
        *REGION, "zeroifnull(count) AS outlines", "beds_per_100k", status
    )


def geojson_writer(metric_features: DataFrame) -> Writer:
    """Return a writer for ``metric_map`` output as line-delimited GeoJSON, partitioned by metric.

    Source geometry and properties are preserved. The value, display name and publisher are set
    as the properties ``metric``, ``state`` and ``publisher_id``.
    """
    overrides = expr("""map(
        'metric', cast(value AS variant),
        'state', cast(display_name AS variant),
        'publisher_id', cast(publisher_id AS variant))""")
    source = from_json("feature", "properties string, geometry string")
    source_props = expr(
        "try_cast(try_parse_json(source.properties) AS map<string, variant>)"
    )
    retained_props = map_filter(
        source_props, lambda key, _: ~map_contains_key(overrides, key)
    )
    feature_json = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        to_json(coalesce(map_concat(retained_props, overrides), overrides)),
        coalesce("source.geometry", lit("null")),
    )
    lines = metric_features.withColumn("source", source).select("metric", feature_json)
    return lines.write.partitionBy("metric").text
