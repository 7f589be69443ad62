"""Region adjacency and spatial analyses of access to beds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    inline,
    var_pop,
    when,
    zeroifnull,
)

from wardlens.functions import geometry
from wardlens.functions.numbers import per_100k
from wardlens.operators import graphs
from wardlens.operators.groups import group_rows
from wardlens.operators.joins import lookup
from wardlens.plans.indicators.regions import filter_known_regions
from wardlens.plans.maps.outlines import with_rings
from wardlens.runtime.scratch import materialize, materialize_if_needed
from wardlens.schemas import PUBLISHER, REGION

NEIGHBOUR_KEY = ("publisher_id", "neighbour")

_EDGE_KEY = ("publisher_id", "x1", "y1", "x2", "y2")
_TO_GRAPH_COLUMNS = dict(zip(REGION, graphs.NODE))
_FROM_GRAPH_COLUMNS = dict(zip(graphs.NODE, REGION))


def region_neighbours(features: DataFrame, states: DataFrame) -> DataFrame:
    """Return each publisher's pairs of known regions that share an edge, in both directions.

    An edge normally belongs to at most two regions, so grouping by edge yields the pair. A
    self-join is only needed where overlapping outlines put an edge in more than two regions.
    """
    known_features = filter_known_regions(
        features.withColumnRenamed("name", "region"), states
    )
    rings = with_rings(known_features).select(*REGION, explode("rings").alias("ring"))
    edges = rings.select(*REGION, inline(geometry.ring_edges(col("ring")))).filter(
        "low != high"
    )
    edge_coords = edges.selectExpr(
        *REGION, "low.x AS x1", "low.y AS y1", "high.x AS x2", "high.y AS y2"
    )
    shared_edges = materialize(
        edge_coords.distinct()
        .groupBy(*_EDGE_KEY)
        .agg(
            F.min("region").alias("a"),
            F.max("region").alias("b"),
            count("*").alias("regions"),
        )
        .filter("regions > 1")
    )
    pairs = shared_edges.filter("regions = 2").drop("regions")
    overlap_edges = shared_edges.filter("regions > 2")
    if overlap_edges.count():
        overlap_regions = materialize(
            lookup(edge_coords, overlap_edges, _EDGE_KEY, "left_semi").distinct()
        )
        left, right = (
            overlap_regions.withColumnRenamed("region", alias) for alias in "ab"
        )
        pairs = pairs.unionByName(
            lookup(left, right, _EDGE_KEY, "inner").filter("a < b")
        )
    borders = pairs.groupBy("publisher_id", "a", "b").count()
    return borders.selectExpr(
        "publisher_id",
        "stack(2, a, b, b, a) AS (region, neighbour)",
        "count AS shared_edges",
    )


def neighbour_supply(capacity: DataFrame, borders: DataFrame) -> DataFrame:
    """Return each region's bed rate, its neighbours' rate, and the pooled rate of both."""
    valid_capacity = materialize_if_needed(
        capacity.filter("beds IS NOT NULL AND population > 0")
    )
    neighbour_totals = (
        lookup(
            borders,
            _as_neighbour(valid_capacity, "beds", "population"),
            NEIGHBOUR_KEY,
            "inner",
        )
        .groupBy(*REGION)
        .agg(
            count("*").alias("neighbours"),
            F.sum("beds").alias("their_beds"),
            F.sum("population").alias("their_people"),
        )
    )
    pooled_rate = per_100k(
        "beds + zeroifnull(their_beds)", "population + zeroifnull(their_people)"
    )
    return valid_capacity.join(neighbour_totals, list(REGION), "left").select(
        *REGION,
        "beds_per_100k",
        zeroifnull("neighbours").alias("neighbours"),
        per_100k("their_beds", "their_people").alias("neighbour_rate"),
        pooled_rate.alias("pooled_rate"),
    )


def supply_autocorrelation(capacity: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of each publisher's bed rates.

    ``expected_i`` assumes spatial randomness; values well above it mean similar rates cluster.
    All borders between regions with rates have equal weight. I is null if all rates are equal.
    """
    rates = materialize_if_needed(
        capacity.selectExpr(*REGION, "beds_per_100k AS rate").na.drop()
    )
    publisher_stats = rates.groupBy("publisher_id").agg(
        count("*").alias("regions"),
        avg("rate").alias("mean"),
        var_pop("rate").alias("spread"),
    )
    border_rates = lookup(borders.filter("region < neighbour"), rates, REGION, "inner")
    pairs = lookup(
        border_rates, _as_neighbour(rates, "rate AS their_rate"), NEIGHBOUR_KEY, "inner"
    )
    moments = pairs.groupBy("publisher_id").agg(
        count("*").alias("borders"),
        covar_pop("rate", "their_rate").alias("covariance"),
        avg("rate").alias("near_mean"),
        avg("their_rate").alias("far_mean"),
    )
    return publisher_stats.join(moments, "publisher_id").selectExpr(
        "publisher_id",
        "regions",
        "borders",
        "try_divide(covariance + (near_mean - mean) * (far_mean - mean), spread) AS morans_i",
        "try_divide(-1, regions - 1) AS expected_i",
    )


def undersupplied_clusters(
    capacity: DataFrame, borders: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Group the regions below their publisher's median bed rate into connected components."""
    rates = capacity.select(*REGION, "population", "beds_per_100k")
    with_median = group_rows(rates, PUBLISHER, members=states).with_median(
        "beds_per_100k", "median_rate"
    )
    undersupplied = materialize(with_median.rows.filter("beds_per_100k < median_rate"))
    candidate_borders = lookup(
        borders, undersupplied.select(*REGION), REGION, "left_semi"
    )
    internal_borders = lookup(
        candidate_borders, _as_neighbour(undersupplied), NEIGHBOUR_KEY, "left_semi"
    )
    components = graphs.connected_components(
        _as_edges(internal_borders)
    ).withColumnsRenamed(_FROM_GRAPH_COLUMNS)
    members = undersupplied.join(components, list(REGION), "left").selectExpr(
        *REGION, "coalesce(component, region) AS cluster_region", "population"
    )
    clusters = group_rows(members, ["publisher_id", "cluster_region"], members=states)
    with_totals = clusters.with_stats(
        cluster_size=count("*"), cluster_population=F.sum("population")
    )
    return with_totals.rows.drop("population")


def hops_to_icu_supply(
    capacity: DataFrame, borders: DataFrame, min_rate: float = 50
) -> DataFrame:
    """Count the hops to the nearest region with at least ``min_rate`` ICU beds per 100,000.

    Paths may cross regions with no data. ``hops`` and ``nearest_region`` are null if none exists.
    """
    meets_min_rate = col("icu_beds_per_100k") >= min_rate
    capacity = materialize_if_needed(capacity)
    sources = capacity.filter(meets_min_rate).withColumnsRenamed(_TO_GRAPH_COLUMNS)
    nearest = graphs.nearest_sources(_as_edges(borders), sources).withColumnsRenamed(
        _FROM_GRAPH_COLUMNS
    )
    return capacity.join(nearest, list(REGION), "left").select(
        *REGION,
        when(meets_min_rate, 0).otherwise(col("hops")).alias("hops"),
        when(meets_min_rate, col("region"))
        .otherwise(col("source"))
        .alias("nearest_region"),
    )


def fill_map_gaps(capacity: DataFrame, borders: DataFrame) -> DataFrame:
    """Impute the missing bed rate of each region with neighbours as the mean of their rates.

    Missing rates of adjacent regions depend on each other and are solved simultaneously.
    """
    rates = materialize_if_needed(
        capacity.filter("beds_per_100k IS NOT NULL").select(*REGION, "beds_per_100k")
    )
    missing_rate_borders = lookup(borders, rates, REGION, "left_anti")
    neighbour_rates = _as_neighbour(rates, "beds_per_100k AS known")
    edges = materialize(
        _as_edges(lookup(missing_rate_borders, neighbour_rates, NEIGHBOUR_KEY))
    )
    degrees = edges.groupBy(*graphs.NODE).agg(count("*").alias("neighbours"))
    imputed = degrees.join(graphs.harmonic_values(edges), list(graphs.NODE))
    return imputed.withColumnsRenamed(_FROM_GRAPH_COLUMNS)


def _as_neighbour(regions: DataFrame, *columns: str) -> DataFrame:
    return regions.selectExpr("publisher_id", "region AS neighbour", *columns)


def _as_edges(borders: DataFrame) -> DataFrame:
    return borders.drop("shared_edges").withColumnsRenamed(_TO_GRAPH_COLUMNS)
