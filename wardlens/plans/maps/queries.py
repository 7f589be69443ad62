"""Entry points that run the map and neighbourhood queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.geometry import position_count
from wardlens.plans.indicators.tables import regional_capacity, regional_supply
from wardlens.plans.maps import (
    collections,
    datasets,
    neighbours,
    outlines,
    simplification,
)
from wardlens.runtime.scratch import materialize, scratch_folder
from wardlens.sources.boundaries import read_features, unreadable_files
from wardlens.sources.deliveries import BOUNDARY_FILES
from wardlens.sources.outputs import OutputFolder, save_tables
from wardlens.sources.tables import Tables


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name and geometry of every feature in the delivered boundary files."""
    folder = scratch_folder(spark, "boundaries")
    BOUNDARY_FILES.unpack(Tables(spark, data_dir).boundary_files, f"{folder}/landing")
    files = BOUNDARY_FILES.read(spark, f"{folder}/landing")
    skipped = BOUNDARY_FILES.skipped(spark, f"{folder}/landing")
    save_tables(folder, unreadable_files=unreadable_files(files).union(skipped))
    features = read_features(files).drop("feature")
    return features.withColumn("position_count", position_count(col("coordinates")))


def exterior_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of every feature's exterior rings."""
    return outlines.exterior_vertices(
        read_features(Tables(spark, data_dir).boundary_files)
    )


def label_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label position for each region's code."""
    tables = Tables(spark, data_dir)
    return outlines.label_points(read_features(tables.boundary_files), tables.states)


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box and aspect ratio of each publisher's map."""
    features = read_features(Tables(spark, data_dir).boundary_files)
    return outlines.map_extents(outlines.with_rings(features))


def choropleth_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each publisher's choropleth of beds per capita and return it without ``rings``."""
    tables = Tables(spark, data_dir)
    choropleth = datasets.choropleth(
        read_features(tables.boundary_files), _capacity(tables), tables.states
    )
    return save_tables(scratch_folder(spark, "map"), choropleth=choropleth)[
        "choropleth"
    ].drop("rings")


def metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interactive map's GeoJSON per metric and return its values and display names."""
    tables = Tables(spark, data_dir)
    supply = regional_supply(tables.observations, tables.states)
    metric_features = materialize(
        datasets.metric_map(read_features(tables.boundary_files), supply)
    )
    output = OutputFolder(spark, scratch_folder(spark, "map"))
    output.publish(features=datasets.geojson_writer(metric_features))
    return metric_features.drop("feature")


def map_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each boundary file as a FeatureCollection per metric, and read its features back."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "map")
    supply = regional_supply(tables.observations, tables.states)
    collections.publish_collections(tables.boundary_files, supply, folder)
    return collections.read_collections(spark, folder)


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regions that would be missing, unshaded or duplicated on the map."""
    tables = Tables(spark, data_dir)
    return datasets.boundary_coverage(
        read_features(tables.boundary_files), _capacity(tables)
    )


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify all boundaries while keeping shared borders identical between neighbours."""
    return simplification.simplify_boundaries(
        read_features(Tables(spark, data_dir).boundary_files)
    )


def region_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of regions that share a border."""
    return _load_region_neighbours(Tables(spark, data_dir))


def neighbour_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's bed rate with its neighbours' rate and the pooled rate."""
    tables = Tables(spark, data_dir)
    return neighbours.neighbour_supply(
        _capacity(tables), _load_region_neighbours(tables)
    )


def supply_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of each publisher's bed rates."""
    tables = Tables(spark, data_dir)
    return neighbours.supply_autocorrelation(
        _capacity(tables), _load_region_neighbours(tables)
    )


def undersupplied_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous clusters of regions below their publisher's median bed rate."""
    tables = Tables(spark, data_dir)
    return neighbours.undersupplied_clusters(
        _capacity(tables), _load_region_neighbours(tables), tables.states
    )


def hops_to_icu_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each region to the nearest region that meets the ICU bed threshold."""
    tables = Tables(spark, data_dir)
    return neighbours.hops_to_icu_supply(
        _capacity(tables), _load_region_neighbours(tables)
    )


def fill_map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bed rates from neighbouring regions."""
    tables = Tables(spark, data_dir)
    return neighbours.fill_map_gaps(_capacity(tables), _load_region_neighbours(tables))


def _capacity(tables: Tables) -> DataFrame:
    return regional_capacity(tables.observations, tables.states)


def _load_region_neighbours(tables: Tables) -> DataFrame:
    return neighbours.region_neighbours(
        read_features(tables.boundary_files), tables.states
    )
