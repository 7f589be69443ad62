"""Entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.indicators.tables import regional_supply
from wardlens.plans.models import nowcast, staffing, typology, wards
from wardlens.runtime.scratch import scratch_folder
from wardlens.sources.tables import Tables


def rake_ward_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beds by owner and ward from last year's distribution and this year's totals."""
    return wards.rake_ward_beds(Tables(spark, data_dir).observations)


def staffing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's nursing staff with the level predicted from its bed metrics."""
    tables = Tables(spark, data_dir)
    return staffing.staffing_model(
        tables.observations, tables.states, scratch_folder(spark, "model")
    )


def nowcast_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each region's bed utilisation without using the target year's reported value."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "model")
    return nowcast.nowcast_utilization(tables.observations, tables.states, folder)


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all regions into four groups of comparable peers."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "model")
    return typology.peer_clusters(
        regional_supply(tables.observations, tables.states), folder
    )


def supply_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each region's capacity, utilisation and staffing into a single index."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "model")
    return typology.supply_index(
        regional_supply(tables.observations, tables.states), folder
    )
