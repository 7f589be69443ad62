"""Run the maintenance jobs on a data directory. Writes go to a new store seeded from its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.upkeep import editions, register
from wardlens.runtime.scratch import scratch_folder
from wardlens.schemas import CELL
from wardlens.sources.outputs import save_tables
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


def reload_latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each publisher's latest edition, overwriting the tables and years that it covers."""
    sheet_rows = Tables(spark, data_dir).sheet_rows
    return editions.reload_latest_edition(
        _create_scratch_store(spark, data_dir), sheet_rows
    )


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between each publisher's two latest editions."""
    return editions.edition_diff(Tables(spark, data_dir).sheet_rows)


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the register alone."""
    entries = Tables(spark, data_dir).region_register
    return register.build_dimension(entries, scratch_folder(spark, "store"))


def upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the register's newer entries into the region dimension."""
    entries = Tables(spark, data_dir).region_register
    return register.upsert_states(_create_scratch_store(spark, data_dir), entries)


def _create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    return Store(spark, scratch_folder(spark, "store"), seed=data_dir)
