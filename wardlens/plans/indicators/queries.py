"""Entry points that run the indicator queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import labels
from wardlens.plans.indicators import history, regions, tables
from wardlens.sources.named_sql import run_named_query
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


def national_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospitals, beds, cases, length of stay and occupancy per publisher and year."""
    return tables.national_trends(Tables(spark, data_dir).observations)


def capacity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beds, intensive-care beds and utilisation per region, ranked by beds per capita."""
    data = Tables(spark, data_dir)
    capacity = tables.regional_capacity(data.observations, data.states)
    return tables.capacity_by_state(capacity, data.states)


def staffing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-time equivalent staff per region, ranked by nursing staff per bed."""
    data = Tables(spark, data_dir)
    supply = tables.regional_supply(data.observations, data.states)
    return tables.staffing_by_state(supply, data.states)


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot bed and staff indicators to one row per region, owner type and year."""
    return tables.pivot_measures(Tables(spark, data_dir).observations)


def melt_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the national trends to long format, keeping missing values as nulls."""
    return tables.melt_series(national_trends(spark, data_dir))


def is_region_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reported label as a known region, the national total or neither."""
    data = Tables(spark, data_dir)
    return regions.region_membership(data.observations, data.states)


def lookup_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the region's population to each observation, and a rate per 100,000 to each count."""
    data = Tables(spark, data_dir)
    enriched = regions.with_population(data.observations, data.states)
    return enriched.select("id", "region", "value", "population", "per_100k")


def per_capita_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly bed rates using the point-in-time population from the region register."""
    data = Tables(spark, data_dir)
    return history.per_capita_as_of(data.observations, data.region_register)


def disparity_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disparity and Gini coefficient of regional bed rates per publisher and year."""
    data = Tables(spark, data_dir)
    return history.disparity_over_time(data.observations, data.states)


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's year-over-year change in rank by bed rate."""
    data = Tables(spark, data_dir)
    return history.rank_movement(data.observations, data.states)


def staffing_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of beds and the beds per nurse for each owner type."""
    data = Tables(spark, data_dir)
    return history.staffing_by_owner(data.observations, data.states)


def bed_change_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in beds into case, length-of-stay and occupancy effects."""
    return history.bed_change_factors(national_trends(spark, data_dir))


def named_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute admissions per 100,000 inhabitants using a bundled, parameterized SQL query."""
    parameters = {
        "table_code": labels.ADMISSIONS.table_code,
        "dimension_1": labels.ALL_OWNERS,
        "measure": labels.ADMISSIONS.label,
    }
    return run_named_query(
        Store(spark, data_dir), "population_weighted_rate", parameters
    )
