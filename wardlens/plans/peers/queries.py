"""Entry points that run the peer comparisons on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.peers import comparison
from wardlens.sources.tables import Tables


def regional_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer group's highest- and lowest-scoring regions, their ratio and the mean."""
    tables = Tables(spark, data_dir)
    return comparison.regional_extremes(tables.observations, tables.states)


def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions in each peer group, with counts normalised by population."""
    tables = Tables(spark, data_dir)
    return comparison.rank_regions(tables.observations, tables.states)


def median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the regions scoring at or above their peer group's median."""
    tables = Tables(spark, data_dir)
    return comparison.median_split(tables.observations, tables.states)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale scores to [0, 1] within each peer group."""
    tables = Tables(spark, data_dir)
    return comparison.minmax_scale(tables.observations, tables.states)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate benchmark quantiles of per-capita counts across all publishers."""
    tables = Tables(spark, data_dir)
    return comparison.rate_quantiles(tables.observations, tables.states)
