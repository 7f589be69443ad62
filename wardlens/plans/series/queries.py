"""Entry points that run the time series analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.series import territory, yearly
from wardlens.runtime.scratch import scratch_folder
from wardlens.sources.tables import Tables


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last value of each series and the change between them."""
    return yearly.period_endpoints(Tables(spark, data_dir).observations)


def index_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each series so that its first value is 100."""
    return yearly.index_to_base(Tables(spark, data_dir).observations)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each count's year-over-year change and check it against the published change."""
    return yearly.year_over_year(Tables(spark, data_dir).observations)


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in each series so that it can be plotted as a continuous line."""
    return yearly.fill_gaps(Tables(spark, data_dir).observations)


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as those caused by a misparsed decimal point."""
    return yearly.value_outliers(Tables(spark, data_dir).observations)


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's value of each series from its linear trend."""
    return yearly.forecast(Tables(spark, data_dir).observations)


def carry_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate all counts in the store and its archive to the current regions."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "series")
    all_observations = tables.observations.union(tables.archive_observations)
    return territory.carry_series(
        all_observations, tables.region_successions, output_dir
    )


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years with a permanent level shift in each series of the store and its archive."""
    tables = Tables(spark, data_dir)
    all_observations = tables.observations.union(tables.archive_observations)
    return territory.series_breaks(all_observations, tables.region_successions)
