"""Estimate beds by owner and ward for a year in which only the marginal totals are published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens import labels
from wardlens.operators.joins import lookup
from wardlens.operators.raking import rake
from wardlens.operators.reshape import pivot_max
from wardlens.plans.indicators.selection import is_measure
from wardlens.runtime.scratch import materialize_if_needed
from wardlens.schemas import REGION


def rake_ward_beds(
    observations: DataFrame, year: int = labels.REPORTING_YEAR, sweeps: int = 20
) -> DataFrame:
    """Scale last year's beds by owner and ward to this year's owner and ward totals by raking."""
    beds = observations.filter(
        is_measure(labels.WARD_BEDS) & col("year").isin(year - 1, year)
    )
    axis_names = {"dimension_1": "row", "dimension_2": "column"}
    beds = beds.filter("value > 0").withColumnsRenamed(axis_names)
    year_filters = {"start": col("year") == year - 1, "target": col("year") == year}
    pivoted = materialize_if_needed(
        pivot_max(beds, [*REGION, "row", "column"], year_filters)
    )

    is_all_owners = col("row") == labels.ALL_OWNERS
    is_all_wards = col("column") == labels.ALL_WARDS
    cells = pivoted.filter(
        ~is_all_owners & ~is_all_wards & col("start").isNotNull()
    ).drop("target")
    for axis, is_total in (("row", is_all_wards), ("column", is_all_owners)):
        totals = pivoted.filter(is_total & col("target").isNotNull())
        targets = totals.select(*REGION, axis, col("target").alias(f"{axis}_target"))
        cells = lookup(cells, targets, [*REGION, axis], "inner")
    raked = rake(cells, REGION, sweeps)
    return raked.toDF(*REGION, "dimension_1", "dimension_2", "start_value", "estimate")
