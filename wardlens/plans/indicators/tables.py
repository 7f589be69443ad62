"""The trend, capacity and staffing tables that findings, charts and maps are built from."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, desc_nulls_last

from wardlens import labels
from wardlens.functions.numbers import per_100k, ratio
from wardlens.labels import Measure
from wardlens.operators.groups import group_rows
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import pivot_max
from wardlens.plans.indicators.selection import (
    in_measure_tables,
    is_level,
    is_owner_total,
    measure_predicates,
)
from wardlens.schemas import PUBLISHER, REGION

REGION_NAME_COLUMNS = (*REGION, "code", "name_en")
CAPACITY_COLUMNS = (
    *REGION_NAME_COLUMNS,
    "population",
    "beds",
    "icu_beds",
    "utilization_pct",
    "beds_per_100k",
    "icu_beds_per_100k",
)
STAFFING_COLUMNS = (
    *REGION_NAME_COLUMNS,
    "fte_total",
    "fte_physicians",
    "fte_nursing",
    "beds",
    "nursing_fte_per_bed",
    "beds_per_nursing_fte",
)


def national_trends(
    observations: DataFrame, measures: Mapping[str, Measure] = labels.TREND_MEASURES
) -> DataFrame:
    """Pivot national indicators by publisher and year. Keeps null years and does not fill gaps."""
    national = observations.filter(
        in_measure_tables(measures) & (col("region") == labels.NATION) & is_level()
    )
    return pivot_max(national, ["publisher_id", "year"], measure_predicates(measures))


def melt_series(trends: DataFrame) -> DataFrame:
    """Unpivot the national trends to one row per publisher, year and series, keeping nulls."""
    return trends.unpivot(["publisher_id", "year"], None, "series", "value")


def pivot_measures(
    observations: DataFrame, measures: Mapping[str, Measure] = labels.SUPPLY_MEASURES
) -> DataFrame:
    """Pivot bed and staff indicators to one row per region label, owner type and year."""
    filtered = observations.filter(in_measure_tables(measures))
    return pivot_max(
        filtered, [*REGION, "dimension_1", "year"], measure_predicates(measures)
    )


def regional_supply(
    observations: DataFrame,
    states: DataFrame,
    year: int | None = labels.REPORTING_YEAR,
    measures: Mapping[str, Measure] = labels.SUPPLY_MEASURES,
) -> DataFrame:
    """Return ``CAPACITY_COLUMNS`` and ``STAFFING_COLUMNS`` for known regions with bed data.

    Both tables come from a single scan, so no join between them is needed. ``has_capacity`` and
    ``has_staffing`` flag which of them the region appears in for ``year``. If ``year`` is None, the
    result has one row per region and year.
    """
    totals = observations.filter(in_measure_tables(measures) & is_owner_total())
    wide = pivot_max(
        totals if year is None else totals.filter(col("year") == year),
        (*REGION, "year") if year is None else REGION,
        measure_predicates(measures),
        bool_or(col("table_code") == labels.BED_TABLE).alias("has_capacity"),
        bool_or(col("table_code") == labels.STAFF_TABLE).alias("has_staffing"),
    )
    return lookup(wide.filter("has_capacity"), states, ["region"], "inner").withColumns(
        {
            "beds_per_100k": per_100k("beds", digits=1),
            "icu_beds_per_100k": per_100k("icu_beds", digits=1),
            "nursing_fte_per_bed": ratio("fte_nursing", "beds", digits=3),
            "beds_per_nursing_fte": ratio("beds", "fte_nursing", digits=2),
        }
    )


def regional_capacity(
    observations: DataFrame, states: DataFrame, year: int = labels.REPORTING_YEAR
) -> DataFrame:
    """Return only ``CAPACITY_COLUMNS``, avoiding a scan of the staff table."""
    return regional_supply(capacity_cells(observations, year), states, year).select(
        *CAPACITY_COLUMNS
    )


def capacity_cells(df: DataFrame, year: int = labels.REPORTING_YEAR) -> DataFrame:
    """Filter observations or revisions to those the capacity table for ``year`` depends on."""
    in_year = (col("table_code") == labels.BED_TABLE) & (col("year") == year)
    return df.filter(in_year & is_owner_total())


def ranking_order(metric: Column) -> list[Column | str]:
    """Return a sort order by metric, with code and label as tiebreakers for rounded values."""
    return [metric, "code", "region"]


def capacity_by_state(
    capacity: DataFrame, states: DataFrame | None = None, by: Sequence[str] = PUBLISHER
) -> DataFrame:
    """Return the capacity table with regions ranked by beds per capita in each ``by`` group."""
    grouped = group_rows(
        capacity.select(*dict.fromkeys([*CAPACITY_COLUMNS, *by])), by, members=states
    )
    return grouped.with_place(ranking_order(desc_nulls_last("beds_per_100k"))).rows


def staffing_by_state(
    supply: DataFrame, states: DataFrame | None = None, by: Sequence[str] = PUBLISHER
) -> DataFrame:
    """Return the staffing table with regions ranked by nurses per bed in each ``by`` group."""
    staffed = supply.filter("has_staffing").select(
        *dict.fromkeys([*STAFFING_COLUMNS, *by])
    )
    grouped = group_rows(staffed, by, members=states)
    return grouped.with_place(
        ranking_order(desc_nulls_last("nursing_fte_per_bed"))
    ).rows
