"""Datasets for the line and bar charts. Rendering is left to downstream plotting tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, desc, first

from wardlens.functions.numbers import rebase_to_100
from wardlens.operators.groups import group_rows
from wardlens.plans.indicators.tables import REGION_NAME_COLUMNS, ranking_order
from wardlens.plans.maps.datasets import METRICS
from wardlens.plans.report.findings import COUNT_INDICATORS
from wardlens.schemas import PUBLISHER

_AXIS_HEADROOM = 1.15


def trend_dataset(trends: DataFrame) -> DataFrame:
    """Rebase hospitals, beds and cases to 100 in the first year that has all three."""
    # There is one row per publisher and year, so the window partitions are small.
    year_window = Window.partitionBy("publisher_id").orderBy("year")
    base_columns = {
        f"base_{name}": first(name).over(year_window)
        for name in ("year", *COUNT_INDICATORS)
    }
    rebased = (
        trends.na.drop(subset=["year", *COUNT_INDICATORS])
        .withColumns(base_columns)
        .withColumns(
            {name: rebase_to_100(name, f"base_{name}") for name in COUNT_INDICATORS}
        )
    )
    unpivoted = rebased.unpivot(
        ["publisher_id", "year", "base_year"], COUNT_INDICATORS, "series", "index_value"
    )
    return unpivoted.select(
        "publisher_id", "year", "series", "base_year", "index_value"
    )


def stay_length_dataset(trends: DataFrame) -> DataFrame:
    """Return the non-null average length of stay per year, with an axis limit above the maximum."""
    stays = trends.selectExpr(
        "publisher_id", "year", "avg_length_of_stay_days AS stay_days"
    )
    max_stay = F.max("stay_days").over(Window.partitionBy("publisher_id"))
    return stays.na.drop().withColumn("axis_max", _AXIS_HEADROOM * max_stay)


def capacity_ranking(capacity: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Rank regions by beds per 100k inhabitants, ascending, and add the unweighted mean rate."""
    rates = capacity.select(*REGION_NAME_COLUMNS, "beds", "beds_per_100k").na.drop(
        subset="beds_per_100k"
    )
    grouped = group_rows(rates, PUBLISHER, members=states).with_stats(
        mean_rate=avg("beds_per_100k")
    )
    return grouped.with_place(ranking_order(asc("beds_per_100k"))).rows.drop("code")


def staffing_ranking(staffing: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Rank regions by beds per nurse, ascending. Flag those at or above the median as ``lean``."""
    ratio_column = "beds_per_nursing_fte"
    ratios = staffing.select(
        *REGION_NAME_COLUMNS, "beds", "fte_nursing", ratio_column
    ).na.drop(subset=ratio_column)
    grouped = group_rows(ratios, PUBLISHER, members=states).with_median(
        ratio_column, "median_ratio"
    )
    ranked = grouped.with_place(ranking_order(asc(ratio_column))).rows
    flagged = ranked.selectExpr(
        *grouped.rows.columns, f"{ratio_column} >= median_ratio AS lean", "place"
    )
    return flagged.drop("code")


def metric_ranking(supply: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Rank regions by each selectable map metric, descending."""
    values = supply.unpivot(
        REGION_NAME_COLUMNS, list(METRICS), "metric", "value"
    ).na.drop(subset="value")
    grouped = group_rows(values, ["publisher_id", "metric"], members=states)
    ranked = grouped.with_place(ranking_order(desc("value"))).rows
    return ranked.select(
        "publisher_id", "metric", "region", "name_en", "value", "place"
    )
