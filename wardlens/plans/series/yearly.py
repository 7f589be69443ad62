"""Analyses of every yearly time series in the store.

Cells are deduplicated to one row per series and year before any window function runs. This bounds
each series by its number of years, so it fits in one task regardless of duplicates in the input.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lag,
    median,
    regr_slope,
    struct,
    when,
)

from wardlens import labels
from wardlens.functions.numbers import rebase_to_100, pct_change, round_half_even
from wardlens.operators.partitioning import hash_prefixed_key, partitioned_by_key
from wardlens.operators.reshape import pivot_max
from wardlens.plans.indicators.selection import cell_values, is_count, is_level
from wardlens.schemas import CELL, SERIES, without

MIN_YEARS = 5


def yearly_values(observations: DataFrame) -> DataFrame:
    """Return the maximum ``value`` per series and year, or null if all its cells are flagged."""
    return cell_values(observations.filter("year IS NOT NULL"))


def non_null_yearly_values(observations: DataFrame) -> DataFrame:
    """Return ``yearly_values`` excluding flagged (null) years."""
    return yearly_values(observations.filter("value IS NOT NULL"))


@partitioned_by_key(SERIES)
def period_endpoints(observations: DataFrame) -> DataFrame:
    """Return each series' values in its first and last year and the change between them.

    A null endpoint does not fall back to another year.
    """
    # Structs compare by year first and sort null values lowest, so one aggregation finds both ends.
    by_series = observations.filter("year IS NOT NULL").groupBy(
        *hash_prefixed_key(SERIES)
    )
    endpoint_structs = by_series.agg(
        expr("max(struct(-bigint(year), value, year)) AS earliest"),
        expr("max(struct(year, value)) AS latest"),
    )
    endpoints = endpoint_structs.selectExpr(
        *SERIES,
        "earliest.year AS first_year",
        "latest.year AS last_year",
        "earliest.value AS first_value",
        "latest.value AS last_value",
    )
    difference = round_half_even("last_value", 1) - round_half_even("first_value", 1)
    return endpoints.withColumn("absolute_change", difference).withColumns(
        {
            "absolute_change": round_half_even("absolute_change", 1),
            "pct_change": pct_change("first_value", "last_value"),
        }
    )


@partitioned_by_key(SERIES)
def index_to_base(observations: DataFrame) -> DataFrame:
    """Rebase each series to 100 at its first value. All index values are null if the base is 0."""
    running_window = _year_window(SERIES).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_base = non_null_yearly_values(observations).withColumns(
        {
            "base_year": first("year").over(running_window),
            "base": first("value").over(running_window),
        }
    )
    return with_base.withColumn("index_value", rebase_to_100("value", "base")).drop(
        "base"
    )


@partitioned_by_key(without(SERIES, "unit"))
def year_over_year(observations: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Compare each count's change from the previous calendar year with the published change."""
    key_cols = without(SERIES, "unit")
    filtered_df = observations.filter(
        col("unit").isin(labels.COUNT_UNIT, labels.CHANGE_UNIT)
    )
    yearly_df = pivot_max(
        filtered_df.filter("year IS NOT NULL AND value IS NOT NULL"),
        [*key_cols, "year"],
        {"value": is_count(), "published_pct": ~is_count()},
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(_year_window(key_cols))
        for name in ("year", "value")
    }
    year_pairs = (
        yearly_df.filter("value IS NOT NULL")
        .withColumns(lag_cols)
        .filter("previous_year + 1 = year")
    )
    changes = year_pairs.withColumn("change_pct", pct_change("previous_value", "value"))
    within_tolerance = F.abs(col("change_pct") - col("published_pct")) < tolerance
    return changes.select(
        *key_cols, "year", "value", "previous_value", "change_pct", "published_pct"
    ).withColumn("agrees", within_tolerance)


@partitioned_by_key(SERIES)
def fill_gaps(observations: DataFrame, max_span: int = 5) -> DataFrame:
    """Linearly interpolate the years between two values at most ``max_span`` years apart."""
    lookahead_window = _year_window(SERIES).rowsBetween(1, max_span)
    following_values = collect_list(struct("year", "value")).over(lookahead_window)
    spans = (
        yearly_values(observations)
        .withColumn("ahead", following_values)
        .filter("value IS NOT NULL")
        .withColumn(
            "next", expr("array_min(filter(ahead, later -> later.value IS NOT NULL))")
        )
        .filter(expr("try_subtract(next.year, year)").between(2, max_span))
        .withColumnRenamed("year", "from_year")
    )
    gaps = spans.withColumn(
        "year", explode(expr("sequence(from_year + 1, next.year - 1)"))
    )
    return gaps.selectExpr(
        *CELL,
        "from_year",
        "next.year AS to_year",
        "value + (next.value - value) * (year - from_year) / (next.year - from_year) AS estimate",
        "if(array_contains(ahead.year, year), 'flagged', 'absent') AS gap_kind",
    )


@partitioned_by_key(SERIES)
def value_outliers(observations: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find level values more than ``factor`` times above or below their series median.

    Only series with a positive median and at least ``MIN_YEARS`` values are checked.
    """
    series_window = Window.partitionBy(*hash_prefixed_key(SERIES))
    yearly_df = non_null_yearly_values(observations.filter(is_level())).withColumns(
        {
            "median_value": median("value").over(series_window),
            "points": count("*").over(series_window),
        }
    )
    value = col("value")
    median_value = col("median_value")
    direction = when(value > median_value * factor, "high").when(
        value * factor < median_value, "low"
    )
    eligible_df = yearly_df.filter((col("points") >= MIN_YEARS) & (median_value > 0))
    classified_df = eligible_df.withColumn("direction", direction)
    return classified_df.filter("direction IS NOT NULL").selectExpr(
        *CELL, "value", "median_value", "value / median_value AS ratio", "direction"
    )


@partitioned_by_key(SERIES)
def forecast(observations: DataFrame) -> DataFrame:
    """Fit a least-squares line to each level series with at least ``MIN_YEARS`` values.

    Returns the fitted value for the last year and the forecast for the next.
    """
    regression_stats = (
        non_null_yearly_values(observations.filter(is_level()))
        .groupBy(*SERIES)
        .agg(
            count("*").alias("points"),
            F.max("year").alias("last_year"),
            avg("year").alias("mean_year"),
            avg("value").alias("mean_value"),
            regr_slope("value", "year").alias("slope"),
        )
    )
    return regression_stats.filter(col("points") >= MIN_YEARS).selectExpr(
        *SERIES,
        "points",
        "try_add(last_year, 1) AS forecast_year",
        "mean_value + slope * (last_year - mean_year) AS fitted_last",
        "mean_value + slope * (last_year - mean_year + 1) AS forecast",
    )


def _year_window(key_cols: tuple[str, ...]) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_key(key_cols)).orderBy("year")
