"""Reconcile published totals and rates against their underlying counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardlens import labels
from wardlens.functions.numbers import ratio
from wardlens.operators.joins import lookup
from wardlens.operators.partitioning import apply_partitioned_by_key
from wardlens.operators.reshape import stack_rows
from wardlens.plans.indicators.selection import cell_values, is_count
from wardlens.plans.indicators.tables import national_trends
from wardlens.schemas import CELL, without


def region_totals(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each national total with the sum of the known regions."""
    known_regions = states.select("region", lit(True).alias("listed"))
    counts = lookup(observations.filter(is_count()), known_regions, ["region"])
    known_counts = counts.filter(col("listed") | (col("region") == labels.NATION))
    reconcile = partial(
        _reconcile, axis="region", total_label=labels.NATION, part="region"
    )
    return apply_partitioned_by_key(
        known_counts, without(CELL, "region"), reconcile, measured=observations
    )


def reconcile_owner_totals(observations: DataFrame) -> DataFrame:
    """Compare each total for all hospitals with the sum of the owner types."""
    counts = observations.filter(is_count() & col("dimension_1").isNotNull())
    reconcile = partial(
        _reconcile, axis="dimension_1", total_label=labels.ALL_OWNERS, part="owner"
    )
    return apply_partitioned_by_key(counts, without(CELL, "dimension_1"), reconcile)


def derived_rates(
    observations: DataFrame, tolerance: float = 0.005, digits: int = 1
) -> DataFrame:
    """Compare national length of stay and occupancy with values derived from occupied bed days.

    A value published with ``digits`` decimals may be off by half a unit in the last place. In
    addition, the relative ``tolerance`` allows for rounded counts and the extra day in leap years.
    """
    trends = national_trends(
        observations, {**labels.TREND_MEASURES, "bed_days": labels.BED_DAYS}
    )
    implied_rates = {
        "avg_length_of_stay_days": ratio("bed_days", "cases"),
        "bed_occupancy_pct": ratio("bed_days * 100", "beds * 365"),
    }
    row_exprs = [(name, col(name), value) for name, value in implied_rates.items()]
    output_columns = ["indicator", "published", "implied"]
    rates = stack_rows(trends, ["publisher_id", "year"], output_columns, row_exprs)
    rounding_error = 0.5 / 10**digits
    status = expr(f"""CASE
        WHEN published IS NULL OR implied IS NULL THEN 'incomplete'
        WHEN abs(implied - published) <= abs(published) * {tolerance}d + {rounding_error}d THEN 'match'
        ELSE 'mismatch'
    END""")
    return rates.filter("year IS NOT NULL").withColumn("status", status)


def _reconcile(counts: DataFrame, axis: str, total_label: str, part: str) -> DataFrame:
    """Compare the total along ``axis`` with the sum of its parts, at 1e-6 relative tolerance."""
    aggregated = (
        cell_values(counts)
        .withColumn("is_total", col(axis) == total_label)
        .groupBy(*without(CELL, axis))
        .agg(
            expr("bool_or(is_total) AS has_total"),
            expr("max(value) FILTER (WHERE is_total) AS total_value"),
            expr(f"sum(value) FILTER (WHERE NOT is_total) AS {part}_sum"),
            expr(f"count_if(NOT is_total) AS {part}s"),
            expr(f"count_if(NOT is_total AND value IS NULL) AS null_{part}s"),
        )
    )
    status = expr(f"""CASE
        WHEN total_value IS NULL OR null_{part}s > 0 THEN 'incomplete'
        WHEN abs({part}_sum - total_value) <= abs(total_value) / 1e6 THEN 'match'
        ELSE 'mismatch'
    END""")
    comparable = aggregated.filter(f"has_total AND {part}s > 0").drop(
        "unit", "has_total"
    )
    return comparable.withColumn("status", status)
