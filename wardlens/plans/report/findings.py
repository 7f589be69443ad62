"""Summary metrics for each publisher, as flat tables and as a nested document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardlens.functions.numbers import pct_change, round_half_even, truncate_to_bigint
from wardlens.operators.reshape import first_and_last_aggregates
from wardlens.plans.indicators.tables import ranking_order
from wardlens.schemas import PUBLISHER

COUNT_INDICATORS = ("hospitals", "beds", "cases")
LEVEL_INDICATORS = {"stay": "avg_length_of_stay_days", "occupancy": "bed_occupancy_pct"}

# Document layout: section -> field -> (data type, source column in the flat table).
SECTIONS = {
    "period": {name: ("int", name) for name in ("first_year", "last_year")},
    **{
        indicator: {
            "first": ("bigint", f"{indicator}_first"),
            "last": ("bigint", f"{indicator}_last"),
            "pct_change": ("double", f"{indicator}_pct_change"),
        }
        for indicator in COUNT_INDICATORS
    },
    **{
        indicator: {
            suffix: ("double", f"{prefix}_{suffix}") for suffix in ("first", "last")
        }
        for prefix, indicator in LEVEL_INDICATORS.items()
    },
    "beds_per_100k_2023": {
        "highest_state": ("string", "highest_state"),
        "highest_value": ("double", "highest_value"),
        "lowest_state": ("string", "lowest_state"),
        "lowest_value": ("double", "lowest_value"),
        "disparity_ratio": ("double", "disparity_ratio"),
        "national_mean": ("double", "national_mean"),
    },
    "nursing_staffing_2023": {
        "leanest_state": ("string", "leanest_state"),
        "leanest_beds_per_nurse_fte": ("double", "leanest_beds_per_nurse_fte"),
        "richest_state": ("string", "richest_state"),
        "richest_beds_per_nurse_fte": ("double", "richest_beds_per_nurse_fte"),
    },
}

DOCUMENT_SCHEMA = "publisher_id bigint, " + ", ".join(
    f"{section} struct<{', '.join(f'{name}: {dtype}' for name, (dtype, _) in fields.items())}>"
    for section, fields in SECTIONS.items()
)


def trend_findings(trends: DataFrame) -> DataFrame:
    """Return the indicators for each publisher's first and last year. Missing values stay null.

    Counts are truncated to integers, but their percentage change is computed before truncation.
    """
    indicators = {**{name: name for name in COUNT_INDICATORS}, **LEVEL_INDICATORS}
    first_last_aggs = [
        expr(f"{agg_func}({indicator}, year) AS {prefix}_{suffix}")
        for prefix, indicator in indicators.items()
        for suffix, agg_func in (("first", "min_by"), ("last", "max_by"))
    ]
    periods = (
        trends.filter("year IS NOT NULL")
        .groupBy("publisher_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *first_last_aggs,
        )
    )
    output_columns = []
    for indicator in COUNT_INDICATORS:
        first, last = f"{indicator}_first", f"{indicator}_last"
        output_columns += [
            truncate_to_bigint(name).alias(name) for name in (first, last)
        ]
        output_columns.append(pct_change(first, last).alias(f"{indicator}_pct_change"))
    for prefix in LEVEL_INDICATORS:
        output_columns += [
            round_half_even(name, 1).alias(name)
            for name in (f"{prefix}_first", f"{prefix}_last")
        ]
    return periods.select("publisher_id", "first_year", "last_year", *output_columns)


def regional_findings(supply: DataFrame, by: Sequence[str] = PUBLISHER) -> DataFrame:
    """Return each publisher's regions with the highest and lowest bed rates and beds per nurse.

    ``national_mean`` is the unweighted mean of the regional rates. They are summed as decimals,
    because the mean often falls on a rounding tie, where a float sum would be order-dependent.
    """
    highest, lowest = first_and_last_aggregates(
        ranking_order(-col("beds_per_100k")),
        ["name_en", "beds_per_100k"],
        where=col("beds_per_100k").isNotNull(),
    )
    most_staffed, least_staffed = first_and_last_aggregates(
        ranking_order(col("beds_per_nursing_fte")),
        ["name_en"],
        where=col("beds_per_nursing_fte").isNotNull(),
    )
    extremes = supply.groupBy(*by).agg(
        highest.alias("highest"),
        lowest.alias("lowest"),
        most_staffed.alias("richest"),
        least_staffed.alias("leanest"),
        expr("double(try_sum(try_cast(beds_per_100k AS decimal(38, 1)))) AS rate_sum"),
        count("beds_per_100k").alias("rates"),
    )
    disparity = round_half_even(
        "try_divide(highest.beds_per_100k, lowest.beds_per_100k)", 2
    )
    mean = round_half_even("try_divide(rate_sum, rates)", 1)
    return extremes.withColumns(
        {"disparity_ratio": disparity, "national_mean": mean}
    ).selectExpr(
        *by,
        "highest.name_en AS highest_state",
        "highest.beds_per_100k AS highest_value",
        "lowest.name_en AS lowest_state",
        "lowest.beds_per_100k AS lowest_value",
        "disparity_ratio",
        "national_mean",
        "leanest.name_en AS leanest_state",
        "leanest.beds_per_nursing_fte AS leanest_beds_per_nurse_fte",
        "richest.name_en AS richest_state",
        "richest.beds_per_nursing_fte AS richest_beds_per_nurse_fte",
    )


def all_findings(trends: DataFrame, supply: DataFrame) -> DataFrame:
    """Combine the trend and regional findings with a full outer join on publisher."""
    return trend_findings(trends).join(
        regional_findings(supply), "publisher_id", "full"
    )


def to_documents(findings: DataFrame) -> DataFrame:
    """Nest the output of ``all_findings`` into the structs of ``DOCUMENT_SCHEMA``."""
    section_exprs = []
    for section, fields in SECTIONS.items():
        struct_fields = ", ".join(
            f"{column} AS {name}" for name, (_, column) in fields.items()
        )
        section_exprs.append(f"struct({struct_fields}) AS {section}")
    return findings.selectExpr("publisher_id", *section_exprs)


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert nested documents back to flat columns. This is the inverse of ``to_documents``."""
    columns = [
        f"{section}.{name} AS {column}"
        for section, fields in SECTIONS.items()
        for name, (_, column) in fields.items()
    ]
    return documents.selectExpr("publisher_id", *columns)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Unpivot documents to one row per field, including nulls, with a numeric or text value."""
    row_exprs = [
        f"'{section}', '{name}', "
        + (
            f"NULL, {section}.{name}"
            if dtype == "string"
            else f"double({section}.{name}), NULL"
        )
        for section, fields in SECTIONS.items()
        for name, (dtype, _) in fields.items()
    ]
    return documents.selectExpr(
        "publisher_id",
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (section, field, number_value, text_value)",
    )
