"""Format findings as human-readable text."""

from pyspark.sql import DataFrame

from wardlens.functions.display import sentence
from wardlens.functions.numbers import round_half_even
from wardlens.operators.reshape import stack_rows

# (label, value template, delta template) for each KPI tile.
_TILE_TEMPLATES = (
    ("Hospitals", "{hospitals_last:count}", "{hospitals_pct_change:decimal}%"),
    ("Beds", "{beds_last:count}", "{beds_pct_change:decimal}%"),
    ("Inpatient cases", "{million_cases:decimal} M", "{cases_pct_change:decimal}%"),
    ("Avg length of stay", "{stay_last:decimal} d", "{stay_change:decimal} d"),
    ("Bed occupancy", "{occupancy_last:decimal}%", "{occupancy_change:decimal} pp"),
)

_SUMMARY_TEMPLATES = (
    "Hospitals {first_year}-{last_year}: {hospitals_first:count} -> {hospitals_last:count} "
    "({hospitals_pct_change:decimal}%)",
    "Beds: {beds_first:count} -> {beds_last:count} ({beds_pct_change:decimal}%)",
    "Cases: {cases_first:count} -> {cases_last:count} ({cases_pct_change:decimal}%)",
    "Avg length of stay: {stay_first:decimal} -> {stay_last:decimal} days",
    "Beds per 100k spread: {lowest_state} {lowest_value:decimal} .. "
    "{highest_state} {highest_value:decimal} ({disparity_ratio:decimal}x)",
)


def kpi_tiles(trend_findings: DataFrame) -> DataFrame:
    """Build five KPI tiles per publisher. A text field is null if any of its inputs is null."""
    derived_cols = {
        "million_cases": round_half_even("cases_last / 1e6", 1),
        "stay_change": round_half_even("stay_last - stay_first", 1),
        "occupancy_change": round_half_even("occupancy_last - occupancy_first", 1),
    }
    tiles = [
        (label, sentence(value), sentence(delta))
        for label, value, delta in _TILE_TEMPLATES
    ]
    tile_cols = ["label", "value_text", "delta_text"]
    return stack_rows(
        trend_findings.withColumns(derived_cols), ["publisher_id"], tile_cols, tiles
    )


def summary_lines(findings: DataFrame) -> DataFrame:
    """Build up to five numbered summary lines per publisher, dropping lines with a null input."""
    lines = list(enumerate(map(sentence, _SUMMARY_TEMPLATES), start=1))
    return stack_rows(findings, ["publisher_id"], ["line_no", "line"], lines).na.drop(
        subset="line"
    )
