"""Long-running time series across territorial changes: renames, mergers, splits and cessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    when,
    year,
)

from wardlens.operators.joins import lookup, sparse_lookup
from wardlens.operators.partitioning import partitioned_by_key
from wardlens.plans.indicators.selection import cell_values, is_count, is_level
from wardlens.plans.series.yearly import yearly_values
from wardlens.runtime.scratch import (
    IterationScratch,
    materialize,
    materialize_if_needed,
    scratch_scope,
)
from wardlens.schemas import CELL, REGION, SERIES, without
from wardlens.sources.outputs import save_tables

_SUCCESSION_KEY = ("publisher_id", "old_region", "new_region", "effective_on")
# Identifies a handover: one region's transfer to its successors on one effective date.
_HANDOVER_KEY = (*REGION, "due_on")


def validate_successions(successions: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each succession, which is null for valid rows."""
    error_reason = expr(f"""CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in _SUCCESSION_KEY)} OR population_share IS NULL
            THEN 'incomplete'
        WHEN population_share <= 0 THEN 'no_share'
    END""")
    valid_df = successions.filter(error_reason.isNull())
    latest_ids = valid_df.groupBy(*_SUCCESSION_KEY).agg(
        F.max("succession_id").alias("latest_id")
    )
    reason = coalesce(
        error_reason, expr("if(succession_id < latest_id, 'superseded', NULL)")
    )
    return lookup(successions, latest_ids, _SUCCESSION_KEY).select(
        *successions.columns, reason.alias("reason")
    )


def carry_series(
    observations: DataFrame, successions: DataFrame, output_dir: str
) -> DataFrame:
    """Reallocate all yearly counts to the current regions, write them and read them back.

    Each count is apportioned by population share through all changes that take effect after the
    end of its year. An output cell is null if any of its source cells is null. Rejected
    successions are written to ``ignored_successions``.
    """
    with scratch_scope():
        validated_df = materialize(validate_successions(successions))
        transfers = validated_df.filter("reason IS NULL").withColumnsRenamed(
            {"old_region": "region", "effective_on": "due_on"}
        )
        change_dates = materialize(
            transfers.groupBy(*REGION).agg(collect_set("due_on").alias("dates"))
        )
        counts = (
            observations.filter(is_count())
            .filter("year IS NOT NULL")
            .select(*CELL, "value")
        )
        next_change_expr = "array_min(filter(dates, due -> year(due) > year)) AS due_on"
        dated_counts = sparse_lookup(counts, change_dates, REGION).selectExpr(
            *counts.columns, next_change_expr
        )
        parts = sparse_lookup(
            dated_counts,
            _resolve_successor_shares(transfers, change_dates),
            _HANDOVER_KEY,
        ).selectExpr(
            *without(CELL, "region"),
            "coalesce(heir, region) AS region",
            "if(heir != region, region, NULL) AS former_region",
            "share",
            "value",
        )
        reallocated_df = _sum_parts_by_cell(materialize_if_needed(parts))
        ignored_df = validated_df.filter("reason IS NOT NULL")
        return save_tables(
            output_dir, series=reallocated_df, ignored_successions=ignored_df
        )["series"]


@partitioned_by_key(without(SERIES, "unit"))
def _sum_parts_by_cell(parts: DataFrame) -> DataFrame:
    """Sum the share-weighted values per target cell.

    Duplicates of a source cell map to the same targets, where they are deduplicated first.
    """
    return (
        cell_values(parts, "former_region", "share")
        .groupBy(*without(CELL, "unit"))
        .agg(
            F.sum(expr("value * coalesce(share, 1)")).alias("value"),
            count("*").alias("sources"),
            count_if(col("value").isNull()).alias("null_sources"),
        )
        .withColumn("value", expr("if(null_sources = 0, value, NULL)"))
    )


def _resolve_successor_shares(
    transfers: DataFrame, change_dates: DataFrame
) -> DataFrame:
    """Return each successor's (``heir``) ``share`` of each handover after all later changes.

    Uses path doubling: each iteration self-joins the paths, doubling the resolved chain length.
    """
    totals = transfers.groupBy(*_HANDOVER_KEY).agg(
        F.sum("population_share").alias("total")
    )
    successor_dates = change_dates.withColumnRenamed("region", "new_region")
    edges = lookup(
        lookup(transfers, totals, _HANDOVER_KEY),
        successor_dates,
        ["publisher_id", "new_region"],
    )
    paths = edges.selectExpr(
        *_HANDOVER_KEY,
        "new_region AS heir",
        "array_min(filter(dates, due -> due > due_on)) AS heir_due_on",
        "population_share / total AS share",
    )
    iteration = IterationScratch()
    join_keys = ["publisher_id", "heir", "heir_due_on"]
    while not (unresolved_paths := paths.filter("heir_due_on IS NOT NULL")).isEmpty():
        with iteration.step():
            next_paths = paths.toDF(
                *join_keys, "next_heir", "next_due_on", "next_share"
            )
            extended_paths = lookup(
                unresolved_paths, next_paths, join_keys, "inner"
            ).selectExpr(
                *_HANDOVER_KEY, "next_heir", "next_due_on", "share * next_share"
            )
            all_paths = paths.filter("heir_due_on IS NULL").union(extended_paths)
            by_endpoints = all_paths.groupBy(*_HANDOVER_KEY, "heir", "heir_due_on")
            paths = materialize(by_endpoints.agg(F.sum("share").alias("share")))
    return paths.groupBy(*_HANDOVER_KEY, "heir").agg(F.sum("share").alias("share"))


@partitioned_by_key(SERIES)
def series_breaks(
    observations: DataFrame, successions: DataFrame, min_jump: float = 1.2
) -> DataFrame:
    """Find the years in which a series has a permanent level shift.

    A level is the median of three consecutive values. Both the year's value and the level starting
    at that year must differ from the previous value and level by more than a factor of
    ``min_jump``, in the same direction. Two consecutive jumps that cancel out to within 10% are
    treated as a temporary shift and excluded. ``territorial`` flags breaks that coincide with a
    change to the region's territory.
    """
    year_window = Window.partitionBy(*SERIES).orderBy("year")

    def rolling_median(*offsets: int):
        values = array(*(lag("value", offset).over(year_window) for offset in offsets))
        return when(size(array_compact(values)) == 3, sort_array(values)[1])

    yearly_df = yearly_values(
        observations.filter(is_level()).filter("value > 0")
    ).withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "previous": lag("value").over(year_window),
            "level_before": rolling_median(3, 2, 1),
            "level_after": rolling_median(0, -1, -2),
        }
    )
    before_cols = ("previous", "level_before")
    after_cols = ("value", "level_after")
    rise_ratio = least(*after_cols) / greatest(*before_cols)
    fall_ratio = least(*before_cols) / greatest(*after_cols)
    jumps = yearly_df.na.drop(subset=["level_before", "level_after"]).filter(
        greatest(rise_ratio, fall_ratio) > min_jump
    )
    ratio = col("level_after") / col("level_before")
    net_ratios = (ratio * lag(ratio, offset).over(year_window) for offset in (1, -1))
    is_temporary = greatest(
        *((net_ratio > 0.9) & (net_ratio < 1.1) for net_ratio in net_ratios), lit(False)
    )
    breaks = jumps.withColumns({"ratio": ratio, "undone": is_temporary}).filter(
        "NOT undone"
    )

    affected_regions = successions.selectExpr(
        "*", "explode(array(old_region, new_region)) AS region"
    )
    change_years = affected_regions.groupBy(*REGION).agg(
        collect_set(year("effective_on")).alias("changes")
    )
    return lookup(breaks, change_years, REGION).selectExpr(
        *CELL,
        "previous_year",
        "level_before",
        "level_after",
        "ratio",
        "exists(changes, at -> at > previous_year AND at <= year) IS TRUE AS territorial",
    )
