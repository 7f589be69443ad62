"""Bed supply over time and by owner type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
    try_divide,
    year,
)

from wardlens import labels
from wardlens.functions.numbers import per_100k
from wardlens.operators.groups import group_rows
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import first_and_last_aggregates
from wardlens.plans.indicators.regions import (
    filter_known_regions,
    join_populated_regions,
)
from wardlens.plans.indicators.selection import is_measure, is_owner_total
from wardlens.plans.indicators.tables import ranking_order, pivot_measures
from wardlens.schemas import REGION

PUBLISHER_YEAR = ("publisher_id", "year")


def yearly_beds(observations: DataFrame) -> DataFrame:
    """Return the all-hospital ``beds`` per publisher, region label and year, excluding nulls."""
    beds = observations.filter(
        is_measure(labels.SUPPLY_MEASURES["beds"]) & is_owner_total()
    )
    non_null = beds.filter("year IS NOT NULL AND value IS NOT NULL")
    return non_null.groupBy(*REGION, "year").agg(F.max("value").alias("beds"))


def per_capita_as_of(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Compute yearly bed rates using the latest population as of the end of each year.

    Only a region's last entry of each year can match, so the register is reduced to one short
    array per region and the as-of join becomes an ordinary lookup join.
    """
    timelines = (
        register.filter("population > 0 AND as_of IS NOT NULL")
        .groupBy("region", year("as_of"))
        .agg(F.max(struct("as_of", "entry_id", "population")).alias("entry"))
        .groupBy("region")
        .agg(collect_list("entry").alias("timeline"))
    )
    latest = expr("array_max(filter(timeline, entry -> year(entry.as_of) <= year))")
    joined = lookup(yearly_beds(observations), timelines, ["region"]).withColumn(
        "entry", latest
    )
    beds_with_population = joined.selectExpr(
        *REGION, "year", "beds", "entry.population", "entry.as_of AS population_as_of"
    )
    return beds_with_population.withColumn("beds_per_100k", per_100k("beds", digits=1))


def disparity_over_time(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Measure regional inequality in bed rates per publisher and year with at least two regions.

    The population-weighted Gini coefficient sums rate differences over all pairs of regions. When
    sorted by rate, a region's rate is added for the population below it and subtracted for the
    population above, so a running sum of population gives the total without a self-join.
    """
    regions = join_populated_regions(
        yearly_beds(observations).filter("beds > 0"), states
    )
    rates = regions.withColumn("population", col("population").cast("double"))
    by_year = group_rows(
        rates.withColumn("rate", per_100k("beds")), PUBLISHER_YEAR, members=states
    )
    cumulative = by_year.with_running_sum(
        ["rate", "region"], "population", "through"
    ).with_stats(everyone=F.sum("population"), lowest=F.min("rate"))
    below_minus_above = "(2 * through - population - everyone) / everyone"
    totals = cumulative.rows.groupBy(*PUBLISHER_YEAR).agg(
        count("*").alias("regions"),
        avg("rate").alias("mean_rate"),
        per_100k("sum(beds)", "sum(population)").alias("weighted_rate"),
        expr("try_divide(max(rate), min(rate)) AS disparity_ratio"),
        expr(
            f"sum((rate - lowest) * population / everyone * {below_minus_above}) AS spread"
        ),
    )
    gini = try_divide("spread", "weighted_rate")
    return totals.filter("regions >= 2").withColumn("gini", gini).drop("spread")


def rank_movement(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Rank regions by bed rate each year, with the rank change from the previous calendar year."""
    regions = join_populated_regions(yearly_beds(observations), states)
    rates = regions.withColumn("beds_per_100k", per_100k("beds", digits=1))
    by_year = group_rows(rates, PUBLISHER_YEAR, members=states)
    ranked = by_year.with_place(ranking_order(desc("beds_per_100k"))).rows
    region_window = Window.partitionBy(*REGION).orderBy(col("year").cast("long"))
    previous_year = region_window.rangeBetween(-1, -1)
    return ranked.withColumn(
        "previous_place", F.max("place").over(previous_year)
    ).selectExpr(
        *REGION,
        "year",
        "beds_per_100k",
        "place",
        "previous_place",
        "previous_place - place AS climbed",
    )


def staffing_by_owner(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Compute bed share and beds per nurse by owner type, for regions reporting beds and nurses."""
    breakdowns = observations.filter(~is_owner_total() & col("year").isNotNull())
    staffed = pivot_measures(breakdowns).filter("beds > 0 AND fte_nursing > 0")
    by_owner = (
        filter_known_regions(staffed, states)
        .groupBy(*PUBLISHER_YEAR, "dimension_1")
        .agg(
            count("*").alias("regions"),
            F.sum("beds").alias("beds"),
            F.sum("fte_nursing").alias("fte_nursing"),
        )
    )
    with_totals = (
        group_rows(by_owner, PUBLISHER_YEAR).with_stats(all_beds=F.sum("beds")).rows
    )
    return with_totals.selectExpr(
        *by_owner.columns,
        "beds / all_beds AS bed_share",
        "beds / fte_nursing AS beds_per_nursing_fte",
    )


def bed_change_factors(trends: DataFrame) -> DataFrame:
    """Decompose each publisher's change in beds into case, length-of-stay and occupancy effects.

    Beds equal cases times length of stay divided by occupancy, up to a constant. The logarithmic
    mean Divisia index (LMDI) turns that product into additive effects, measured in beds. Data that
    violates the identity leaves an ``unexplained`` residual. The period runs from the first to the
    last year in which all four indicators are positive.
    """
    exponents = {"cases": 1, "stay": 1, "occupancy": -1}
    valid_years = trends.withColumnsRenamed(
        {"avg_length_of_stay_days": "stay", "bed_occupancy_pct": "occupancy"}
    ).filter(
        "year IS NOT NULL AND beds > 0 AND cases > 0 AND stay > 0 AND occupancy > 0"
    )
    first, last = first_and_last_aggregates(["year"], ["beds", *exponents])
    endpoints = valid_years.groupBy("publisher_id").agg(
        first.alias("a"), last.alias("z")
    )
    log_mean_beds = "coalesce(try_divide(z.beds - a.beds, ln(z.beds / a.beds)), a.beds)"
    effects = endpoints.filter("a.year < z.year").selectExpr(
        "publisher_id",
        "a.year AS first_year",
        "z.year AS last_year",
        "z.beds - a.beds AS bed_change",
        *[
            f"{exponent} * {log_mean_beds} * ln(z.{name} / a.{name}) AS {name}_effect"
            for name, exponent in exponents.items()
        ],
    )
    residual = expr("bed_change - cases_effect - stay_effect - occupancy_effect")
    return effects.withColumn("unexplained", residual)
