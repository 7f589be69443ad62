"""Rankings, extremes, medians and min-max scaling within peer groups.

A peer group holds one publisher's values for one measure, breakdown and year across its populated
regions. Counts are normalised per 100,000 inhabitants; all other units are compared unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, percentile_approx, when

from wardlens.functions.numbers import per_100k, min_max_scale
from wardlens.operators.groups import GroupedRows, group_rows_by_member_counts
from wardlens.operators.partitioning import hash_prefixed_key, apply_partitioned_by_key
from wardlens.operators.reshape import first_and_last_aggregates
from wardlens.plans.indicators.regions import join_populated_regions
from wardlens.plans.indicators.selection import cell_values, is_count
from wardlens.plans.indicators.tables import ranking_order
from wardlens.runtime.sizing import GROUP_ROWS
from wardlens.schemas import CELL, REGION, without

PEER_GROUP_KEY = without(CELL, "region")

# A transformation of scores that processes each peer group independently.
Comparison = Callable[[DataFrame], DataFrame]

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def region_scores(
    observations: DataFrame, states: DataFrame, compare: Comparison | None = None
) -> DataFrame:
    """Return each region's ``code`` and ``score`` per peer group, null if all cells are flagged.

    ``compare`` is applied to the scores in the tasks that compute them, without another shuffle.
    """

    def compute_scores(df: DataFrame) -> DataFrame:
        cells = cell_values(df, "code")
        scores = cells.selectExpr(*PEER_GROUP_KEY, "region", "code", "value AS score")
        return compare(scores) if compare else scores

    score = when(is_count(), per_100k("value")).otherwise(col("value"))
    values = observations.select(*CELL, "value")
    scored = join_populated_regions(values, states).withColumn("value", score)
    return apply_partitioned_by_key(
        scored, PEER_GROUP_KEY, compute_scores, measured=observations
    )


def non_null_region_scores(
    observations: DataFrame, states: DataFrame, compare: Comparison | None = None
) -> DataFrame:
    """Return ``region_scores`` for regions with a non-null score only."""
    return region_scores(observations.filter("value IS NOT NULL"), states, compare)


def regional_extremes(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Return each peer group's highest and lowest scores, their ratio and the unweighted mean."""
    top, bottom = first_and_last_aggregates(ranking_order(-col("score")), ["score"])

    def aggregate_extremes(scores: DataFrame) -> DataFrame:
        return scores.groupBy(*hash_prefixed_key(PEER_GROUP_KEY)).agg(
            count("*").alias("regions"),
            top.alias("top"),
            bottom.alias("bottom"),
            avg("score").alias("mean_score"),
        )

    extremes = non_null_region_scores(observations, states, aggregate_extremes)
    return extremes.selectExpr(
        *PEER_GROUP_KEY,
        "regions",
        "top.region AS highest_region",
        "top.score AS highest_score",
        "bottom.region AS lowest_region",
        "bottom.score AS lowest_score",
        "try_divide(top.score, bottom.score) AS disparity_ratio",
        "mean_score",
    )


def rank_regions(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Rank regions by descending score within each peer group and add the group size."""

    def with_rank(scores: DataFrame) -> DataFrame:
        groups = _group_by_peers(scores, observations, states)
        ranked = groups.with_place(ranking_order(desc("score"))).with_stats(
            regions=count("*")
        )
        return ranked.rows.drop("code")

    return non_null_region_scores(observations, states, with_rank)


def median_split(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Add each peer group's exact median and flag the regions scoring at or above it."""

    def with_median(scores: DataFrame) -> DataFrame:
        groups = _group_by_peers(scores.drop("code"), observations, states)
        return groups.with_median("score", "median_score").rows

    scores_with_median = non_null_region_scores(observations, states, with_median)
    return scores_with_median.withColumn("upper_half", expr("score >= median_score"))


def minmax_scale(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Min-max scale scores to [0, 1] per peer group. Flagged regions get a null ``shade``."""

    def with_range(scores: DataFrame) -> DataFrame:
        groups = _group_by_peers(scores.drop("code"), observations, states)
        return groups.with_stats(low=F.min("score"), high=F.max("score")).rows

    scores_with_range = region_scores(observations, states, with_range)
    return scores_with_range.withColumn(
        "shade", min_max_scale("score", "low", "high")
    ).drop("low", "high")


def rate_quantiles(
    observations: DataFrame, states: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of each count per 100,000 inhabitants, over all publishers' regions.

    Groups span the whole store, so this uses a mergeable sketch. Each quantile is an observed
    rate with a relative rank error of at most ``1 / accuracy``.
    """
    group_key = without(PEER_GROUP_KEY, "publisher_id", "unit")
    counts = join_populated_regions(
        observations.filter(is_count()).filter("value IS NOT NULL"), states
    )
    sketch = percentile_approx(per_100k("value"), list(QUANTILES.values()), accuracy)
    group_stats = counts.groupBy(*group_key).agg(
        count("*").alias("rate_count"), sketch.alias("quantiles")
    )
    quantile_columns = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return group_stats.selectExpr(*group_key, "rate_count", *quantile_columns)


def _group_by_peers(
    scores: DataFrame, observations: DataFrame, states: DataFrame
) -> GroupedRows:
    """Group scores by peer group, bounding group size by the known and per-publisher region counts."""
    if states.count() <= GROUP_ROWS.of(states.sparkSession):
        return GroupedRows(PEER_GROUP_KEY, scores, None)
    return group_rows_by_member_counts(
        scores, PEER_GROUP_KEY, observations.select(*REGION).distinct()
    )
