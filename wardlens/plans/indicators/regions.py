"""Joins between observations and the region dimension. Labels must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wardlens import labels
from wardlens.functions.numbers import per_100k
from wardlens.operators.joins import lookup
from wardlens.plans.indicators.selection import is_count
from wardlens.schemas import REGION


def filter_known_regions(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose region is in ``states``, excluding the national total and misspellings."""
    return lookup(df, states.select("region"), ["region"], "left_semi")


def join_populated_regions(df: DataFrame, states: DataFrame) -> DataFrame:
    """Inner join to regions with a positive population, adding ``code`` and ``population``."""
    populated = states.filter("population > 0").select("region", "code", "population")
    return lookup(df, populated, ["region"], "inner")


def region_membership(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Count rows per publisher and region label, flagging known regions and the national total."""
    label_counts = observations.groupBy(*REGION).count()
    known_regions = states.select("region", lit(True).alias("listed"))
    return lookup(label_counts, known_regions, ["region"]).select(
        *REGION,
        col("listed").isNotNull().alias("is_state"),
        (col("region") == labels.NATION).alias("is_national"),
        col("count").alias("observation_rows"),
    )


def with_population(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region's ``population`` to each observation, and a ``per_100k`` rate to counts."""
    joined = lookup(observations, states.select("region", "population"), ["region"])
    return joined.withColumn("per_100k", when(is_count(), per_100k("value", digits=1)))
