"""Helpers for selecting values from the long table. All predicates push down to the Parquet scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlens import labels
from wardlens.labels import Measure
from wardlens.schemas import CELL


def cell_values(observations: DataFrame, *carried: str) -> DataFrame:
    """Return the maximum ``value`` per cell, keeping ``carried`` columns determined by its key."""
    return observations.groupBy(*CELL, *carried).agg(F.max("value").alias("value"))


def is_measure(measure: Measure) -> Column:
    spellings = (
        [measure.label] if isinstance(measure.label, str) else list(measure.label)
    )
    return (col("table_code") == measure.table_code) & col("measure").isin(spellings)


def measure_predicates(measures: Mapping[str, Measure]) -> dict[str, Column]:
    return {name: is_measure(measure) for name, measure in measures.items()}


def in_measure_tables(measures: Mapping[str, Measure]) -> Column:
    """Match all rows in the measures' tables, as other measures also show that a group exists."""
    return col("table_code").isin(
        sorted({measure.table_code for measure in measures.values()})
    )


def is_owner_total() -> Column:
    """Match all-hospital totals, to avoid double counting the breakdown by owner."""
    return col("dimension_1") == labels.ALL_OWNERS


def is_count() -> Column:
    return col("unit") == labels.COUNT_UNIT


def is_level() -> Column:
    """Match level values, excluding changes and indices published under the same label."""
    return col("unit").isin(*labels.LEVEL_UNITS)
