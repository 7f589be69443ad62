"""Helpers to pivot, unpivot and select one row per group by aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, stack, struct, when


def pivot_max(
    df: DataFrame,
    by: Sequence[str],
    predicates: Mapping[str, Column],
    *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per group, with a column for the maximum ``value`` matching each predicate.

    Duplicate rows do not affect the maximums, and a group with no matches still gets a row of
    nulls. Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    value = col("value")
    max_aggs = [
        F.max(when(predicate, value)).alias(name)
        for name, predicate in predicates.items()
    ]
    return df.groupBy(*by).agg(*max_aggs, *extra_aggs)


def stack_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    output_cols: Sequence[str],
    row_specs: Sequence[Sequence[object]],
) -> DataFrame:
    """Unpivot each row into one row per spec, a list of columns or literals for ``output_cols``."""
    exprs = [
        item if isinstance(item, Column) else lit(item)
        for spec in row_specs
        for item in spec
    ]
    return df.select(*id_cols, stack(lit(len(row_specs)), *exprs).alias(*output_cols))


def first_and_last_aggregates(
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
    where: Column | None = None,
) -> tuple[Column, Column]:
    """Return aggregates for a group's first and last row in ascending order, as structs.

    Both use map-side partial aggregation, so a skewed group costs no more than any other.
    """
    row = struct(*order_by, *value_cols)
    if where is not None:
        row = when(where, row)
    return F.min(row), F.max(row)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent predicate pushdown from re-evaluating it.

    The optimizer pushes a filter below a projection by inlining the expression into the filter. It
    does not do so for generator output, and exploding a single-element array preserves the rows.
    """
    return df.withColumn(output_col, explode(array(expr)))
