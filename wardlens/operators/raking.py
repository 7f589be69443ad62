"""Iterative proportional fitting of many two-way tables to their margins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlens.operators import kernels
from wardlens.operators.iterative import solve_groups
from wardlens.operators.joins import detect_hot_keys, salted_join
from wardlens.runtime.scratch import IterationScratch, materialize


def rake(cells: DataFrame, by: Sequence[str], sweeps: int) -> DataFrame:
    """Scale each table's rows and then its columns to their targets, for ``sweeps`` iterations.

    ``by`` identifies a table. Each cell has a ``row`` and a ``column`` label, and a positive
    ``start``, ``row_target`` and ``column_target``. The result adds an ``estimate`` column. Columns
    are scaled last, so they match their targets even when the two margins are inconsistent.
    """
    output_cols = [*by, "row", "column", "start", "estimate"]

    def rake_with_joins(df: DataFrame) -> DataFrame:
        scratch = IterationScratch()
        fitted = df.withColumn("estimate", col("start"))
        hot_keys = {
            axis: detect_hot_keys(df, [*by, axis]) for axis in ("row", "column")
        }
        for axis in ("row", "column") * sweeps:
            margin_sums = fitted.groupBy(*by, axis).agg(
                F.sum("estimate").alias("line_sum")
            )
            estimate = expr(f"estimate / line_sum * {axis}_target")
            with scratch.step():
                joined = salted_join(
                    fitted, margin_sums, [*by, axis], "left", hot_keys[axis]
                )
                fitted = materialize(
                    joined.withColumn("estimate", estimate).drop("line_sum")
                )
        return fitted.select(*output_cols)

    return solve_groups(
        cells,
        by,
        cells.withColumn("estimate", col("start")).select(*output_cols).schema,
        in_task=partial(kernels.raked, by=list(by), sweeps=sweeps),
        with_joins=rake_with_joins,
    )
