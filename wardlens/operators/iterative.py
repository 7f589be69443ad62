"""Run iterative algorithms on many independent groups with highly skewed sizes."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wardlens.operators.groups import split_by_group_size
from wardlens.runtime.scratch import materialize
from wardlens.runtime.sizing import SOLVER_ROWS


def solve_groups(
    df: DataFrame,
    by: Sequence[str],
    schema: StructType | str,
    *,
    in_task: Callable[[pa.Table], pa.Table],
    with_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve each group with the cheapest strategy that its row count allows.

    Groups that fit in one task are shuffled once and passed to ``in_task`` a hash bucket at a time.
    Larger groups use ``with_joins``, which costs a shuffle per iteration but has no size limit.
    """
    spark = df.sparkSession
    small_df, oversized_df = split_by_group_size(df, by, SOLVER_ROWS)
    num_buckets = (
        spark.sparkContext.defaultParallelism
        + small_df.count() // SOLVER_ROWS.of(spark)
    )
    bucketed_df = small_df.withColumn("_bucket", pmod(xxhash64(*by), lit(num_buckets)))
    # Spark inspects the signature to decide what to pass; the lambda ensures it passes only the table.
    solved_df = bucketed_df.groupBy("_bucket").applyInArrow(
        lambda table: in_task(table), schema
    )
    return (
        solved_df
        if oversized_df is None
        else solved_df.unionByName(with_joins(materialize(oversized_df)))
    )
