"""Partitioning by key to limit the rows per task when grouping a large table.

An aggregation that barely reduces its input holds a whole input split in memory, then a whole
shuffle partition. Neither has a row limit, and strings take far more space in memory than in
Parquet.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardlens.runtime.sizing import TASK_ROWS, is_small_input, task_count

# Skew is detected per hash bucket. With many buckets per task, few keys share one with a hot key.
_BUCKETS_PER_TASK = 16


def apply_partitioned_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    measured: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to ``df``, repartitioning large inputs by ``key_cols`` first.

    The transform's aggregations and windows must never span different keys. Rows are shuffled once,
    into a number of partitions based on the row count, and the whole transform runs on those. Hot
    keys with too many rows for one task skip that shuffle and rely on map-side aggregation. If
    ``df`` is expensive to compute, pass a table with the same keys as ``measured`` to count instead.
    """
    spark = df.sparkSession
    measured = df if measured is None else measured
    max_rows = TASK_ROWS.of(spark)
    if is_small_input(measured) or (row_count := measured.count()) <= max_rows:
        return transform(df)
    num_tasks = task_count(spark, row_count)
    bucket = pmod(xxhash64(*key_cols), lit(num_tasks * _BUCKETS_PER_TASK))
    hot_buckets = (
        measured.groupBy(bucket).count().filter(col("count") > max_rows).collect()
    )
    if not hot_buckets:
        return transform(df.repartition(num_tasks, *key_cols))
    is_hot = bucket.isin([bucket_id for bucket_id, _ in hot_buckets])
    return transform(df.filter(~is_hot).repartition(num_tasks, *key_cols)).unionByName(
        transform(df.filter(is_hot))
    )


def partitioned_by_key(key_cols: Sequence[str]) -> Callable:
    """Decorate a function to run through ``apply_partitioned_by_key`` on its first argument."""

    def decorator(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(func)
        def wrapper(observations: DataFrame, *args, **kwargs) -> DataFrame:
            return apply_partitioned_by_key(
                observations, key_cols, lambda df: func(df, *args, **kwargs)
            )

        return wrapper

    return decorator


def hash_prefixed_key(key_cols: Sequence[str]) -> list[Column | str]:
    """Prefix a grouping key with its hash so that sorts avoid most long string comparisons."""
    return [xxhash64(*key_cols), *key_cols]
