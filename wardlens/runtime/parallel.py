"""Helpers for increasing parallelism and shipping code to the executors."""

import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.sizing import estimate_input_bytes, is_small_input

T = TypeVar("T")

_BYTES_PER_TASK = 100_000


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently in the caller's job group and wait for all of their results."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input that would otherwise be processed as one split on one core.

    Large inputs already have enough parallelism and are not shuffled.
    """
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        input_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions > 1 and is_small_input(df)
        else df
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
