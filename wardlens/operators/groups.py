"""Skew-safe window operations: row numbers, running sums, medians and group aggregates.

A window function processes each group in a single task, so ``group_rows`` uses one only for groups
known to be within the size limit. Oversized groups get the same columns from distributed plans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lead,
    lit,
    median,
    spark_partition_id,
    zeroifnull,
)

from wardlens.operators.joins import join_on, lookup
from wardlens.runtime.scratch import materialize
from wardlens.runtime.sizing import (
    GROUP_ROWS,
    SHUFFLE_PARTITIONS,
    ConfigurableLimit,
    is_small_input,
)

SortOrder = Sequence[str | Column]


def group_rows(
    df: DataFrame, by: Sequence[str], members: DataFrame | None = None
) -> GroupedRows:
    """Group ``df`` by one or more columns, treating null keys as equal.

    ``members`` is an optional table whose row count bounds the group size, such as the region
    dimension for groups of regions. If it fits in one task, the group size check is skipped.
    """
    if members is None and is_small_input(df):
        members = df
    if members is not None and members.count() <= GROUP_ROWS.of(df.sparkSession):
        return GroupedRows(by, df, None)
    return GroupedRows(by, *split_by_group_size(df, by, GROUP_ROWS))


def group_rows_by_member_counts(
    df: DataFrame, by: Sequence[str], members: DataFrame
) -> GroupedRows:
    """Like ``group_rows``, but use a narrow ``members`` table when ``df`` is expensive to compute.

    ``members`` has some of the ``by`` columns, and its row count per key must be an upper bound on
    the group size. Only rows whose key has too many members are materialized and counted.
    """
    member_keys = [column for column in by if column in members.columns]
    if (
        oversized_keys_df := _find_oversized_groups(members, member_keys, GROUP_ROWS)
    ) is None:
        return GroupedRows(by, df, None)
    known_small_df = lookup(
        df, oversized_keys_df, member_keys, "left_anti", nulls_match=True
    )
    candidates_df = lookup(
        df, oversized_keys_df, member_keys, "left_semi", nulls_match=True
    )
    small_df, oversized_df = split_by_group_size(candidates_df, by, GROUP_ROWS)
    return GroupedRows(by, known_small_df.unionByName(small_df), oversized_df)


def split_by_group_size(
    df: DataFrame, by: Sequence[str], limit: ConfigurableLimit
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups within the limit and oversized groups (None if there are none)."""
    df = materialize(df)
    if (oversized_keys_df := _find_oversized_groups(df, by, limit)) is None:
        return df, None
    return (
        lookup(df, oversized_keys_df, by, "left_anti", nulls_match=True),
        lookup(df, oversized_keys_df, by, "left_semi", nulls_match=True),
    )


def _find_oversized_groups(
    df: DataFrame, by: Sequence[str], limit: ConfigurableLimit
) -> DataFrame | None:
    oversized_keys_df = (
        df.groupBy(*by).count().filter(col("count") > limit.of(df.sparkSession))
    )
    return None if oversized_keys_df.isEmpty() else materialize(oversized_keys_df)


@dataclass(frozen=True)
class GroupedRows:
    """Rows split by whether their group fits in one task. Each ``with_*`` method adds columns."""

    by: Sequence[str]
    fitting: DataFrame
    oversized: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return (
            self.fitting
            if self.oversized is None
            else self.fitting.unionByName(self.oversized)
        )

    def with_place(self, order_by: SortOrder, name: str = "place") -> GroupedRows:
        """Add a 1-based row number within each group. The ordering must have no ties."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.by).orderBy(*order_by)
        )
        return self._add(
            {name: row_number.cast("long")},
            lambda df: _range_partitioned_running_sum(
                df, self.by, order_by, lit(1), name
            ),
        )

    def with_running_sum(
        self, order_by: SortOrder, value: str | Column, name: str
    ) -> GroupedRows:
        """Add an inclusive running sum of a non-null value. The ordering must have no ties."""
        return self._add(
            {name: _running_sum(value, self.by, order_by)},
            lambda df: _range_partitioned_running_sum(
                df, self.by, order_by, value, name
            ),
        )

    def with_stats(self, **aggregates: Column) -> GroupedRows:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.by)
        return self._add(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()},
            lambda df: _join_aggregates(df, df, self.by, aggregates),
        )

    def with_median(self, column: str, name: str) -> GroupedRows:
        """Add the exact group median, averaging the two middle values for an even count."""

        def add_median_from_counts(df: DataFrame) -> DataFrame:
            candidates_df = _median_candidates(df, self.by, column)
            return _join_aggregates(df, candidates_df, self.by, {name: avg(column)})

        return self._add(
            {name: median(column).over(Window.partitionBy(*self.by))},
            add_median_from_counts,
        )

    def with_next(self, row_number_col: str, column: str, name: str) -> GroupedRows:
        """Add the next row's ``column`` by ``row_number_col``, or null for a group's last row."""

        def add_lead_by_self_join(df: DataFrame) -> DataFrame:
            df = materialize(df)
            shifted_df = df.selectExpr(
                *self.by,
                f"{row_number_col} - 1 AS {row_number_col}",
                f"{column} AS {name}",
            )
            return join_on(
                df, shifted_df, [*self.by, row_number_col], "left", nulls_match=True
            )

        next_value = lead(column).over(
            Window.partitionBy(*self.by).orderBy(row_number_col)
        )
        return self._add({name: next_value}, add_lead_by_self_join)

    def _add(
        self,
        window_columns: dict[str, Column],
        fallback: Callable[[DataFrame], DataFrame],
    ) -> GroupedRows:
        oversized_df = None if self.oversized is None else fallback(self.oversized)
        return GroupedRows(
            self.by, self.fitting.withColumns(window_columns), oversized_df
        )


def _running_sum(
    value: str | Column,
    by: Sequence[str],
    order_by: SortOrder,
    end: int = Window.currentRow,
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return F.sum(value).over(window)


def _range_partitioned_running_sum(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value: str | Column,
    name: str,
) -> DataFrame:
    """Compute a running sum per range partition, offset by the totals of earlier partitions."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    ranged_df = df.repartitionByRange(
        SHUFFLE_PARTITIONS.of(df.sparkSession), *by, *order_by
    )
    partitioned_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
    partition_keys = (*by, "_slice")

    # Only a partition's first group can continue from an earlier one, so each has at most one offset.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_keys,
            _running_sum("_total", by, ["_slice"], end=-1).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    joined_df = join_on(
        partitioned_df, broadcast(offsets_df), partition_keys, "left", nulls_match=True
    )
    running_total = _running_sum(value, partition_keys, order_by) + zeroifnull("_carry")
    return joined_df.withColumn(name, running_total).drop("_slice", "_carry")


def _join_aggregates(
    df: DataFrame,
    source: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return lookup(df, source.groupBy(*by).agg(*agg_exprs), by, nulls_match=True)


def _median_candidates(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return each group's one or two distinct middle values, using cumulative counts."""
    value_counts_df = materialize(
        df.na.drop(subset=column).groupBy(*by, column).count()
    )
    cumulative_df = _range_partitioned_running_sum(
        value_counts_df, by, [column], "count", "through"
    )
    with_size_df = _join_aggregates(
        cumulative_df, value_counts_df, by, {"size": F.sum("count")}
    )
    return with_size_df.filter("size BETWEEN 2 * (through - count) AND 2 * through")
