"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from wardlens.operators.groups import SortOrder, group_rows
from wardlens.runtime.scratch import materialize

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the
# partition ID in the bits above.
_POSITION_BITS = 33
_BLOCK_BITS = 14


class NumberedRows(NamedTuple):
    """Numbered ``rows``, their ``total`` count, and non-null counts by column in ``filled``."""

    rows: DataFrame
    total: int
    filled: dict[str, int]


def number_rows_in_blocks(
    df: DataFrame, order_by: Sequence[str], output_col: str, counted: Sequence[str] = ()
) -> NumberedRows:
    """Assign row numbers 1..N. The last sort column must be a position, such as a line number.

    Positions are split into blocks so that even a single large file is numbered in parallel. Only
    the per-block counts are sorted and materialized; the rows are shuffled once, when they are read.
    """
    *source_cols, position_col = order_by
    block_cols = [*source_cols, "_block"]
    blocked = df.withColumn("_block", shiftright(position_col, _BLOCK_BITS))
    count_cols = {f"_filled_{column}": column for column in counted}
    count_aggs = (F.count(column).alias(alias) for alias, column in count_cols.items())
    sizes = materialize(
        blocked.groupBy(*block_cols).agg(F.count("*").alias("_rows"), *count_aggs)
    )
    total, *counts = (
        count or 0 for count in sizes.groupBy().sum("_rows", *count_cols).first()
    )

    global_group = group_rows(sizes.withColumn("_all", col("_rows") > 0), ["_all"])
    block_ends = global_group.with_running_sum(block_cols, "_rows", "_end").rows
    offsets = block_ends.selectExpr(*block_cols, "_end - _rows AS _before")
    row_in_block = row_number().over(Window.partitionBy("_key").orderBy(position_col))
    keyed = blocked.withColumn("_key", struct(*block_cols)).withColumn(
        output_col, row_in_block
    )
    offsets = offsets.select(struct(*block_cols).alias("_key"), "_before")
    numbered = keyed.join(offsets, "_key").withColumn(
        output_col, col("_before") + col(output_col)
    )
    return NumberedRows(
        numbered.drop("_key", "_block", "_before"), total, dict(zip(counted, counts))
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Assign row numbers 1..N by a sort order with no ties. The result is cheap to reuse.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = lit(list(offsets)).cast("array<bigint>")[partition_id]
    return indexed.withColumn(
        output_col, offset + col(output_col) % (1 << _POSITION_BITS)
    )
