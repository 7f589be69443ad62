"""Bin-pack tokenized documents into training sequences without unnecessary splitting."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm import arrays
from wardlens.llm.bin_completion import pack_bins
from wardlens.llm.documents import stage, temp_column_name
from wardlens.runtime.sizing import SHUFFLE_PARTITIONS


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_rows: int = 10_000,
    steps_per_row: int = 500,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows in a sequence are contiguous from offset 0. A full-length row gets its own sequence. The
    rest are hash-partitioned into shards of about ``shard_rows`` rows, and each shard is packed by
    bin completion with a search budget of ``shard_rows * steps_per_row`` steps. Shards have the
    same length distribution, so each adds about half a sequence of overhead.

    Every row is assigned exactly once, including duplicates, and rows of equal length are
    interchangeable. A null or out-of-range length raises ``ValueError``. Empty input returns an
    empty DataFrame.
    """
    id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = stage(pieces.withColumn(id_col, monotonically_increasing_id()))
    length = col("length")
    n_short, n_invalid = indexed_pieces.agg(
        count_if(length < capacity),
        count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} rows have no length from 1 to {capacity}")

    short_pieces = indexed_pieces.filter(length < capacity)
    n_shards = n_short // shard_rows + 1
    pack_shard = partial(
        _pack_shard, capacity=capacity, max_steps=shard_rows * steps_per_row
    )
    assignments = (
        short_pieces.select(col(id_col).alias("item"), "length")
        .withColumn("shard", pmod(xxhash64("item"), lit(n_shards)))
        # Shards are small but expensive to pack, so stop Spark coalescing them into a few tasks.
        .repartition(min(n_shards, SHUFFLE_PARTITIONS.of(pieces.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: pack_shard(shard),
            "item bigint, sequence_id bigint, offset bigint",
        )
    )
    singleton_columns = {"sequence_id": col(id_col), "offset": lit(0).cast("long")}
    full_pieces = indexed_pieces.filter(length == capacity).withColumns(
        singleton_columns
    )
    return full_pieces.unionByName(
        short_pieces.join(assignments.withColumnRenamed("item", id_col), id_col)
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_to_pieces`` output into one row of ``ids`` per sequence.

    ``doc_ids`` and ``offsets`` mark the piece boundaries a trainer needs to mask cross-document
    attention.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one shard. The result is independent of input row order."""
    shard = shard.sort_by([("length", "ascending"), ("item", "ascending")])
    bins = pack_bins(shard["length"].to_pylist(), capacity, max_steps)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    items = np.empty_like(lengths)
    items[np.argsort(lengths, kind="stable")] = shard["item"].to_numpy()
    counts = np.array([len(sizes) for sizes in bins])
    bin_start_idx = np.repeat(arrays.lengths_to_offsets(counts)[:-1], counts)
    offsets = arrays.lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": items,
            "sequence_id": items[bin_start_idx],
            "offset": offsets[:-1] - offsets[bin_start_idx],
        }
    )
