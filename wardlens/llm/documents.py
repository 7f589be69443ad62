"""Shared helpers that corpus operators use to identify documents and add columns to them.

A corpus has ``doc_id`` and ``text`` columns, and may have others. All operators follow these rules:

- A null text is treated as an empty string. Texts are never truncated.
- A document's key is the combination of its id and its text. A null id is therefore valid and
  sorts first, and rows with the same id but different texts are different documents.
- An output column overwrites an input column of the same name. Other input columns do not affect
  the result, regardless of their names.
- An empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.arrays import CHUNK_BYTES, chunk_by_text_size
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import configured

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Return the ``doc`` column, a non-null composite document key that sorts by id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even inside a higher-order function."""
    return transform(array(value), lambda evaluated: fn(evaluated))[0]


def join_document_result(
    docs: DataFrame, results: DataFrame, result: Column, name: str
) -> DataFrame:
    """Left join ``result`` from a table with at most one row per ``doc``; null if unmatched."""
    join_key = temp_column_name()
    keyed_df = results.select(col("doc").alias(join_key), result.alias(name))
    return (
        docs.drop(name)
        .join(keyed_df, document_key() == col(join_key), "left")
        .drop(join_key)
    )


def with_text_metrics(
    docs: DataFrame,
    schema: str,
    metrics_fn: Callable[[pa.RecordBatch], dict],
    *input_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn`` one chunk of rows at a time.

    Only ``text`` and ``input_cols`` are sent to the Python workers, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_text_size(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield pa.record_batch(metrics_fn(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    metrics_udf = arrow_udf(compute_metrics, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    metrics_df = docs.withColumn(
        temp_col, metrics_udf(struct(text_or_empty(), *input_cols))
    )
    return metrics_df.withColumns(
        {field: col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def repartition_for_write(frame: DataFrame, num_files: int) -> DataFrame:
    """Route each input partition to one of ``num_files`` partitions, one per output file.

    Small files are expensive: on a mounted directory, Hadoop without its native library spawns
    several processes from the executor for each file. Unlike ``coalesce``, this preserves the
    number and size of the upstream tasks.
    """
    return frame.repartitionById(num_files, spark_partition_id() % num_files)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared scratch directory and clean up its shuffle files.

    Downstream steps read the staged table, so they survive executor loss, and a multi-step job
    only needs enough local disk for one step.
    """
    with configured(frame.sparkSession, _STAGING_SETTINGS):
        return materialize(frame)
