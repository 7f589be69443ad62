"""Size checks used to choose between a direct plan and a skew-aware one that splits hot keys."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


class ConfigurableLimit(NamedTuple):
    """A size limit that a session setting can override."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


SMALL_INPUT_BYTES = ConfigurableLimit("spark.wardlens.smallInputBytes", 16 << 20)
BROADCAST_BYTES = ConfigurableLimit("spark.wardlens.broadcastBytes", 64 << 20)
GROUP_ROWS = ConfigurableLimit("spark.wardlens.groupRows", 200_000)
TASK_ROWS = ConfigurableLimit("spark.wardlens.taskRows", 750_000)
SOLVER_ROWS = ConfigurableLimit("spark.wardlens.solverRows", 1_000_000)
SHARD_ROWS = ConfigurableLimit("spark.wardlens.shardRows", 20_000_000)
OPEN_FILES = ConfigurableLimit("spark.wardlens.openFiles", 200)
FILE_BYTES = ConfigurableLimit("spark.wardlens.fileBytes", 128 << 20)
SHUFFLE_PARTITIONS = ConfigurableLimit("spark.sql.shuffle.partitions", 200)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the smallest multiple of the core count with at most ``TASK_ROWS`` rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(num_rows / TASK_ROWS.of(spark) / num_cores), 1)


def output_file_count(df: DataFrame) -> int:
    """Return a file count of one per ``FILE_BYTES`` of input, capped at ``SHUFFLE_PARTITIONS``."""
    spark = df.sparkSession
    num_files = max(ceil(estimate_input_bytes(df) / FILE_BYTES.of(spark)), 1)
    return min(num_files, SHUFFLE_PARTITIONS.of(spark))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is less than a single task normally reads.

    Such an input is cheap to recompute. A small size in bytes does not imply a small row count.
    """
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES.of(df.sparkSession)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` from plan statistics, without running a job.

    Sources of unknown size are treated as very large.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the uncompressed size of ``df`` and return whether it is below the broadcast limit."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes < BROADCAST_BYTES.of(df.sparkSession)
