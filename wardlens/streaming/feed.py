"""Streaming source for corrections, read from a landing directory of Parquet revision files."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wardlens import schemas
from wardlens.runtime.filesystem import count_input_files

_MAX_ROWS_PER_FILE = 5_000_000
_SALT_BUCKETS = 64


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files in ``folder``, processing each file once regardless of its age."""
    reader = spark.readStream.schema(schemas.REVISIONS)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(folder)


def replay_revisions(
    revisions: DataFrame, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay archived revisions through a new ``folder`` to backfill or rebuild stream tables."""
    spark = revisions.sparkSession
    rows_per_file = min(ceil(revisions.count() / num_batches), _MAX_ROWS_PER_FILE)
    revisions.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    file_count = count_input_files(spark.read.schema(schemas.REVISIONS).parquet(folder))
    return read_feed(spark, folder, files_per_batch=ceil(file_count / num_batches))


def deduplicate_revisions(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``revision_id``, emitting each revision in the batch where it first arrives.

    The state store holds only the ids. A salted first pass prevents skew, so that no single task
    receives every copy of a heavily duplicated revision.
    """
    salted = stream.withColumn("salt", spark_partition_id() % _SALT_BUCKETS)
    partially_deduplicated = salted.dropDuplicates(["revision_id", "salt"]).drop("salt")
    return partially_deduplicated.dropDuplicates(["revision_id"])
