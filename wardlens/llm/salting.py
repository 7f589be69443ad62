"""Salted aggregations and joins that attach group results to rows without hot partitions.

Every row gets a salt. Each group is partially aggregated before the shuffle and records which
salts it contains. The result is replicated to only those salts, so a large group is joined across
many tasks, a small one adds no overhead, and no extra pass is needed to detect skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count, explode, lit, pmod, xxhash64

_SALT_BUCKETS = 1024


def with_salt(df: DataFrame, source_col: str | Column) -> DataFrame:
    """Add a ``salt`` hashed from ``source_col``, so it is deterministic across task retries."""
    return df.withColumn(
        "salt", pmod(xxhash64(source_col), lit(_SALT_BUCKETS)).cast("smallint")
    )


def aggregate_salted(
    salted_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group with its row count (``copies``), the aggregates and ``salts``."""
    row_count = count("*").alias("copies")
    salts = collect_set("salt").alias("salts")
    return salted_df.groupBy(*by).agg(row_count, *aggregates, salts)


def join_salted(
    salted_df: DataFrame,
    aggregated_df: DataFrame,
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to the output of ``aggregate_salted``, or a DataFrame derived from it."""
    exploded_df = aggregated_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(exploded_df, [*by, "salt"], how).drop("salt")
