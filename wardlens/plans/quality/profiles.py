"""Data profiling for the store: row counts, duplicates, cardinality estimates and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    least,
    lit,
    row_number,
    xxhash64,
)

from wardlens import labels
from wardlens.operators.partitioning import partitioned_by_key
from wardlens.schemas import CELL, SERIES

# 2^14 HyperLogLog registers give a standard error of 0.8% using 8 to 16 KB per group.
_SKETCH_BITS = 14


def load_profile(observations: DataFrame) -> DataFrame:
    """Count numeric and flagged rows per publisher and table, with a breakdown by flag."""
    flag_counts = [
        expr(f"count_if(value IS NULL AND value_flag = '{flag}') AS {flag}_rows")
        for flag in labels.VALUE_FLAGS
    ]
    return observations.groupBy("publisher_id", "table_code").agg(
        count("*").alias("all_rows"),
        count("value").alias("numeric_rows"),
        expr("count_if(value IS NULL) AS flagged_rows"),
        *flag_counts,
    )


@partitioned_by_key(SERIES)
def duplicate_cells(observations: DataFrame) -> DataFrame:
    """Return cells with duplicate rows, and whether their values or flags conflict."""
    cells = observations.groupBy(*CELL).agg(
        count("*").alias("copies"),
        expr("count_if(value IS NULL) AS null_copies"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        # Hash the flags to keep a hash aggregate; min on a string would force a sort aggregate.
        expr(
            f"{_has_multiple_values('value')} OR {_has_multiple_values('xxhash64(value_flag)')} AS conflict"
        ),
    )
    return cells.filter("copies > 1")


def _has_multiple_values(column: str) -> str:
    """Build a SQL predicate for groups with multiple distinct values, counting null as a value."""
    return f"(count({column}) BETWEEN 1 AND count(*) - 1 OR NOT min({column}) <=> max({column}))"


def series_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct series and regions per table and year, per table, and overall.

    The fact table is scanned once. The rollups merge the HyperLogLog sketches of the finest grain.
    """
    # xxhash64 skips nulls, so also hash a null indicator per column to avoid key collisions.
    series_hash = expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in SERIES)})"
    )
    sketches = observations.groupBy("table_code", "year").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(series_hash, _SKETCH_BITS).alias("series"),
        hll_sketch_agg(xxhash64("region"), _SKETCH_BITS).alias("region"),
    )
    aggregates = [
        expr("zeroifnull(sum(row_count)) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(series)) AS series_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(region)) AS region_estimate"),
    ]
    by_table = sketches.groupingSets(
        [["table_code", "year"], ["table_code"]], "table_code", "year"
    )
    rollups = by_table.agg(
        expr("if(grouping(year) = 0, 'year', 'table') AS scope"), *aggregates
    )
    overall = sketches.agg(lit("all").alias("scope"), *aggregates)
    return rollups.unionByName(overall, allowMissingColumns=True).select(
        "scope", "table_code", "year", "row_count", "series_estimate", "region_estimate"
    )


def audit_sample(
    observations: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by publisher, table and flagged status, with sampling weights.

    The rows with the smallest id hashes are selected, so the sample does not depend on row
    order. Spark keeps only each task's top ``per_stratum`` rows per stratum before the shuffle.
    """
    stratum_key = ["publisher_id", "table_code", "flagged"]
    population = observations.withColumn("flagged", col("value").isNull())
    sample_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    ranked = population.withColumn("draw", row_number().over(sample_window))
    sampled = ranked.filter(col("draw") <= per_stratum)
    stratum_sizes = population.groupBy(*stratum_key).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_key).select(
        "id", *stratum_key, "value", "stratum_rows", weight.alias("weight")
    )
