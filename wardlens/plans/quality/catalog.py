"""Validate observations against the measure catalog, a small fixed-size lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr, struct

from wardlens import labels
from wardlens.operators.joins import lookup
from wardlens.sources.outputs import save_tables

MEASURE_KEY = ("table_code", "measure")


def with_failure_reason(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation rule, or null for valid rows."""
    ranges = catalog.withColumnRenamed("unit", "range_unit")
    reason = expr("""CASE
        WHEN measure_id IS NULL THEN 'unknown_measure'
        WHEN year IS NULL THEN 'no_year'
        WHEN unit = range_unit AND value < min_value THEN 'below_min'
        WHEN unit = range_unit AND value > max_value THEN 'above_max'
    END""")
    joined = lookup(observations, ranges, MEASURE_KEY)
    return joined.select(*observations.columns, reason.alias("reason"))


def validate(
    observations: DataFrame, catalog: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write each observation to either ``accepted`` or ``quarantine``, and return both tables."""
    validated = with_failure_reason(observations, catalog)
    return save_tables(
        folder,
        accepted=validated.filter("reason IS NULL").drop("reason"),
        quarantine=validated.filter("reason IS NOT NULL"),
    )


def indicator_coverage(
    observations: DataFrame, catalog: DataFrame, year: int = labels.REPORTING_YEAR
) -> DataFrame:
    """Report whether each publisher has values for each catalog measure in ``year``."""
    coverage_key = ["publisher_id", "measure_id"]
    measure_ids = catalog.select(*MEASURE_KEY, "measure_id")
    observed_counts = (
        lookup(
            observations.filter(col("year") == year), measure_ids, MEASURE_KEY, "inner"
        )
        .groupBy(*coverage_key)
        .agg(
            count("*").alias("all_rows"),
            count("value").alias("numeric_rows"),
            expr("count(DISTINCT if(value IS NULL, NULL, region)) AS regions"),
        )
    )
    expected_ids = catalog.agg(collect_list("measure_id")).scalar()
    publishers = observations.select("publisher_id").distinct()
    expected = publishers.select(
        "publisher_id", explode(expected_ids).alias("measure_id")
    )
    status = expr("""CASE
        WHEN all_rows = 0 THEN 'absent' WHEN numeric_rows = 0 THEN 'all_flagged' ELSE 'present'
    END""")
    return (
        expected.join(observed_counts, coverage_key, "left")
        .na.fill(0)
        .withColumn("status", status)
    )


def measure_label_audit(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """List labels missing from the catalog, with the same table's closest label by edit distance."""
    by_label = observations.groupBy("publisher_id", *MEASURE_KEY)
    label_counts = by_label.agg(count("*").alias("observation_rows"))
    unmatched = lookup(
        label_counts, catalog.select(*MEASURE_KEY), MEASURE_KEY, "left_anti"
    )
    candidates = catalog.groupBy("table_code").agg(
        collect_list(struct("measure_id", "measure")).alias("choices")
    )
    nearest = expr("""array_min(transform(choices, choice ->
        struct(levenshtein(measure, choice.measure) AS distance, choice AS choice)))""")
    return (
        lookup(unmatched, candidates, ["table_code"])
        .withColumn("nearest", nearest)
        .withColumn("suggested_measure", col("nearest.choice.measure"))
        .select(*label_counts.columns, "suggested_measure", "nearest.distance")
    )
