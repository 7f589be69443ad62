"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.quality import catalog, integrity, profiles, reconciliation, repair
from wardlens.runtime.scratch import scratch_folder
from wardlens.sources.tables import Tables


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's numeric and flagged cells by table and flag."""
    return profiles.load_profile(Tables(spark, data_dir).observations)


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and conflicting cells that the indicator tables silently deduplicate."""
    return profiles.duplicate_cells(Tables(spark, data_dir).observations)


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and regions by table and year."""
    return profiles.series_counts(Tables(spark, data_dir).observations)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample for manual verification against the sources."""
    return profiles.audit_sample(Tables(spark, data_dir).observations)


def reconcile_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each national count with the sum of its regions."""
    tables = Tables(spark, data_dir)
    return reconciliation.region_totals(tables.observations, tables.states)


def reconcile_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count for all hospitals with the sum of its owner types."""
    return reconciliation.reconcile_owner_totals(Tables(spark, data_dir).observations)


def reconcile_derived_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published length of stay and occupancy with values derived from the counts."""
    return reconciliation.derived_rates(Tables(spark, data_dir).observations)


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return observations that fail validation against the measure catalog."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "validation")
    written = catalog.validate(tables.observations, tables.measure_catalog, folder)
    return written["quarantine"].select("id", "publisher_id", "value", "reason")


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's coverage of the expected measures in the reporting year."""
    tables = Tables(spark, data_dir)
    return catalog.indicator_coverage(tables.observations, tables.measure_catalog)


def measure_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog label for each unmatched measure label."""
    tables = Tables(spark, data_dir)
    return catalog.measure_label_audit(tables.observations, tables.measure_catalog)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and uniqueness violations in the store and the revisions."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "violations")
    return integrity.check_constraints(
        tables.observations, tables.states, tables.revisions, folder
    )


def region_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of region labels, which exact-match joins drop, to known regions."""
    tables = Tables(spark, data_dir)
    return integrity.region_label_repair(tables.observations, tables.states)


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned store with repaired labels and one valid row per cell, and return its rows."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "cleaned")
    cleaned = repair.repair_store(
        tables.observations, tables.states, tables.measure_catalog, folder
    )
    return cleaned.observations.drop("statistic")
