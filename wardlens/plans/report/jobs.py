"""Jobs that publish the report. Each stages all of its outputs before replacing any."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from wardlens import labels
from wardlens.labels import Measure
from wardlens.plans.ingest.jobs import load_workbooks, source_fingerprint
from wardlens.plans.maps.datasets import choropleth
from wardlens.plans.report import charts, findings
from wardlens.plans.report.results import Analysis, read_documents, read_table
from wardlens.plans.upkeep.revisions import apply_revisions
from wardlens.runtime.scratch import materialize, scratch_scope
from wardlens.sources.boundaries import read_features
from wardlens.sources.deliveries import WORKBOOK_FILES
from wardlens.sources.outputs import OutputFolder, save_tables
from wardlens.sources.store import Store
from wardlens.sources.versions import parquet_writers

# Maps each output to the column summarized in the manifest.
_HEADLINES = {
    "national_trends": "beds",
    "capacity_by_state": "beds_per_100k",
    "staffing_by_state": "nursing_fte_per_bed",
    "findings": "number_value",
    "trend_dataset": "index_value",
    "stay_length_dataset": "axis_max",
    "capacity_ranking": "mean_rate",
    "staffing_ranking": "median_ratio",
    "choropleth_dataset": "shade",
}


def publish_report(
    spark: SparkSession,
    store_path: str,
    output_folder: str,
    boundary_files: DataFrame,
    year: int = labels.REPORTING_YEAR,
    measures: Mapping[str, Measure] = labels.SUPPLY_MEASURES,
    metric: str = "beds_per_100k",
) -> DataFrame:
    """Publish the result tables, findings and chart datasets for a store.

    The regional outputs cover ``year`` and use the labels in ``measures``, and the map is shaded
    by ``metric``. Section names in the findings are fixed, regardless of ``year``.

    Fails before writing anything if the store is missing. Returns a manifest computed from the
    published files: per publisher and output, the row count and the non-null count and maximum
    of the summary column.
    """
    output = OutputFolder(spark, output_folder)
    features = read_features(boundary_files)
    with scratch_scope():
        analysis = Analysis(Store(spark, store_path), year, measures)
        trends = analysis.trends
        supply = analysis.supply
        states = analysis.states
        datasets = {
            "trend_dataset": charts.trend_dataset(trends),
            "stay_length_dataset": charts.stay_length_dataset(trends),
            "capacity_ranking": charts.capacity_ranking(supply, states),
            "staffing_ranking": charts.staffing_ranking(supply, states),
            "choropleth_dataset": choropleth(features, supply, states, metric),
        }
        output.publish(**analysis.result_writers(), **parquet_writers(datasets))

    def read_output(name: str) -> DataFrame:
        if name in datasets:
            return spark.read.schema(datasets[name].schema).parquet(output.path(name))
        if name == "findings":
            return findings.flatten_documents(read_documents(output))
        return read_table(output, name)

    summary_values = [
        read_output(name).select("publisher_id", lit(name), column)
        for name, column in _HEADLINES.items()
    ]
    return (
        reduce(DataFrame.union, summary_values)
        .toDF("publisher_id", "output_name", "headline")
        .groupBy("publisher_id", "output_name")
        .agg(
            count("*").alias("row_count"),
            count("headline").alias("filled_count"),
            F.max("headline").alias("top_value"),
        )
    )


def republish_report(
    store: Store, revisions: DataFrame, output_folder: str, boundary_files: DataFrame
) -> DataFrame:
    """Merge the revisions into the store and republish its report to the same paths.

    Returns the old and new value of every findings field. Rows flagged as ``changed`` are also
    published as ``changed_findings``.
    """
    output = OutputFolder(store.spark, output_folder)
    join_keys = ["publisher_id", "section", "field"]

    def snapshot_findings(prefix: str) -> DataFrame:
        flattened = findings.flatten_documents(read_documents(output))
        return materialize(
            flattened.toDF(*join_keys, f"{prefix}_number", f"{prefix}_text")
        )

    old_findings = snapshot_findings("old")
    apply_revisions(store, revisions)
    if not store.current().paths("states"):
        store.replace_states(store.states())
    publish_report(store.spark, store.root, output_folder, boundary_files)
    diff = old_findings.join(snapshot_findings("new"), join_keys, "full").selectExpr(
        *join_keys,
        "old_number",
        "new_number",
        "old_text",
        "new_text",
        "NOT (old_number <=> new_number AND old_text <=> new_text) AS changed",
    )
    save_tables(output_folder, changed_findings=diff.filter("changed").drop("changed"))
    return diff


def workbooks_to_report(
    spark: SparkSession,
    workbook_folder: str,
    store_path: str,
    output_folder: str,
    states: DataFrame,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Load the workbooks, then publish the result tables and findings from the store.

    The load is skipped if the store already has a completed load with the same input fingerprint,
    so a rerun does not parse the workbooks again. Returns each publisher's load counts and
    published findings.
    """
    store = Store(spark, store_path)
    output = OutputFolder(spark, output_folder)
    files = WORKBOOK_FILES.read(spark, workbook_folder)
    fingerprint = source_fingerprint(files, states)
    if not store.holds_load_of(fingerprint):
        load_workbooks(
            spark,
            workbook_folder,
            store_path,
            states,
            fingerprint,
            allow_empty=allow_empty,
            files=files,
        )
    with scratch_scope():
        output.publish(**Analysis(store).result_writers())
    load_counts = (
        store.observations()
        .groupBy("publisher_id")
        .agg(
            count("*").alias("loaded_rows"),
            expr("count_if(value IS NULL) AS flagged_rows"),
        )
    )
    return load_counts.join(
        findings.from_documents(read_documents(output)), "publisher_id", "left"
    )
