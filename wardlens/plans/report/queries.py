"""Entry points that build the report and its components from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import labels
from wardlens.plans.indicators.tables import (
    national_trends,
    regional_capacity,
    regional_supply,
)
from wardlens.plans.report import charts, dashboard, findings, jobs, texts, yearly
from wardlens.plans.report.results import Analysis, read_documents
from wardlens.runtime.scratch import scratch_folder
from wardlens.sources.deliveries import WORKBOOK_FILES
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


def trend_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national indicators between each publisher's first and last year."""
    return findings.trend_findings(
        national_trends(Tables(spark, data_dir).observations)
    )


def regional_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's regional extremes of bed supply and staffing, and disparity ratio."""
    tables = Tables(spark, data_dir)
    return findings.regional_findings(
        regional_supply(tables.observations, tables.states)
    )


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the display text for the five KPI tiles."""
    return texts.kpi_tiles(trend_findings(spark, data_dir))


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's report in a few lines of plain text."""
    return texts.summary_lines(_load_all_findings(Tables(spark, data_dir)))


def trend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line chart dataset of hospitals, beds and cases, indexed to a common base year."""
    return charts.trend_dataset(national_trends(Tables(spark, data_dir).observations))


def stay_length_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line chart dataset of the average length of stay."""
    return charts.stay_length_dataset(
        national_trends(Tables(spark, data_dir).observations)
    )


def capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart dataset of beds per 100k inhabitants, with the mean for reference."""
    tables = Tables(spark, data_dir)
    return charts.capacity_ranking(
        regional_capacity(tables.observations, tables.states), tables.states
    )


def staffing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart dataset of beds per nurse, flagging regions at or above the median."""
    tables = Tables(spark, data_dir)
    return charts.staffing_ranking(
        regional_supply(tables.observations, tables.states), tables.states
    )


def metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region ranking shown beside the map for each metric."""
    tables = Tables(spark, data_dir)
    return charts.metric_ranking(
        regional_supply(tables.observations, tables.states), tables.states
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report, using ``data_dir`` as the store, and return its manifest."""
    boundary_files = Tables(spark, data_dir).boundary_files
    return jobs.publish_report(
        spark, data_dir, scratch_folder(spark, "report"), boundary_files
    )


def republish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report before and after merging the revisions, and compare the findings."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "report")
    jobs.publish_report(spark, data_dir, f"{folder}/report", tables.boundary_files)
    store = Store(spark, f"{folder}/store", seed=data_dir)
    return jobs.republish_report(
        store, tables.revisions, f"{folder}/report", tables.boundary_files
    )


def yearly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a regional report with an ICU bed map for each year, and summarize each report."""
    return yearly.publish_yearly_reports(
        spark,
        data_dir,
        scratch_folder(spark, "report"),
        Tables(spark, data_dir).boundary_files,
        measures={
            **labels.SUPPLY_MEASURES,
            "fte_physicians": labels.PHYSICIANS_ALL_SPELLINGS,
        },
        metric="icu_beds_per_100k",
    )


def workbooks_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from source workbooks to report, and return the key findings."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "run")
    WORKBOOK_FILES.unpack(tables.workbooks, f"{folder}/landing")
    paths = (f"{folder}/{name}" for name in ("landing", "store", "report"))
    result = jobs.workbooks_to_report(spark, *paths, tables.states, allow_empty=True)
    return result.select(
        "publisher_id",
        "loaded_rows",
        "flagged_rows",
        "first_year",
        "last_year",
        *[f"{indicator}_pct_change" for indicator in findings.COUNT_INDICATORS],
        *[f"{prefix}_last" for prefix in findings.LEVEL_INDICATORS],
        "highest_state",
        "lowest_state",
        "disparity_ratio",
        "national_mean",
        "leanest_state",
        "richest_state",
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results, build the dashboard views from the exports, and return row counts."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "dashboard")
    exports = OutputFolder(spark, f"{folder}/exports")
    exports.publish(**Analysis(Store(spark, data_dir)).result_writers())
    return dashboard.refresh_dashboard(
        spark,
        exports.root,
        f"{folder}/views",
        tables.boundary_files,
        tables.observations,
    )


def _load_all_findings(tables: Tables) -> DataFrame:
    supply = regional_supply(tables.observations, tables.states)
    return findings.all_findings(national_trends(tables.observations), supply)
