"""Entry points that run the ingestion jobs and diagnostics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.ingest import diagnostics, jobs
from wardlens.runtime.parallel import spread
from wardlens.runtime.scratch import scratch_folder
from wardlens.schemas import CONTENT, OBSERVATIONS
from wardlens.sources.deliveries import WORKBOOK_FILES
from wardlens.sources.outputs import OutputFolder, save_tables
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables

_LOADED_COLUMNS = ("id", "workbook_id", "publisher_id", *CONTENT)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered workbooks into a store and return the stored observations."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "load")
    WORKBOOK_FILES.unpack(tables.workbooks, f"{folder}/landing")
    store = Store(spark, f"{folder}/store")
    jobs.load_workbooks(
        spark, f"{folder}/landing", store.root, tables.states, allow_empty=True
    )
    return store.observations().select(*_LOADED_COLUMNS)


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered sheet rows into a store and return the stored observations."""
    store_path = scratch_folder(spark, "store")
    jobs.load_sheet_rows(Tables(spark, data_dir).sheet_rows, store_path)
    return Store(spark, store_path).observations().select(*_LOADED_COLUMNS)


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sheets are loaded, which are skipped and why."""
    return diagnostics.sheet_inventory(Tables(spark, data_dir).sheet_rows)


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's column position in every data sheet to reveal schema drift."""
    return diagnostics.resolve_headers(Tables(spark, data_dir).sheet_rows)


def parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each value cell as a number, or flag why it is not numeric."""
    return diagnostics.value_cells(Tables(spark, data_dir).sheet_rows).drop(
        "value_text"
    )


def ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet rows that are dropped or degraded during loading."""
    return diagnostics.ingest_issues(Tables(spark, data_dir).sheet_rows)


def frequent_unparsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frequent unparseable value texts, which may need a placeholder rule."""
    return diagnostics.frequent_unparsed_texts(Tables(spark, data_dir).sheet_rows)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workbooks that are duplicates or arrived after a newer edition."""
    return diagnostics.delivery_audit(Tables(spark, data_dir).workbooks)
