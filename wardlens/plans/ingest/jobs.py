"""Full-refresh load jobs and summary statistics for the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count_distinct, lit, xxhash64

from wardlens import labels
from wardlens.plans.ingest.sheets import number_observations, tidy_rows
from wardlens.runtime.scratch import scratch_scope
from wardlens.sources.store import LoadCounts, Store
from wardlens.sources.workbooks import read_workbooks


def load_sheet_rows(sheet_rows: DataFrame, store_path: str) -> LoadCounts:
    """Normalize and number ``sheet_rows``, then overwrite the stored observations with them."""
    store = Store(sheet_rows.sparkSession, store_path)
    with scratch_scope():
        return store.load(number_observations(tidy_rows(sheet_rows)))


def load_workbooks(
    spark: SparkSession,
    workbook_folder: str,
    store_path: str,
    states: DataFrame,
    source: str | None = None,
    *,
    allow_empty: bool = False,
    files: DataFrame | None = None,
) -> LoadCounts:
    """Overwrite the store with ``states`` and the data sheets of all workbooks in a folder.

    Fails before modifying the store if the folder is missing or has no readable data sheet, unless
    ``allow_empty`` permits an empty load. Unreadable files are listed in the store's
    ``unreadable_files``. ``source`` is recorded for ``Store.holds_load_of``. Pass ``files`` to
    avoid listing the folder again.
    """
    with scratch_scope():
        sheet_rows, unreadable = read_workbooks(
            spark,
            workbook_folder,
            labels.DATA_SHEET_PREFIX,
            allow_empty=allow_empty,
            files=files,
        )
        return Store(spark, store_path).load(
            number_observations(tidy_rows(sheet_rows)),
            states,
            source,
            unreadable_files=unreadable,
            loaded_workbooks=sheet_rows.select("workbook_id").distinct(),
        )


def source_fingerprint(files: DataFrame, states: DataFrame) -> str:
    """Hash the file metadata and regions to detect input changes without opening any workbook."""
    hashes = files.select(xxhash64("path", "length", "modified_at").alias("hash"))
    hashes = hashes.union(states.select(xxhash64("*")))
    count, digest = hashes.agg(F.count("*"), bit_xor("hash")).first()
    return f"{count}:{digest}"


def describe_store(store: Store) -> DataFrame:
    """Return row, region and ID statistics per stored table code and for the region dimension."""
    facts = store.observations().withColumn("table_name", lit("observations"))
    fact_stats = facts.groupBy("table_name", "table_code").agg(
        F.count("*").alias("stored_rows"),
        count_distinct("region").alias("regions"),
        F.count("value").alias("numeric_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    dimension_stats = store.states().agg(
        lit("states").alias("table_name"),
        F.count("*").alias("stored_rows"),
        count_distinct("region").alias("regions"),
    )
    return fact_stats.unionByName(dimension_stats, allowMissingColumns=True)
