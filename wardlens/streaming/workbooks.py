"""Streaming ingestion of workbooks from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count
from pyspark.sql.streaming import StreamingQuery

from wardlens import labels
from wardlens.plans.ingest.sheets import number_observations, tidy_rows
from wardlens.sources.deliveries import WORKBOOK_FILES
from wardlens.sources.store import Store
from wardlens.sources.versions import Version
from wardlens.sources.workbooks import UNREADABLE_FILES, decode_workbooks
from wardlens.streaming.sinks import start_writing

_ID_COLUMN = "workbook_id"


def stream_workbooks(
    landing_dir: str,
    store: Store,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming file's observations to the store exactly once, assigning new IDs.

    Workbooks already in the store, including those from a full load, are ignored. Files must arrive
    atomically, by rename or upload. Corrupt files are recorded in the store's ``unreadable_files``
    table without failing the stream. Empty and hidden files are recorded there too. They do not
    trigger a micro-batch, so they are checked for at startup and, if ``every`` is set, in each batch.
    """
    spark = store.spark

    def find_new_skipped_files(version: Version) -> DataFrame:
        recorded_df = version.read("unreadable_files", UNREADABLE_FILES)
        return WORKBOOK_FILES.skipped(spark, landing_dir).subtract(recorded_df)

    def append_batch(batch_df: DataFrame, draft: Version) -> None:
        loaded_df = draft.read("loaded_workbooks", "workbook_id bigint")
        # A batch has at most ``files_per_batch`` IDs, which bounds the size of both broadcasts.
        existing_ids_df = loaded_df.join(
            broadcast(batch_df.select(_ID_COLUMN)), _ID_COLUMN, "left_semi"
        ).distinct()
        new_files_df = batch_df.join(
            broadcast(existing_ids_df), _ID_COLUMN, "left_anti"
        )
        sheet_rows_df, unreadable_df = decode_workbooks(
            new_files_df, labels.DATA_SHEET_PREFIX, spark
        )
        store.append(
            draft,
            number_observations(tidy_rows(sheet_rows_df), after_id=store.last_id()),
            unreadable_files=(
                unreadable_df.union(find_new_skipped_files(draft))
                if every
                else unreadable_df
            ),
            loaded_workbooks=sheet_rows_df.select(_ID_COLUMN).distinct(),
        )

    file_stream = WORKBOOK_FILES.read_stream(spark, landing_dir, files_per_batch)
    store.open_for_appends()
    if not (skipped_df := find_new_skipped_files(store.current())).isEmpty():
        with store.next_version() as startup_draft:
            startup_draft.append(unreadable_files=skipped_df.write.parquet)
    return start_writing(file_stream, store, "workbook_stream", append_batch, every)


def unreadable_workbooks(store: Store) -> DataFrame:
    """Return files that the last load or subsequent streaming could not read, with the reason."""
    return store.current().read("unreadable_files", UNREADABLE_FILES).distinct()


def rows_by_workbook(store: Store) -> DataFrame:
    """Return row counts and the maximum value per workbook, table and publisher."""
    return (
        store.observations()
        .groupBy("workbook_id", "table_code", "publisher_id")
        .agg(
            count("*").alias("stored_rows"),
            count("value").alias("numeric_rows"),
            F.max("value").alias("max_value"),
        )
    )
