"""Run the streaming jobs to completion by replaying a data folder's archive in micro-batches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.scratch import scratch_folder
from wardlens.sources.deliveries import WORKBOOK_FILES
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables
from wardlens.sources.versions import VersionedFolder
from wardlens.streaming import corrections, monitoring, workbooks
from wardlens.streaming.feed import replay_revisions

_REPLAY_BATCHES = 3


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks as a file stream and count the rows each one added to the store."""
    scratch_dir = scratch_folder(spark, "stream")
    landing_dir = f"{scratch_dir}/landing"
    store = Store(spark, f"{scratch_dir}/store")
    archive_df = Tables(spark, data_dir).workbooks
    WORKBOOK_FILES.unpack(archive_df, landing_dir)
    files_per_batch = ceil(archive_df.count() / _REPLAY_BATCHES) or 1
    workbooks.stream_workbooks(landing_dir, store, files_per_batch).awaitTermination()
    return workbooks.rows_by_workbook(store)


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections and return the current value of every revised cell."""
    feed, folder = _prepare_replay(spark, data_dir)
    quarantine_folder = VersionedFolder(spark, scratch_folder(spark, "quarantine"))
    active_queries = [
        corrections.track_current_cells(feed, folder),
        corrections.quarantine_invalid(feed, quarantine_folder),
    ]
    for query in active_queries:
        query.awaitTermination()
    return corrections.read_current_cells(folder)


def stream_capacity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections and return the resulting capacity table."""
    tables = Tables(spark, data_dir)
    feed, folder = _prepare_replay(spark, data_dir)
    corrections.track_capacity(
        feed, tables.observations, tables.states, folder
    ).awaitTermination()
    return corrections.read_capacity(folder)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections and return those that changed a value by more than 10%."""
    feed, folder = _prepare_replay(spark, data_dir)
    corrections.track_alerts(
        feed, Tables(spark, data_dir).observations, folder
    ).awaitTermination()
    return corrections.read_alerts(folder)


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections and return daily revision and late-arrival counts per publisher."""
    feed, folder = _prepare_replay(spark, data_dir)
    monitoring.track_activity(feed, folder).awaitTermination()
    return monitoring.ACTIVITY_TABLE.read(folder.current())


def stream_revision_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections and return the releases in which they were issued."""
    feed, folder = _prepare_replay(spark, data_dir)
    monitoring.track_releases(feed, folder).awaitTermination()
    return monitoring.read_releases(folder)


def _prepare_replay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VersionedFolder]:
    scratch_dir = scratch_folder(spark, "stream")
    feed = replay_revisions(
        Tables(spark, data_dir).revisions, f"{scratch_dir}/feed", _REPLAY_BATCHES
    )
    return feed, VersionedFolder(spark, f"{scratch_dir}/tables")
