"""Many small files are processed without a task or a sequential operation per file."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from tests import builders
from tests.builders import (
    make_bed_workbook,
    boundary_files,
    collection,
    feature,
    make_square_ring,
)
from tests.support import settings
from wardlens.plans.indicators.tables import regional_supply
from wardlens.plans.maps import collections
from wardlens.plans.report.jobs import workbooks_to_report
from wardlens.runtime.filesystem import SharedPath
from wardlens.sources import documents
from wardlens.sources.store import Store
from wardlens.sources.tables import federal_states
from wardlens.streaming.workbooks import stream_workbooks

FILE_COUNT = 200


@contextmanager
def stage_sizes(spark):
    """Yield a list that is filled on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    task_counts += get_stage_task_counts(spark, job_group)


def get_stage_task_counts(spark, job_group: str) -> list[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return [stage.numTasks for stage in stages if stage]


def test_collections_avoid_per_file_renames_and_listing_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(SharedPath, "name_parts")
    beds_df = builders.observations(spark, [{"value": 1.0}])
    supply_df = regional_supply(beds_df, builders.states(spark, Bremen=1000))
    files_df = boundary_files(
        spark, *[collection(feature("Bremen", [make_square_ring(0, 0)]))] * FILE_COUNT
    )
    collections.publish_collections(files_df, supply_df, str(tmp_path))
    with stage_sizes(spark) as task_counts:
        assert (
            collections.read_collections(spark, str(tmp_path)).count() == 2 * FILE_COUNT
        )
    assert max(task_counts) < FILE_COUNT / 4


def test_document_output_matches_on_mounted_and_unmounted_filesystems(
    spark, tmp_path, monkeypatch
):
    df = spark.range(3).selectExpr(
        "'a' AS kind", "nullif(id, 0) AS n", "'ä' || id AS text"
    )
    write = documents.document_writer(df, ["kind", "n"], "own.json")

    def write_and_read_back(output_dir) -> dict:
        write(str(output_dir))
        return {
            file.relative_to(output_dir): file.read_bytes()
            for file in output_dir.rglob("*.json")
        }

    mounted_output = write_and_read_back(tmp_path / "mounted 100%")
    monkeypatch.setattr(SharedPath, "mounted_at", lambda _: None)
    assert len(mounted_output) == 3 and mounted_output == write_and_read_back(
        tmp_path / "other"
    )


def test_write_task_raises_if_output_dir_is_not_mounted(tmp_path):
    with pytest.raises(FileNotFoundError, match="not mounted"):
        list(documents._write_files(iter([]), f"{tmp_path}/absent"))


@pytest.fixture
def landing(tmp_path) -> str:
    for workbook_id in range(FILE_COUNT):
        partition_dir = tmp_path / "in" / f"workbook_id={workbook_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "beds.xlsx").write_bytes(make_bed_workbook(Bremen=workbook_id))
    return f"{tmp_path}/in"


def test_workbook_stream_lists_and_decodes_files_in_few_tasks(spark, tmp_path, landing):
    store = Store(spark, f"{tmp_path}/store")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        query = stream_workbooks(landing, store)
        query.awaitTermination()
    assert store.observations().count() == FILE_COUNT
    assert max(get_stage_task_counts(spark, query.runId)) < FILE_COUNT / 4


def test_workbooks_to_report_avoids_per_directory_tasks(spark, tmp_path, landing):
    paths = landing, f"{tmp_path}/store", f"{tmp_path}/report"
    with stage_sizes(spark) as task_counts:
        (publisher_summary,) = workbooks_to_report(
            spark, *paths, federal_states(spark)
        ).collect()
    assert publisher_summary.loaded_rows == FILE_COUNT
    assert max(task_counts) < FILE_COUNT / 4
