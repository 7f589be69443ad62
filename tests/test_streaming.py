"""Tests for streaming restarts, late-arriving data and duplicate rows."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import START_TIME, make_bed_workbook, make_revision
from tests.support import settings, collect_sorted_tuples
from wardlens.plans.ingest.jobs import load_workbooks
from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.sizing import SHARD_ROWS
from wardlens.sources.store import Store
from wardlens.sources.tables import local_table
from wardlens.sources.versions import VersionedFolder
from wardlens.streaming import corrections, monitoring, sinks, workbooks
from wardlens.streaming.feed import read_feed


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "tables"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file of revisions to the feed and returns the stream."""

    def append_revisions(*rows):
        builders.revisions(spark, rows).coalesce(1).write.parquet(
            str(tmp_path / "feed"), "append"
        )
        return read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)

    return append_revisions


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a function that runs a stream and fails its first batch before Spark commits it."""
    original_create_text = SharedPath.create_text

    def failing_create_text(path, text):
        if request.param == "after publishing":
            original_create_text(path, text)
        raise OSError("stopped")

    def run_until_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SharedPath, "create_text", failing_create_text)
            start_query().awaitTermination()

    return run_until_failure


def test_workbooks_are_loaded_exactly_once_after_crash(spark, tmp_path, crash):
    landing_dir = tmp_path / "in"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    store.load(builders.observations(spark, [{"value": 1.0}]))
    (landing_dir / "a.xlsx").write_bytes(make_bed_workbook(Berlin=2))
    # broken.xlsx and empty.xlsx are deliberately invalid.
    (landing_dir / "broken.xlsx").write_bytes(b"no workbook")
    crash(lambda: workbooks.stream_workbooks(str(landing_dir), store))
    (landing_dir / "empty.xlsx").write_bytes(b"")
    (landing_dir / "b.xlsx").write_bytes(make_bed_workbook(Hessen=3))
    workbooks.stream_workbooks(str(landing_dir), store).awaitTermination()
    assert collect_sorted_tuples(store.observations(), "id", "value") == [
        (1, 1.0),
        (2, 2.0),
        (3, 3.0),
    ]
    assert workbooks.unreadable_workbooks(store).count() == 2


def test_stream_skips_workbooks_already_loaded_in_batch(spark, tmp_path):
    landing_dir = tmp_path / "in"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    (landing_dir / "a ä.xlsx").write_bytes(make_bed_workbook(Berlin=1, Bremen=2))
    load_workbooks(spark, str(landing_dir), store.root, builders.states(spark))
    (landing_dir / "b.xlsx").write_bytes(make_bed_workbook(Hessen=3))
    workbooks.stream_workbooks(str(landing_dir), store).awaitTermination()
    assert collect_sorted_tuples(store.observations(), "id", "value") == [
        (1, 1.0),
        (2, 2.0),
        (3, 3.0),
    ]


def test_alerts_are_emitted_exactly_once_after_crash(spark, folder, deliver, crash):
    stored_df = builders.observations(
        spark, [{"value": 100.0}, {"region": "Zero", "value": 0.0}]
    )
    large_revision = make_revision(1, 0, value=111.0)
    feed = deliver(
        large_revision,
        make_revision(2, 0, value=110.0),
        make_revision(3, 0, region="New", value=1.0),
    )
    crash(lambda: corrections.track_alerts(feed, stored_df, folder))
    feed = deliver(large_revision, make_revision(4, 0, region="Zero", value=0.001))
    corrections.track_alerts(feed, stored_df, folder).awaitTermination()
    alerts = collect_sorted_tuples(
        corrections.read_alerts(folder), "revision_id", "stored_value"
    )
    assert alerts == [(1, 100.0), (4, 0.0)]


def test_alert_batch_reads_only_matching_shard(
    spark, folder, deliver, tmp_path, monkeypatch
):
    cells = [
        {"publisher_id": publisher_id, "value": 100.0} for publisher_id in range(1, 9)
    ]
    original_start_writing = corrections.start_writing

    def corrupt_other_shards_and_start(*args):
        files = list(tmp_path.glob("cells/**/*.parquet"))
        other_shard_files = [
            f for f in files if 1 not in pq.read_table(f)["publisher_id"].to_pylist()
        ]
        assert len(other_shard_files) == len(files) - 1 > 1
        for file in other_shard_files:
            # Deliberately corrupt this shard so that reading it would fail.
            file.write_text("not Parquet")
        return original_start_writing(*args)

    monkeypatch.setattr(
        corrections, "scratch_folder", lambda *_: str(tmp_path / "cells")
    )
    monkeypatch.setattr(corrections, "start_writing", corrupt_other_shards_and_start)
    with settings(spark, {SHARD_ROWS.setting: "1"}):
        feed = deliver(make_revision(1, 0, value=1.0))
        stored_df = builders.observations(spark, cells)
        corrections.track_alerts(feed, stored_df, folder).awaitTermination()
    assert collect_sorted_tuples(corrections.read_alerts(folder), "revision_id") == [
        (1,)
    ]


def test_capacity_is_updated_after_each_batch(spark, folder, deliver):
    states_df = builders.states(spark, A=1000, B=1000, C=1000, D=1000)
    bed_rows = [{"region": "A", "value": 9.0}, {"region": "B", "value": 5.0}]
    stored_df = builders.observations(
        spark, [*bed_rows, {"publisher_id": 2, "region": "D", "value": 1.0}]
    )

    def run_batch(*rows):
        corrections.track_capacity(
            deliver(*rows), stored_df, states_df, folder
        ).awaitTermination()
        return collect_sorted_tuples(
            corrections.read_capacity(folder), "region", "beds", "place"
        )

    update = make_revision(1, 0, region="A", value=2.0)
    insert = make_revision(2, 0, region="C", value=3.0)
    assert run_batch(update, insert) == [
        ("A", 2.0, 3),
        ("B", 5.0, 1),
        ("C", 3.0, 2),
        ("D", 1.0, 1),
    ]
    withdrawal = make_revision(3, 0, region="B", action="withdraw")
    assert run_batch(withdrawal) == [("A", 2.0, 2), ("C", 3.0, 1), ("D", 1.0, 1)]


def test_late_revision_merges_adjacent_releases(folder, deliver):
    def run_batch(*rows):
        monitoring.track_releases(deliver(*rows), folder).awaitTermination()
        releases_df = monitoring.read_releases(folder)
        return [
            size
            for _, size in collect_sorted_tuples(
                releases_df, "started_at", "revision_count"
            )
        ]

    first_batch = [
        make_revision(1, 0),
        make_revision(2, 30),
        make_revision(3, 90),
        make_revision(4, 120.001),
    ]
    assert run_batch(*first_batch) == [2, 1, 1]
    assert run_batch(first_batch[0], make_revision(5, 60), make_revision(6, None)) == [
        4,
        1,
    ]


def test_activity_counts_distinct_revisions_per_utc_day(folder, deliver):
    day = timedelta(hours=24)
    on_time = make_revision(1, 0, received_at=START_TIME + day)
    late = make_revision(
        2,
        0,
        action="withdraw",
        received_at=START_TIME + day + timedelta(microseconds=1),
    )
    for rows in ([on_time, make_revision(3, -0.001, action=None)], [on_time, late]):
        monitoring.track_activity(deliver(*rows), folder).awaitTermination()
    assert collect_sorted_tuples(
        monitoring.ACTIVITY_TABLE.read(folder.current()).drop("last_received_at")
    ) == [
        (1, date(2024, 2, 29), 1, 0, 0),
        (1, date(2024, 3, 1), 2, 1, 1),
    ]


def test_keyed_table_upserts_and_compacts_updates(spark, folder, monkeypatch):
    monkeypatch.setattr(sinks, "_MAX_PENDING_UPDATES", 2)
    table = sinks.KeyedTable("table", "key string, value int", ["key"])
    for update in [("a", 1), (None, 2), ("a", 3), ("b", 4), (None, None)]:
        with folder.next_version() as draft:
            table.update(local_table(spark, [update], table.schema), draft)
    assert collect_sorted_tuples(table.read(folder.current())) == [
        (None, None),
        ("a", 3),
        ("b", 4),
    ]
    assert len(folder.current().paths("table")) == 2
