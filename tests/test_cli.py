"""Test the store lifecycle end to end through the CLI."""

from pathlib import Path

import pytest

from tests.builders import make_bed_workbook, make_revision, revisions
from tests.support import collect_sorted_tuples
from wardlens import cli
from wardlens.sources.store import Store
from wardlens.sources.versions import VersionedFolder
from wardlens.streaming.corrections import read_capacity


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def write_bed_workbook(folder: Path, **beds) -> Path:
    folder.mkdir()
    (folder / "publisher_id=1.xlsx").write_bytes(make_bed_workbook(**beds))
    return folder


def test_load_reload_watch_revise_and_compact(spark, tmp_path, capsys):
    store_dir, feed_dir, live_dir = (
        str(tmp_path / name) for name in ("store", "feed", "live")
    )
    run("load", write_bed_workbook(tmp_path / "first", Bremen=1, Berlin=2), store_dir)
    run(
        "reload", write_bed_workbook(tmp_path / "second", Bremen=3, Hessen=4), store_dir
    )
    revisions(spark, [make_revision(1, 0, value=5.0)]).write.parquet(feed_dir)
    expected = [("Bremen", 5.0), ("Hessen", 4.0)]

    run("watch", "capacity", feed_dir, store_dir, live_dir)
    assert (
        collect_sorted_tuples(
            read_capacity(VersionedFolder(spark, live_dir)), "region", "beds"
        )
        == expected
    )
    run("revise", feed_dir, store_dir)
    run("compact", store_dir)
    assert (
        collect_sorted_tuples(Store(spark, store_dir).observations(), "region", "value")
        == expected
    )

    capsys.readouterr()
    run("locate", store_dir)
    table_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(table_paths["observations"]), "region", "value"
        )
        == expected
    )
    assert Path(table_paths["retired"]).exists()


def test_usage_errors_exit_with_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="capacity_by_state"):
        run("query", "no_such_query", tmp_path)
    with pytest.raises(SystemExit, match="load it first"):
        run("report", tmp_path / "store", tmp_path / "report")
