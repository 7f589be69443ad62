"""Tests for the store, versioned publishing, exports and scratch folders."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import observations, states
from tests.support import collect_sorted_tuples
from wardlens.operators.constraints import ConstraintError
from wardlens.plans.ingest.jobs import describe_store
from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.scratch import (
    IterationScratch,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from wardlens.sources.named_sql import run_named_query
from wardlens.sources.outputs import save_tables
from wardlens.sources.store import Store
from wardlens.sources.versions import VersionedFolder

EDGE_CASE_CODES = ["007", "7", "", "a/b=c%20 ä", "2023-01-01", "[x]*{y}?"]


@pytest.fixture
def store(spark, tmp_path):
    loaded_store = Store(spark, str(tmp_path / "new" / "store"))
    loaded_store.load(
        observations(spark, [{"table_code": "earlier"}]), states(spark, Earlier=1)
    )
    return loaded_store


def test_load_overwrites_all_tables_and_preserves_strings(spark, store):
    df = observations(
        spark, [{"table_code": code, "unit": ""} for code in EDGE_CASE_CODES]
    )
    store.load(df, states(spark, Bremen=1, Berlin=2))
    assert collect_sorted_tuples(
        store.observations(), *df.columns
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        describe_store(store), "table_name", "table_code", "stored_rows"
    ) == [
        *(("observations", code, 1) for code in sorted(EDGE_CASE_CODES)),
        ("states", None, 2),
    ]


def test_table_code_filter_prunes_partitions(spark, store):
    store.load(observations(spark, [{"table_code": "a"}, {"table_code": "b"}]))
    # Deliberately corrupt this partition so that reading it would fail.
    (file,) = Path(store.root).glob("**/table_code=b/*/*.parquet")
    file.write_text("not Parquet")
    assert collect_sorted_tuples(
        store.observations().filter("table_code = 'a'"), "id"
    ) == [(1,)]


def test_partial_rewrite_preserves_files_of_other_partitions(spark, store):
    store.load(
        observations(
            spark, [{"table_code": code, "value": 1.0} for code in EDGE_CASE_CODES]
        )
    )
    files_before = set(store.observations().inputFiles())
    for codes in ({"007", ""}, {"7"}):
        slices_df = observations(spark, [{"table_code": code} for code in codes])
        with store.next_version() as draft:
            store.rewrite_around(
                draft, slices_df, lambda df: df.filter("table_code = '007'")
            )
    assert collect_sorted_tuples(store.observations(), "table_code") == sorted(
        zip(set(EDGE_CASE_CODES) - {"", "7"})
    )
    assert len(files_before & set(store.observations().inputFiles())) == 3


@pytest.mark.parametrize("rows", [[{"region": None}], [{"id": 1}, {"id": 1}]])
def test_load_rejects_constraint_violations(spark, store, rows):
    with pytest.raises(ConstraintError):
        store.load(observations(spark, rows))
    assert collect_sorted_tuples(store.observations(), "table_code") == [("earlier",)]


def test_failed_load_preserves_previous_version(spark, store):
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("int").alias("never")
    )
    with pytest.raises(Exception, match="stopped"):
        store.load(observations(spark, [{}]), states(spark, Bremen=1), side=failing_df)
    assert collect_sorted_tuples(store.observations(), "table_code") == [("earlier",)]
    assert collect_sorted_tuples(store.states(), "region") == [("Earlier",)]


def test_concurrent_write_fails_on_commit_conflict(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.next_version():
        folder.publish(numbers=spark.range(3).write.parquet)
    assert folder.current().read("numbers", "id bigint").count() == 3


def test_replaced_folders_are_retired_but_not_deleted(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish(
        replaced=spark.range(1).write.parquet, kept=spark.range(1).write.parquet
    )
    previous_paths = folder.current().paths("replaced")
    folder.publish(replaced=spark.range(2).write.parquet)
    assert folder.current().read("replaced", "id bigint").count() == 2
    assert folder.retired() == previous_paths
    assert Path(previous_paths[0]).exists()


def test_current_version_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    (tmp_path / "_versions").mkdir()
    for version in range(1, 3001):
        (tmp_path / f"_versions/{version:010}.json").write_text(
            json.dumps({"number": version})
        )
    checked_paths = []
    original_exists = SharedPath.exists
    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    monkeypatch.delattr(SharedPath, "children")
    assert VersionedFolder(spark, str(tmp_path)).current().number == 3000
    assert len(checked_paths) < 25


def test_failed_save_preserves_existing_outputs(spark, tmp_path):
    save_tables(str(tmp_path), numbers=spark.range(1))
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("int").alias("never")
    )
    with pytest.raises(Exception, match="stopped"):
        save_tables(str(tmp_path), numbers=spark.range(5), other=failing_df)
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 1


def test_named_sql_binds_parameters_and_rejects_unknown_queries(spark, store, tmp_path):
    # Simulate a SQL injection attempt.
    label = "Bürger' OR '1' = '1"
    store.load(observations(spark, [{"measure": label}, {}]))
    statement = "SELECT id, 'ä' FROM observations WHERE measure = :label"
    (tmp_path / "by_label.sql").write_text(statement, encoding="utf-8")
    assert collect_sorted_tuples(
        run_named_query(store, "by_label", {"label": label}, str(tmp_path))
    ) == [(1, "ä")]
    with pytest.raises(LookupError, match="population_weighted_rate"):
        run_named_query(store, "../by_label")


def test_scratch_folder_uses_shared_root_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(scratch_folder(spark, "test").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(scratch_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(shared_root(spark).removeprefix("file:"))


def test_iteration_scratch_retains_only_latest_step(spark):
    iteration, step_dirs = IterationScratch(), []
    with scratch_scope():
        for _ in range(3):
            with iteration.step():
                step_dirs.append(
                    Path(scratch_folder(spark, "test").removeprefix("file:"))
                )
        assert [folder.exists() for folder in step_dirs] == [False, False, True]
    assert not step_dirs[-1].exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
