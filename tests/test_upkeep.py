"""Tests for idempotent merges of corrections, editions and register entries into a store."""

from datetime import date

import pytest

from tests import builders
from tests.builders import HEADER, make_revision, revisions
from tests.support import table, collect_sorted_tuples
from wardlens.plans.upkeep import editions, register
from wardlens.runtime.sizing import SHARD_ROWS
from wardlens.schemas import REGION_REGISTER
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables

STORED_CELLS = [
    {"value": 1.0},
    {"value": 2.0},
    {"region": "Berlin", "year": None, "value": 3.0},
    {"region": "Hessen", "value": 4.0},
    {"table_code": "23111-01", "value": 5.0},
]
EARLY_REVISIONS = [
    make_revision(1, 0, value=10.0),
    make_revision(2, 0, region="Berlin", year=None, value=30.0),
    make_revision(3, 0, region="Hessen", action="withdraw"),
    make_revision(4, 0, action="SET", value=99.0),
]
LATE_REVISIONS = [
    make_revision(5, 0, value=None, value_flag="nil"),
    make_revision(6, 5, region="Berlin", year=None, action="withdraw"),
    make_revision(7, 5, region="Hessen", value=40.0),
    make_revision(8, 5, region="Bayern", value=50.0),
    make_revision(9, None, value=99.0),
]


@pytest.fixture
def store(spark, tmp_path):
    loaded_store = Store(spark, str(tmp_path))
    loaded_store.load(builders.observations(spark, STORED_CELLS))
    return loaded_store


def test_edition_reload_replaces_slices_and_is_idempotent(spark, store):
    def make_edition(edition, *rows):
        sheet = [
            HEADER,
            *(["Bayern", None, "beds", year, "Anzahl", value] for year, value in rows),
        ]
        return builders.sheet_rows(
            spark, {"csv-23111-09": sheet}, workbook_id=edition, edition=edition
        )

    deliveries_df = make_edition(2022, (2023, 6)).union(
        make_edition(2023, (None, 7), (2024, 8))
    )
    outcomes_df = editions.reload_latest_edition(store, deliveries_df)
    assert collect_sorted_tuples(
        outcomes_df, "table_code", "year", "outcome", "rows_before", "rows_after"
    ) == [
        ("23111-01", 2023, "kept", 1, 1),
        ("23111-09", None, "replaced", 1, 1),
        ("23111-09", 2023, "kept", 3, 3),
        ("23111-09", 2024, "added", 0, 1),
    ]
    first_load_rows = collect_sorted_tuples(store.observations(), "id", "value")
    assert first_load_rows == [
        (1, 1.0),
        (2, 2.0),
        (4, 4.0),
        (5, 5.0),
        (6, 7.0),
        (7, 8.0),
    ]
    first_load_files = set(store.observations().inputFiles())
    editions.reload_latest_edition(store, deliveries_df)
    assert collect_sorted_tuples(store.observations(), "id", "value") == first_load_rows
    assert set(store.observations().inputFiles()) == first_load_files


def test_regions_with_missing_attributes_are_stored_separately(spark, tmp_path):
    rows = [
        {"region": "A", "code": "old", "name_en": "A", "population": 5},
        {"region": "A", "code": "new", "as_of": date(2010, 1, 1)},
        {"region": "A", "population": 0},
        {"region": "B", "name_en": "B"},
    ]
    entries_df = table(
        spark, REGION_REGISTER, [{"entry_id": n, **row} for n, row in enumerate(rows)]
    )
    assert collect_sorted_tuples(
        register.build_dimension(entries_df, str(tmp_path))
    ) == [("A", "new", "A", 0, None)]
    current_version = Store(spark, str(tmp_path)).current()
    incomplete_df = current_version.read(
        "incomplete_regions", "region string, lacks array<string>"
    )
    assert collect_sorted_tuples(incomplete_df) == [("B", ["code", "population"])]


def test_upsert_states_is_idempotent(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path), seed=data_dir)
    entries_df = Tables(spark, data_dir).region_register
    merged_rows = collect_sorted_tuples(
        register.upsert_states(store, entries_df).drop("outcome")
    )
    assert set(
        collect_sorted_tuples(register.upsert_states(store, entries_df), "outcome")
    ) == {("unchanged",)}
    assert collect_sorted_tuples(store.states()) == merged_rows
