"""Tests for data quality job outputs and validation rule edge cases."""

from tests import builders
from tests.builders import BED_CELL
from tests.support import table, collect_sorted_tuples
from wardlens import schemas
from wardlens.plans.quality import catalog, integrity, profiles


def test_each_observation_is_either_accepted_unchanged_or_quarantined(spark, tmp_path):
    catalog_rows = [{"measure_id": 1, "min_value": 0.0, "max_value": 100.0, **BED_CELL}]
    valid_rows = [{"value": 100.0}, {"value": None}, {"value": -1.0, "unit": None}]
    invalid_rows = [
        {"measure": "", "year": None},
        {"year": None},
        {"value": -1.0},
        {"value": 101.0},
    ]
    observations_df = builders.observations(spark, valid_rows + invalid_rows)
    outputs = catalog.validate(
        observations_df,
        table(spark, schemas.MEASURE_CATALOG, catalog_rows),
        str(tmp_path),
    )
    assert (
        collect_sorted_tuples(outputs["accepted"])
        == collect_sorted_tuples(observations_df)[:3]
    )
    assert collect_sorted_tuples(outputs["quarantine"], "id", "reason") == [
        (4, "unknown_measure"),
        (5, "no_year"),
        (6, "below_min"),
        (7, "above_max"),
    ]


def test_constraint_violations_are_written_with_rule_name(spark, tmp_path):
    states_df = builders.states(spark, hb=1, HB=1, BE=1)
    observations_df = builders.observations(spark, [])
    revisions_df = builders.revisions(spark, [])
    report_df = integrity.check_constraints(
        observations_df, states_df, revisions_df, str(tmp_path)
    )
    assert collect_sorted_tuples(report_df.filter("NOT passed")) == [
        ("states", "unique", "code", 3, 1, False)
    ]
    violations_df = spark.read.parquet(f"{tmp_path}/states").select(
        "region", "rule", "column_name"
    )
    assert collect_sorted_tuples(violations_df) == [
        ("HB", "unique", "code"),
        ("hb", "unique", "code"),
    ]


def test_duplicates_conflict_if_value_or_flag_differs(spark):
    pairs = {
        "equal": [(0.0, None), (-0.0, None)],
        "flag": [(None, "nil"), (None, "unknown")],
        "null flag": [(None, ""), (None, None)],
        "null value": [(1.0, None), (None, None)],
    }
    rows = [
        {"region": k, "value": v, "value_flag": f} for k in pairs for v, f in pairs[k]
    ]
    duplicates_df = profiles.duplicate_cells(builders.observations(spark, rows))
    assert collect_sorted_tuples(duplicates_df, "region", "conflict") == [
        (name, name != "equal") for name in pairs
    ]
