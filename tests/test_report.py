"""Tests for indicators, findings and report publishing, using official figures and edge cases."""

import csv
import json

import pytest

from tests import builders
from tests.builders import (
    make_bed_workbook,
    boundary_files,
    collection,
    feature,
    make_indicator_rows,
    make_square_ring,
)
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples
from wardlens import cli, labels
from wardlens.catalog import sql_statement
from wardlens.labels import SUPPLY_MEASURES, TREND_MEASURES
from wardlens.plans.indicators import tables
from wardlens.plans.report import charts, findings, jobs, queries, texts
from wardlens.plans.report.dashboard import refresh_dashboard
from wardlens.plans.report.yearly import publish_yearly_reports
from wardlens.sources.store import Store
from wardlens.sources.tables import federal_states

# Official national figures: hospitals, beds, cases, length of stay in days and occupancy.
NATIONAL_VALUES = {
    1991: (2411, 665565, 14576612.5, 14.009, 84.058),
    2023: (1874, 476924, 17202130.5, 7.2, 71.17),
}

# Official figures for 2023: beds and nursing staff, then the published beds per 100,000
# inhabitants, nursing staff per bed and beds per nurse.
REGIONAL_VALUES = {
    "Baden-Württemberg": (52796, 44234.5, 468.0, 0.838, 1.19),
    "Bayern": (74565, 61859.0, 557.7, 0.83, 1.21),
    "Berlin": (20172, 18262.3, 537.2, 0.905, 1.1),
    "Brandenburg": (14970, 11426.6, 581.8, 0.763, 1.31),
    "Bremen": (4131, 3877.5, 603.2, 0.939, 1.07),
    "Hamburg": (12846, 11767.0, 678.9, 0.916, 1.09),
    "Hessen": (34837, 28698.7, 545.1, 0.824, 1.21),
    "Mecklenburg-Vorpommern": (10194, 8793.29, 626.0, 0.863, 1.16),
    "Niedersachsen": (40585, 32808.3, 498.6, 0.808, 1.24),
    "Nordrhein-Westfalen": (112610, 90553.3, 620.8, 0.804, 1.24),
    "Rheinland-Pfalz": (23288, 17831.59, 559.9, 0.766, 1.31),
    "Saarland": (6645, 5825.1, 669.4, 0.877, 1.14),
    "Sachsen": (24718, 20878.59, 604.9, 0.845, 1.18),
    "Sachsen-Anhalt": (13929, 10487.7, 637.0, 0.753, 1.33),
    "Schleswig-Holstein": (15562, 12288.7, 526.9, 0.79, 1.27),
    "Thüringen": (15076, 11913.6, 708.8, 0.79, 1.27),
}


def make_national_rows(values_by_year: dict) -> list[dict]:
    return [
        row
        for year, values in values_by_year.items()
        for row in make_indicator_rows(
            TREND_MEASURES,
            dict(zip(TREND_MEASURES, values)),
            region=labels.NATION,
            year=year,
        )
    ]


def make_regional_rows(values_by_region: dict) -> list[dict]:
    return [
        row
        for region, (beds, nursing_fte, *_) in values_by_region.items()
        for row in make_indicator_rows(
            SUPPLY_MEASURES, {"beds": beds, "fte_nursing": nursing_fte}, region=region
        )
    ]


def read_published_text(output_dir, dataset_name: str) -> str:
    return "".join(
        file.read_text("utf-8")
        for file in sorted(output_dir.glob(f"{dataset_name}/part-*"))
    )


@pytest.fixture(scope="module")
def official_report(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("official")
    observations_df = builders.observations(
        spark, make_national_rows(NATIONAL_VALUES) + make_regional_rows(REGIONAL_VALUES)
    )
    Store(spark, str(base_dir / "store")).load(observations_df, federal_states(spark))
    jobs.publish_report(
        spark, str(base_dir / "store"), str(base_dir / "out"), boundary_files(spark)
    )
    return base_dir / "out"


def test_report_reproduces_official_rates_in_rank_order(spark, official_report):
    capacity, staffing = (
        list(csv.DictReader(read_published_text(official_report, name).splitlines()))
        for name in ("capacity_by_state", "staffing_by_state")
    )
    for rows in (capacity, staffing):
        assert [int(row["place"]) for row in rows] == list(range(1, 17))
    assert {row["region"]: float(row["beds_per_100k"]) for row in capacity} == {
        region: values[2] for region, values in REGIONAL_VALUES.items()
    }
    for row in staffing:
        ratios = float(row["nursing_fte_per_bed"]), float(row["beds_per_nursing_fte"])
        assert ratios == REGIONAL_VALUES[row["region"]][3:]
        assert row["fte_physicians"] == ""
    assert [row["code"] for row in staffing[11:13]] == ["SH", "TH"]


def test_missing_store_raises_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.publish_report(
            spark, str(tmp_path / "a"), str(tmp_path / "b"), boundary_files(spark)
        )
    assert not any(tmp_path.iterdir())


def test_capacity_table_excludes_non_matching_rows(spark):
    mismatches = [
        {"dimension_1": "Stiftungen"},
        {"year": 2022},
        {"table_code": labels.WARD_TABLE},
    ]
    rows = [
        {"value": 10.0},
        {"value": 20.0},
        *({**mismatch, "value": 999.0} for mismatch in mismatches),
        {"region": "BREMEN", "value": 999.0},
        {"region": "Empty", "value": 5.0},
        {"region": "Other", "measure": "another measure", "value": 5.0},
    ]
    states_df = builders.states(spark, Bremen=1000, Empty=0, Other=10, Silent=10)
    capacity_df = tables.regional_capacity(
        builders.observations(spark, rows), states_df
    )
    ranked_df = tables.capacity_by_state(capacity_df)
    assert collect_sorted_tuples(
        ranked_df, "place", "region", "beds", "beds_per_100k"
    ) == [
        (1, "Bremen", 20.0, 2000.0),
        (2, "Empty", 5.0, None),
        (3, "Other", None, None),
    ]


def test_missing_endpoint_gives_null_change_and_shifts_index_base_year(spark):
    values_by_year = {
        None: (9, 9, 9, 9, 9),
        2000: (None, 0, 1e6, 8.25, 70),
        2001: (4, 2, 2.25e6, 8.2, 70),
    }
    trends_df = tables.national_trends(
        builders.observations(spark, make_national_rows(values_by_year))
    )
    assert collect_sorted_tuples(
        texts.kpi_tiles(findings.trend_findings(trends_df)).drop("publisher_id")
    ) == [
        ("Avg length of stay", "8.2 d", "0.0 d"),
        ("Bed occupancy", "70.0%", "0.0 pp"),
        ("Beds", "2", "0.0%"),
        ("Hospitals", "4", None),
        ("Inpatient cases", "2.2 M", "125.0%"),
    ]
    assert set(
        collect_sorted_tuples(
            charts.trend_dataset(trends_df), "base_year", "index_value"
        )
    ) == {(2001, 100.0)}


def test_restart_reloads_workbooks_only_if_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    landing_dir, store_dir, output_dir = (
        tmp_path / name for name in ("in", "store", "out")
    )
    landing_dir.mkdir()
    (landing_dir / "first.xlsx").write_bytes(make_bed_workbook(Bremen=4131))

    def run_cli(fail_on: str | None = None) -> str:
        with monkeypatch.context() as patch:
            if fail_on:
                patch.setattr(jobs, fail_on, lambda *_: pytest.fail(fail_on))
            cli.main(["run", str(landing_dir), str(store_dir), str(output_dir)])
        return capsys.readouterr().out

    with pytest.raises(pytest.fail.Exception):
        run_cli(fail_on="Analysis")
    assert not output_dir.exists()
    assert "Bremen 603.2 .. Bremen 603.2 (1.0x)" in run_cli(fail_on="load_workbooks")
    (landing_dir / "second.xlsx").write_bytes(make_bed_workbook(Bayern=74000))
    assert "Bavaria 553.5 .. Bremen 603.2 (1.09x)" in run_cli()


@pytest.fixture
def two_years(spark, tmp_path):
    """Return a store (two regions in 2022, one in 2023), an output path and boundary files."""
    values_by_key = {
        ("A", 2022): (10.0, 1.0),
        ("B", 2022): (30.0, 3.0),
        ("A", 2023): (20.0, None),
    }
    rows = [
        row
        for (region, year), values in values_by_key.items()
        for row in make_indicator_rows(
            SUPPLY_MEASURES,
            dict(zip(("beds", "icu_beds"), values)),
            region=region,
            year=year,
        )
    ]
    rows.append(
        {
            "table_code": labels.STAFF_TABLE,
            "measure": "Ärzte",
            "region": "A",
            "value": 5.0,
        }
    )
    store = Store(spark, str(tmp_path / "store"))
    store.load(
        builders.observations(spark, rows), builders.states(spark, A=1000, B=1000)
    )
    geojson = collection(
        *(feature(name, [make_square_ring(x, 0)]) for x, name in enumerate("ABC"))
    )
    return store, str(tmp_path / "out"), boundary_files(spark, geojson)


def test_report_accepts_custom_year_measures_and_map_metric(spark, two_years):
    store, output_dir, boundaries_df = two_years
    measures = {**SUPPLY_MEASURES, "icu_beds": SUPPLY_MEASURES["beds"]}
    measures["beds"] = SUPPLY_MEASURES["icu_beds"]
    jobs.publish_report(
        spark,
        store.root,
        output_dir,
        boundaries_df,
        2022,
        measures,
        "icu_beds_per_100k",
    )
    choropleth_rows = collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/choropleth_dataset"), "code", "value", "shade"
    )
    assert choropleth_rows == [
        (None, None, None),
        ("A", 1000.0, 0.0),
        ("B", 3000.0, 1.0),
    ]


def test_yearly_rerun_overwrites_only_requested_partition(spark, tmp_path, two_years):
    store, output_dir, boundaries_df = two_years
    with pytest.raises(LookupError):
        publish_yearly_reports(
            spark, store.root, output_dir, boundaries_df, metric="beds"
        )
    assert not (tmp_path / "out").exists()
    metric = "icu_beds_per_100k"
    summary_df = publish_yearly_reports(
        spark, store.root, output_dir, boundaries_df, metric=metric
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 2022, 2, 0, 0, 2, 0.5, "B", "A", 3.0, 2000.0, None, None),
        (1, 2023, 1, 1, 0, 0, None, "A", "A", 1.0, 2000.0, None, None),
    ]
    files_2022 = sorted(tmp_path.glob("out/*/year=2022/part-*"))
    physicians = labels.Measure(labels.STAFF_TABLE, ("another label", "Ärzte"))
    measures = {**SUPPLY_MEASURES, "fte_physicians": physicians}
    rerun_df = publish_yearly_reports(
        spark, store.root, output_dir, boundaries_df, [2023], measures
    )
    assert collect_sorted_tuples(
        rerun_df, "year", "staffing_rows", "physician_rows"
    ) == [(2023, 1, 1)]
    assert files_2022 and sorted(tmp_path.glob("out/*/year=2022/part-*")) == files_2022


def test_yearly_reports(spark, data_dir):
    shift_year_sql = (
        "SELECT * REPLACE (2023 AS year) FROM observations WHERE year = 2019"
    )
    shifted_observations = run_sql(shift_year_sql, data_dir)
    expected = run_sql(
        sql_statement("regional_findings"), data_dir, observations=shifted_observations
    )
    summary_df = queries.yearly_reports(spark, data_dir).filter("year = 2019")
    common_columns = [
        column for column in summary_df.columns if column in expected.column_names
    ]
    assert_tables_equal(
        summary_df.select(*common_columns), expected.select(common_columns)
    )


def test_staffing_ranking_flags_nine_of_sixteen_states_as_lean(spark):
    observations_df = builders.observations(spark, make_regional_rows(REGIONAL_VALUES))
    ranking = charts.staffing_ranking(
        tables.regional_supply(observations_df, federal_states(spark))
    ).collect()
    assert {row.median_ratio for row in ranking} == {1.21}
    assert sorted(row.place for row in ranking if row.lean) == list(range(8, 17))
