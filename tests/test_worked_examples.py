"""Tests that check queries on a small synthetic dataset against hand-calculated values."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    BED_CELL,
    HEADER,
    START_TIME,
    collection,
    feature,
    make_indicator_rows,
    make_revision,
    make_square_ring,
)
from tests.odd_tables import write_tables
from tests.support import collect_sorted_tuples
from wardlens import labels
from wardlens.catalog import all_queries

QUERIES = all_queries()
BEDS, NURSES = (labels.SUPPLY_MEASURES[name] for name in ("beds", "fte_nursing"))
TOTAL_BEDS_FILTER = (
    f"measure = '{BEDS.label}' AND dimension_1 = '{labels.ALL_OWNERS}' AND year = 2023"
)


def beds(year, **values) -> list[dict]:
    return [
        {"region": region, "year": year, "value": value}
        for region, value in values.items()
    ]


def make_series_rows() -> list[dict]:
    """Build publisher 3's series: one with flagged years, a duplicate, a zero and a gap; one starting at zero."""
    points = [
        (2014, None),
        (2015, 10),
        (2015, 8),
        (2016, 0),
        (2017, 20),
        (2019, None),
        (2020, 50),
    ]
    rows = [
        row
        for year, value in [*points, (2021, 200), (None, 9)]
        for row in beds(year, S=value)
    ]
    rows += [*beds(2020, Zero=0), *beds(2021, Zero=5)]
    rows.append(
        {"region": "S", "year": 2021, "unit": labels.CHANGE_UNIT, "value": 300.1}
    )
    return [{**row, "publisher_id": 3} for row in rows]


def make_regional_rows() -> list[dict]:
    """Build publisher 1's rows: A and B tie per capita, D is flagged, E has zero population, 'a' is a misspelled A."""
    rows = beds(2023, A=10, B=20, C=40, E=5, a=1, Deutschland=75)
    rows += [
        *beds(2022, A=30, B=20, Deutschland=50),
        {"region": "D", "value_flag": "nil"},
    ]
    for region, nurses in {"A": 5, "B": 0, "C": 40}.items():
        rows += make_indicator_rows(
            labels.SUPPLY_MEASURES, {"fte_nursing": nurses}, region=region
        )
    for owner, (owner_beds, nurses) in {"Public": (6, 3), "Private": (4, 4)}.items():
        values = {"beds": owner_beds, "fte_nursing": nurses}
        rows += make_indicator_rows(
            labels.SUPPLY_MEASURES, values, region="A", dimension_1=owner
        )
    return rows


def make_national_rows() -> list[dict]:
    """Build publisher 2's rows: cases and beds double, and the 2021 length of stay is 10x too high."""
    indicator_names = (
        "beds",
        "cases",
        "avg_length_of_stay_days",
        "bed_occupancy_pct",
        "bed_days",
    )
    values_by_year = {
        2021: (None, 1000, 72.0, None, 7240),
        2022: (100, 1000, 7.2, 19.8, 7240),
        2023: (200, 2000, 7.2, 19.8, None),
    }
    measures = {**labels.TREND_MEASURES, "bed_days": labels.BED_DAYS}
    common_fields = {"publisher_id": 2, "region": labels.NATION}
    return [
        row
        for year, values in values_by_year.items()
        for row in make_indicator_rows(
            measures, dict(zip(indicator_names, values)), year=year, **common_fields
        )
    ]


def sheet(workbook_id: int, edition: int, *rows: list) -> list[dict]:
    metadata = {
        "workbook_id": workbook_id,
        "publisher_id": 1,
        "edition": edition,
        "sheet_index": 1,
    }
    return [
        {
            **metadata,
            "sheet": "csv-23111-09",
            "row_index": n,
            "cells": [{"text": t} for t in row],
        }
        for n, row in enumerate(rows, start=1)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    misspelled_row = {"publisher_id": 4, "measure": BEDS.label.lower(), "value": 1}
    rows = [
        *make_series_rows(),
        *make_regional_rows(),
        *make_national_rows(),
        misspelled_row,
    ]
    populations = {"A": 1000, "B": 2000, "C": 1000, "D": 1000, "E": 0}
    corners = [("A", 0, 0), ("B", 1, 0), ("C", 2, 0), ("X", 3, 0), ("C", 2, 5)]
    boundaries = collection(
        *(feature(name, [make_square_ring(x, y)]) for name, x, y in corners)
    )
    population_by_date = {
        date(2022, 12, 31): 500,
        date(2023, 1, 1): 0,
        date(2024, 1, 1): 9,
    }
    deliveries = [(2022, b"x"), (2023, b"y"), (2022, b"x")]
    tables = {
        "observations": [{**BED_CELL, "id": n, **row} for n, row in enumerate(rows)],
        "states": [
            {"region": r, "code": r, "name_en": r, "population": populations[r]}
            for r in populations
        ],
        "boundary_files": [{"file_id": 1, "publisher_id": 1, "content": boundaries}],
        "region_register": [
            {
                "entry_id": n,
                "region": "A",
                "as_of": as_of,
                "population": population_by_date[as_of],
            }
            for n, as_of in enumerate(population_by_date)
        ],
        "measure_catalog": [
            {
                "measure_id": n,
                "table_code": table_code,
                "measure": label,
                "unit": labels.COUNT_UNIT,
            }
            for n, (table_code, label) in enumerate([BEDS, NURSES, labels.BED_DAYS])
        ],
        "revisions": [
            make_revision(1, 0, region="B", action="withdraw"),
            *[make_revision(2, 0, region="B", value=100)] * 2,
            make_revision(3, None, region="C", value=1),
        ],
        "sheet_rows": [
            *sheet(1, 2022, ["Gebiet", "Wert"], ["A", "1"], ["B", "2"], ["C", "3"]),
            *sheet(2, 2023, ["Gebiet", "Wert"], ["A", "1"], ["B", "-"], ["D", "4"]),
            *sheet(3, 2023, ["Wert", "Notiz", *HEADER]),
        ],
        "workbooks": [
            {
                "workbook_id": n,
                "publisher_id": 1,
                "edition": edition,
                "content": content,
            }
            | {"received_at": START_TIME + timedelta(n)}
            for n, (edition, content) in enumerate(deliveries)
        ],
    }
    write_tables(path := tmp_path_factory.mktemp("worked"), tables)
    return str(path)


# Maps each query name to (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "period_endpoints": (
        "publisher_id = 3 AND unit = 'Anzahl'",
        "region first_year last_year first_value absolute_change pct_change",
        [("S", 2014, 2021, None, None, None), ("Zero", 2020, 2021, 0, 5, 0)],
    ),
    "index_to_base": (
        "publisher_id = 3 AND unit = 'Anzahl' AND year IN (2015, 2021)",
        "region year base_year index_value",
        [("S", 2015, 2015, 100), ("S", 2021, 2015, 2000), ("Zero", 2021, 2020, None)],
    ),
    "year_over_year": (
        "region = 'S'",
        "year change_pct agrees",
        [(2016, -100, None), (2017, 0, None), (2021, 300, True)],
    ),
    "series_gap_fill": (
        "true",
        "year estimate gap_kind",
        [(2018, 30, "absent"), (2019, 40, "flagged")],
    ),
    "value_outliers": (
        "true",
        "year ratio direction",
        [(2016, 0, "low"), (2021, 10, "high")],
    ),
    "series_forecast": (
        "true",
        "points forecast_year forecast",
        [(5, 2022, 166.64179)],
    ),
    "regional_extremes": (
        TOTAL_BEDS_FILTER,
        "regions highest_region lowest_region disparity_ratio mean_score",
        [(3, "C", "B", 4, 2000)],
    ),
    "rank_regions": (
        TOTAL_BEDS_FILTER,
        "place region regions",
        [(1, "C", 3), (2, "A", 3), (3, "B", 3)],
    ),
    "median_split": (
        "year = 2022",
        "region median_score upper_half",
        [("A", 2000, True), ("B", 2000, False)],
    ),
    "minmax_scale": (
        TOTAL_BEDS_FILTER,
        "region shade",
        [("A", 0), ("B", 0), ("C", 1), ("D", None)],
    ),
    "pivot_measures": (
        "region = 'S' AND year = 2015 OR region IN ('B', 'D')",
        "region year beds fte_nursing",
        [
            ("B", 2022, 20, None),
            ("B", 2023, 20, 0),
            ("D", 2023, None, None),
            ("S", 2015, 10, None),
        ],
    ),
    "melt_series": (
        "year = 2021 AND series IN ('beds', 'cases', 'hospitals')",
        "series value",
        [("beds", None), ("cases", 1000), ("hospitals", None)],
    ),
    "is_region_member": (
        "publisher_id = 1 AND region IN ('A', 'a', 'Deutschland')",
        "region is_state is_national observation_rows",
        [
            ("A", True, False, 7),
            ("Deutschland", False, True, 2),
            ("a", False, False, 1),
        ],
    ),
    "lookup_population": (
        "id BETWEEN 14 AND 16",
        "population per_100k",
        [(None, None), (0, None), (1000, 4000)],
    ),
    "per_capita_as_of": (
        "region IN ('A', 'C')",
        "region year population beds_per_100k",
        [("A", 2022, 500, 6000), ("A", 2023, 500, 2000), ("C", 2023, None, None)],
    ),
    "disparity_over_time": (
        "year = 2022",
        "regions mean_rate weighted_rate disparity_ratio gini",
        [(2, 2000, 5000 / 3, 3, 4 / 15)],
    ),
    "rank_movement": (
        "year = 2023",
        "region place previous_place climbed",
        [("A", 2, 1, -1), ("B", 3, 2, -1), ("C", 1, None, None)],
    ),
    "staffing_by_owner": (
        "true",
        "dimension_1 bed_share beds_per_nursing_fte",
        [("Private", 0.4, 1), ("Public", 0.6, 2)],
    ),
    "stay_length_dataset": (
        "true",
        "year stay_days axis_max",
        [(2021, 72, 82.8), (2022, 7.2, 82.8), (2023, 7.2, 82.8)],
    ),
    "capacity_ranking": (
        "true",
        "place region mean_rate",
        [(1, "A", 2000), (2, "B", 2000), (3, "C", 2000)],
    ),
    "staffing_ranking": (
        "true",
        "place region median_ratio lean",
        [(1, "C", 1.5, False), (2, "A", 1.5, True)],
    ),
    "metric_ranking": (
        "place < 3",
        "value place region",
        [(1, 2, "C"), (2, 1, "A"), (1000, 2, "A"), (4000, 1, "C")],
    ),
    "map_extent": (
        "true",
        "x_min x_max y_min y_max aspect",
        [(-0.3, 4.3, -0.3, 6.3, 1.0013723)],
    ),
    "choropleth_dataset": (
        "feature_index BETWEEN 2 AND 4",
        "code shade vertex_count label_x",
        [(None, None, 5, None), ("B", 0, 5, 1.4), ("C", 1, 5, 2.4)],
    ),
    "neighbour_supply": (
        "true",
        "region neighbours neighbour_rate pooled_rate",
        [("A", 1, 1000, 1000), ("B", 2, 2500, 1750), ("C", 1, 1000, 2000)],
    ),
    "resolve_headers": (
        "workbook_id = 3",
        "region_pos value_pos dimension_1_pos dimension_2_pos ignored_headers",
        [(3, 8, 4, None, 2)],
    ),
    "load_profile": (
        "publisher_id = 1",
        "all_rows numeric_rows flagged_rows nil_rows",
        [(5, 5, 0, 0), (12, 11, 1, 1)],
    ),
    "reconcile_region_totals": (
        "true",
        "year total_value region_sum status",
        [(2022, 50, 50, "match"), (2023, 75, 75, "incomplete")],
    ),
    "reconcile_breakdowns": (
        "true",
        "total_value owner_sum status",
        [(5, 7, "mismatch"), (10, 10, "match")],
    ),
    "indicator_coverage": (
        "publisher_id < 3 AND measure_id > 0",
        "publisher_id measure_id status",
        [(1, 1, "present"), (1, 2, "absent"), (2, 1, "absent"), (2, 2, "all_flagged")],
    ),
    "measure_label_audit": (
        "publisher_id = 4",
        "suggested_measure distance",
        [(BEDS.label, 2)],
    ),
    "region_label_repair": (
        "region IN ('a', 'Zero')",
        "region candidates matched_region",
        [("Zero", 0, None), ("a", 1, "A")],
    ),
    "edition_diff": (
        "true",
        "region change_kind old_value new_value",
        [
            ("B", "restated", 2, None),
            ("C", "removed", 3, None),
            ("D", "added", None, 4),
        ],
    ),
    "delivery_audit": (
        "true",
        "workbook_id repeat_of outdated",
        [(0, None, False), (1, None, False), (2, 0, True)],
    ),
    "bed_change_factors": (
        "true",
        "first_year bed_change cases_effect stay_effect occupancy_effect unexplained",
        [(2022, 100, 100, 0, 0, 0)],
    ),
    "reconcile_derived_rates": (
        "indicator = 'avg_length_of_stay_days'",
        "year implied status",
        [(2021, 7.24, "mismatch"), (2022, 7.24, "match"), (2023, None, "incomplete")],
    ),
    "boundary_coverage": (
        "region IN ('A', 'C', 'D', 'X')",
        "region status",
        [
            ("A", "shaded"),
            ("C", "repeated_outline"),
            ("D", "no_outline"),
            ("X", "no_rate"),
        ],
    ),
    "supply_autocorrelation": (
        "true",
        "borders morans_i expected_i",
        [(2, -0.25, -0.5)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, folder, name):
    condition, columns, expected = EXAMPLES[name]
    rows = collect_sorted_tuples(
        QUERIES[name](spark, folder).filter(condition), *columns.split()
    )
    assert rows == [pytest.approx(row, abs=1e-5) for row in expected]
