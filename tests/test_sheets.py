"""Tests for header mapping and normalization of sheets with irregular layouts."""

from tests.builders import sheet_rows
from tests.support import collect_sorted_tuples
from wardlens.plans.ingest import diagnostics

EDGE_CASE_SHEETS = {
    "csv-23111-csv-02": [
        "Wert|Merkmal_9|\u00a0Gebiet |Merkmal_1|Merkmal_2|Jahr|Masseinheit|Wert".split(
            "|"
        ),
        [1, "first", " Bremen\n", " ", "third", 2023, None, "1.234,5"],
        [1, "first", "", "second", "third", "soon", "Anzahl", "junk"],
        [],
        [1, None, "Berlin"],
        [
            1,
            None,
            "Hessen",
            None,
            None,
            "2022/23",
            "Anzahl",
            "n/a",
            "beyond the header",
        ],
    ],
    "csv-23111-01": [["Gebiet", "Wert"], ["Bayern", 7.2], ["Bayern", 7.2]],
    "csv-23111-03": [["Gebiet", "wert"], ["Bayern", 1]],
    "csv-23111-04": [["Wert"], [1]],
    "csv-23111-05": [[None, " "], ["Gebiet", "Wert"], ["Bayern", 1]],
    "CSV-23111-06": [["Gebiet", "Wert"], ["Bayern", "n/a"]],
}


def test_inventory_reports_first_skip_reason(spark):
    inventory_df = diagnostics.sheet_inventory(sheet_rows(spark, EDGE_CASE_SHEETS))
    assert collect_sorted_tuples(
        inventory_df, "table_code", "status", "body_rows", "kept_rows"
    ) == [
        (None, "not_data", 1, 0),
        ("23111-01", "loaded", 2, 2),
        ("23111-02", "loaded", 5, 3),
        ("23111-03", "no_value", 1, 0),
        ("23111-04", "no_region", 1, 0),
        ("23111-05", "no_header", 2, 0),
    ]


def test_ingest_issues_include_source_row_index(spark):
    issues_df = diagnostics.ingest_issues(sheet_rows(spark, EDGE_CASE_SHEETS))
    assert collect_sorted_tuples(issues_df, "row_index", "issue", "cell_text") == [
        (3, "blank_region", None),
        (4, "blank_region", None),
        (5, "short_row", None),
        (6, "bad_year", "2022/23"),
        (6, "unparsed_value", "n/a"),
    ]


def test_frequent_unparsed_texts_counts_all_sheets_and_applies_min_percent(spark):
    sheet_rows_df = sheet_rows(spark, EDGE_CASE_SHEETS)
    assert collect_sorted_tuples(
        diagnostics.frequent_unparsed_texts(sheet_rows_df, min_percent=50)
    ) == [("n/a", 2)]
