"""Explicit schemas for the input tables, and the grouping keys that jobs use."""

_CONTENT = """table_code string, statistic string, region string, dimension_1 string,
    dimension_2 string, measure string, year int, unit string, value double, value_flag string"""

OBSERVATIONS = f"id bigint, publisher_id bigint, {_CONTENT}"
STATES = "region string, code string, name_en string, population bigint"
WORKBOOKS = """workbook_id bigint, publisher_id bigint, edition int, path string,
    received_at timestamp, content binary"""
SHEET_ROWS = """workbook_id bigint, publisher_id bigint, edition int, sheet string,
    sheet_index int, row_index bigint, cells array<struct<text: string, num: double>>"""
BOUNDARY_FILES = "file_id bigint, publisher_id bigint, path string, content string"
REVISIONS = f"""revision_id bigint, publisher_id bigint, {_CONTENT},
    action string, issued_at timestamp, received_at timestamp"""
REGION_REGISTER = """entry_id bigint, region string, as_of date, code string, name_en string,
    population bigint"""
REGION_SUCCESSIONS = """succession_id bigint, publisher_id bigint, old_region string,
    new_region string, effective_on date, population_share double"""
ARCHIVE_OBSERVATIONS = OBSERVATIONS
MEASURE_CATALOG = """measure_id bigint, table_code string, measure string, unit string,
    min_value double, max_value double"""

# Stored observations also record their lineage: the source workbook or revision.
STORED_OBSERVATIONS = f"{OBSERVATIONS}, workbook_id bigint, revision_id bigint"

# Content columns extracted from a sheet row.
CONTENT = (
    "table_code",
    "statistic",
    "region",
    "dimension_1",
    "dimension_2",
    "measure",
    "year",
    "unit",
    "value",
    "value_flag",
)

PUBLISHER = ("publisher_id",)
REGION = ("publisher_id", "region")
SHEET = ("workbook_id", "sheet")
FEATURE = ("file_id", "feature_index")
SLICE = ("publisher_id", "table_code", "year")
SERIES = (
    "publisher_id",
    "table_code",
    "region",
    "dimension_1",
    "dimension_2",
    "measure",
    "unit",
)
CELL = (*SERIES, "year")


def without(key: tuple[str, ...], *columns: str) -> tuple[str, ...]:
    """Return ``key`` with the given ``columns`` removed."""
    return tuple(column for column in key if column not in columns)
