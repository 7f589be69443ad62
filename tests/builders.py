"""Builders for small synthetic test inputs: observations, revisions, workbooks and boundaries."""

import json
from datetime import UTC, datetime, timedelta
from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from tests.support import table
from wardlens import labels, schemas

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'

HEADER = ["Gebiet", "Merkmal_1", "Wertmerkmal", "Jahr", "Masseinheit", "Wert"]
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

BED_CELL = {
    "publisher_id": 1,
    "table_code": labels.BED_TABLE,
    "region": "Bremen",
    "dimension_1": labels.ALL_OWNERS,
    "measure": labels.SUPPLY_MEASURES["beds"].label,
    "year": 2023,
    "unit": labels.COUNT_UNIT,
}


def observations(spark, rows):
    """Build observations with sequential ids. Fields default to ``BED_CELL`` (Bremen, 2023)."""
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    return table(spark, schemas.OBSERVATIONS, rows_with_ids, **BED_CELL)


def make_indicator_rows(measures, values: dict, **fields) -> list[dict]:
    """Build one row per indicator in ``values``."""
    return [
        {
            "table_code": measures[name][0],
            "measure": measures[name][1],
            "value": value,
            **fields,
        }
        for name, value in values.items()
    ]


def states(spark, **populations):
    rows = [
        {
            "region": name,
            "code": name.upper(),
            "name_en": name,
            "population": population,
        }
        for name, population in populations.items()
    ]
    return table(spark, schemas.STATES, rows)


def make_revision(revision_id: int, offset_minutes: float | None, **overrides) -> dict:
    """Build a 'set' revision of ``BED_CELL``, issued and received at ``START_TIME`` + offset."""
    issued_at = (
        None
        if offset_minutes is None
        else START_TIME + timedelta(minutes=offset_minutes)
    )
    timestamps = {"issued_at": issued_at, "received_at": issued_at or START_TIME}
    return {
        **BED_CELL,
        "revision_id": revision_id,
        "action": "set",
        **timestamps,
        **overrides,
    }


def revisions(spark, rows):
    return table(spark, schemas.REVISIONS, rows)


def sheet_rows(spark, sheets: dict[str, list[list]], **overrides):
    """Build a DataFrame from a mapping of sheet name to rows of strings, numbers and None."""

    def make_cell(value):
        number = None if isinstance(value, str) else value
        return None if value is None else {"text": str(value), "num": number}

    rows = [
        {
            "sheet": name,
            "sheet_index": sheet_index,
            "row_index": row_index,
            "cells": [*map(make_cell, cells)],
        }
        for sheet_index, (name, sheet_data) in enumerate(sheets.items(), start=1)
        for row_index, cells in enumerate(sheet_data, start=1)
    ]
    defaults = {"workbook_id": 1, "publisher_id": 1, "edition": 2023, **overrides}
    return table(spark, schemas.SHEET_ROWS, rows, **defaults)


def xlsx(
    sheets: dict[str, str | list[list]], settings: str = "", **parts: str
) -> bytes:
    """Build an XLSX file from rows of values or raw XML. Sheet files are numbered in reverse."""
    members = {
        f"sheet{len(sheets) - i}": rows for i, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(n)} r:id="{m}"/>' for n, m in zip(sheets, members)
    )
    relationships = {
        **dict.fromkeys(members, "worksheet"),
        **{part: part for part in parts},
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", _relationships_xml({"xl/workbook": "officeDocument"})
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _relationships_xml(relationships)
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}">'
            f"{settings}<sheets>{sheets_xml}</sheets></workbook>",
        )
        for member, rows in members.items():
            data = rows if isinstance(rows, str) else "".join(map(_row_xml, rows))
            sheet = (
                f"<worksheet {_MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/{member}.xml", sheet)
        for part, body in parts.items():
            root = {"sharedStrings": "sst", "styles": "styleSheet"}[part]
            archive.writestr(f"xl/{part}.xml", f"<{root} {_MAIN_XMLNS}>{body}</{root}>")
    return buffer.getvalue()


def make_bed_workbook(**beds) -> bytes:
    """Build a workbook with the 2023 bed counts of the given regions."""
    fields = [labels.ALL_OWNERS, BED_CELL["measure"], 2023, labels.COUNT_UNIT]
    return xlsx(
        {
            "csv-23111-09": [
                HEADER,
                *([name, *fields, count] for name, count in beds.items()),
            ]
        }
    )


def _relationships_xml(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIP_TYPES_URI}/{rel_type}" Target="{name}.xml"/>'
        for name, rel_type in targets.items()
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{relationships}</Relationships>"


def _row_xml(values: list) -> str:
    cells = [
        (
            f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f"<c><v>{value}</v></c>"
        )
        for value in values
    ]
    return f"<row>{''.join(cells)}</row>"


def make_square_ring(x: float, y: float, side: float = 1) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def feature(name: str | None, coordinates, geometry_type: str = "Polygon") -> dict:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return {"type": "Feature", "properties": {"name": name}, "geometry": geometry}


def collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def boundary_files(spark, *contents: str):
    rows = [
        {"file_id": file_id, "content": text}
        for file_id, text in enumerate(contents, start=1)
    ]
    return table(spark, schemas.BOUNDARY_FILES, rows, publisher_id=1)
