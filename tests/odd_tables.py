"""Generate low-cardinality synthetic tables with many nulls, ties and duplicates."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import (
    HEADER,
    START_TIME,
    make_bed_workbook,
    collection,
    feature,
    make_square_ring,
)
from wardlens import labels, schemas

KNOWN_REGIONS = [
    "A",
    "a",
    "Ä",
    "Z",
    "",
    'q,"x"\n',
    "\uffee",
    "\U0001f3e5",
    "Aue",
    "Aü",
    labels.NATION,
]
REGIONS = [*KNOWN_REGIONS, "AE 1)", "AÜ", "elsewhere"]
PUBLISHERS = [1, 1, 1, 0, -5, 2**40]
YEARS = [2023] * 8 + [2022, 2021, 2019, 2016, 2010, None, 0, 2**31 - 1]
VALUES = [
    None,
    None,
    0.0,
    -0.0,
    1.0,
    1.0,
    2.5,
    0.25,
    0.35,
    -0.04,
    -7.0,
    100.0,
    14576612.5,
]
TEXTS = [
    None,
    "",
    " ",
    "-",
    "...",
    "x",
    "1.234,5",
    "2023",
    " 2022 ",
    "n/a",
    "A",
    "Anzahl",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    cells = [_random_cell(rng) for _ in range(6000)]
    revisions = [_random_revision(rng, n, rng.choice(cells[:300])) for n in range(600)]
    tables = {
        "observations": [
            {**cell, "id": n - 5} for n, cell in enumerate(cells[50:] + cells[-500:])
        ],
        "states": [
            {"region": region, **_random_region_attributes(rng, [])}
            for region in KNOWN_REGIONS
        ],
        "region_register": [
            _random_region_entry(rng, entry_id) for entry_id in range(60)
        ],
        "revisions": revisions + rng.choices(revisions, k=200),
        "sheet_rows": [
            row
            for workbook_id in range(30)
            for row in _random_workbook_rows(rng, workbook_id)
        ],
        "boundary_files": [_random_boundary_file(rng, file_id) for file_id in range(8)],
        "measure_catalog": [
            _random_catalog_row(rng, *entry)
            for entry in enumerate(labels.SUPPLY_MEASURES.values())
        ],
        "workbooks": [
            _make_workbook_record(n, content)
            for n, content in enumerate([b"", make_bed_workbook(A=1)])
        ],
        "archive_observations": [
            rng.choice(cells[:60])
            | _random_cell_value(rng)
            | {"id": n, "year": rng.randrange(1995, 2014)}
            for n in range(3000)
        ],
        "region_successions": [
            _random_succession(rng, succession_id) for succession_id in range(150)
        ],
    }
    write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, name.upper())))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _random_cell(rng) -> dict:
    trend_measures = labels.TREND_MEASURES.values()
    supply_measures = labels.SUPPLY_MEASURES.values()
    unknown_measures = [
        (labels.BED_TABLE, ""),
        (labels.STAFF_TABLE, "Vollkraefte \U0001f3e5"),
        ("", "x"),
    ]
    table_code, measure = rng.choice(
        [*trend_measures, *supply_measures, labels.ADMISSIONS, *unknown_measures]
    )
    return {
        "publisher_id": rng.choice(PUBLISHERS),
        "table_code": table_code,
        "statistic": rng.choice([None, "", "s"]),
        "region": (
            labels.NATION if table_code == labels.TREND_TABLE else rng.choice(REGIONS)
        ),
        "dimension_1": rng.choice([labels.ALL_OWNERS] * 4 + [None, "", "Stiftungen"]),
        "dimension_2": rng.choice([None] * 5 + [""]),
        "measure": measure,
        "year": rng.choice(YEARS),
        "unit": rng.choice(
            [labels.COUNT_UNIT] * 6 + [labels.CHANGE_UNIT, "in Tagen", "", None]
        ),
        **_random_cell_value(rng),
    }


def _random_cell_value(rng) -> dict:
    flags = [None, None, "nil", "", "other"]
    return {"value": rng.choice(VALUES), "value_flag": rng.choice(flags)}


def _random_revision(rng, revision_id: int, cell: dict) -> dict:
    issued_at = START_TIME + timedelta(minutes=10 * rng.randrange(400))
    row = {
        **cell,
        **_random_cell_value(rng),
        "revision_id": revision_id,
        "action": rng.choice(["set"] * 5 + ["withdraw", "withdraw", "SET", None]),
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=rng.choice([-1, 0, 24, 25, 9000])),
    }
    if rng.random() < 0.1:
        row[rng.choice(["table_code", "region", "measure", "issued_at"])] = None
    return row


def _random_region_attributes(rng, null_choices: list) -> dict:
    return {
        "code": rng.choice(["X", "X", "", "y", *null_choices]),
        "name_en": rng.choice(["", 'The "N", ä', "Name", *null_choices]),
        "population": rng.choice(
            [0, -3, 1000, 1000, 1000, 400000, 400000, *null_choices]
        ),
    }


def _random_region_entry(rng, entry_id: int) -> dict:
    as_of = rng.choice([None, date(2016, 1, 1), date(2022, 12, 31), date(2023, 1, 1)])
    region = rng.choice([*REGIONS, None])
    return {
        "entry_id": entry_id,
        "region": region,
        "as_of": as_of,
        **_random_region_attributes(rng, [None] * 3),
    }


def _random_succession(rng, succession_id: int) -> dict:
    dates = [
        None,
        date(2000, 12, 31),
        *(date(year, 1, 1) for year in (2001, 2005, 2009, 2017)),
    ]
    return {
        "succession_id": succession_id,
        "publisher_id": rng.choice(PUBLISHERS),
        **{
            column: rng.choice([*REGIONS[:6], None])
            for column in ("old_region", "new_region")
        },
        "effective_on": rng.choice(dates),
        "population_share": rng.choice([None, 0.0, -1.0, 0.25, 0.5, 1.0, 1.0, 3.0]),
    }


def _random_workbook_rows(rng, workbook_id: int):
    def random_sheet_cell(texts):
        cell = {"text": rng.choice(texts), "num": rng.choice([None] * 5 + [7.2])}
        return cell if rng.random() < 0.9 else None

    header_names = [
        *HEADER,
        "Gebiet",
        " Wert\x1f",
        "Merkmal_",
        "Statistik_Name",
        "wert",
        None,
    ]
    metadata = {
        "publisher_id": rng.choice(PUBLISHERS),
        "edition": rng.choice([2021, 2022, 2023]),
    }
    for sheet in rng.sample(
        ["csv-23111-09", "csv-23111-", "csv-23111-csv-12", "Titel"], 2
    ):
        for row_index in rng.sample(range(1, 10), 8):
            texts = header_names if row_index == 1 else TEXTS
            cells = [
                random_sheet_cell(texts) for _ in range(rng.choice([0, 5, 9, 9, 9, 12]))
            ]
            position = {
                "sheet": sheet,
                "sheet_index": rng.choice([1, 2]),
                "row_index": row_index,
            }
            yield {"workbook_id": workbook_id, **metadata, **position, "cells": cells}


def _random_boundary_file(rng, file_id: int) -> dict:
    def random_feature():
        ring, other_ring = (
            make_square_ring(rng.randrange(9), rng.randrange(5)) for _ in range(2)
        )
        geometries = [
            ([ring],),
            ([ring[:-1], other_ring],),
            ([[], [[]], [ring], [other_ring]], "MultiPolygon"),
        ]
        geometry = rng.choice(
            [*geometries, *geometries, ([],), (ring,), (ring[0], "Point")]
        )
        return feature(rng.choice([*REGIONS, None]), *geometry)

    content = collection(*(random_feature() for _ in range(10)))
    metadata = {"publisher_id": rng.choice(PUBLISHERS), "path": ""}
    return {"file_id": file_id, **metadata, "content": content}


def _random_catalog_row(rng, measure_id: int, measure) -> dict:
    bounds = {
        "min_value": rng.choice([None, 0.0]),
        "max_value": rng.choice([None, 100.0]),
    }
    measure_fields = {
        "table_code": measure.table_code,
        "measure": measure.label,
        "unit": labels.COUNT_UNIT,
    }
    return {"measure_id": measure_id, **measure_fields, **bounds}


def _make_workbook_record(index: int, content: bytes) -> dict:
    metadata = {
        "publisher_id": -5,
        "edition": 2023,
        "path": "../same",
        "received_at": START_TIME,
    }
    return {"workbook_id": -index, **metadata, "content": content}
