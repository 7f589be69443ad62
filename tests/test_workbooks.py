"""Tests for workbook parsing and the jobs that ingest workbooks."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import brute_force
from tests.builders import observations
from tests.support import assert_tables_equal, run_sql
from wardlens import schemas
from wardlens.catalog import all_queries, sql_statement
from wardlens.plans.ingest.jobs import load_workbooks
from wardlens.sources.store import Store
from wardlens.sources.tables import federal_states

QUERIES = all_queries()

STYLES_XML = r"""<numFmts>
    <numFmt numFmtId="164" formatCode="[$-407]dd\.mm\.yyyy hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;\d"/>
    </numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS_XML = """<si><t xml:space="preserve"> A &amp; B </t></si><si><t/></si>
    <si><r><t>Bre</t></r><r><rPr><b/></rPr><t>men</t></r><rPh><t>hint</t></rPh></si>"""


def test_empty_folder_leaves_store_unchanged_unless_allow_empty(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    store.load(observations(spark, [{}]))
    (tmp_path / "mount").mkdir()
    with pytest.raises(FileNotFoundError):
        load_workbooks(spark, f"{tmp_path}/mount", store.root, federal_states(spark))
    assert store.observations().count() == 1
    load_workbooks(
        spark, f"{tmp_path}/mount", store.root, federal_states(spark), allow_empty=True
    )
    assert store.observations().isEmpty()


def test_missing_folder_fails_before_store_is_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_workbooks(
            spark, f"{tmp_path}/absent", f"{tmp_path}/store", federal_states(spark)
        )
    assert not (tmp_path / "store").exists()


@pytest.fixture(scope="module")
def delivered_cells(data_dir):
    files = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    return [
        (file, cell)
        for file in files
        for cell in brute_force.parse_workbook_cells(file["content"])
    ]


@pytest.fixture(scope="module")
def delivered_observations(spark, data_dir, delivered_cells) -> pa.Table:
    """Build the expected observations by running the ingest SQL on the brute-force parser's cells."""
    cells_by_row = defaultdict(lambda: [None] * len(brute_force.COLUMN_LETTERS))
    for file, (
        sheet_index,
        row_index,
        column_index,
        sheet,
        text,
        number,
    ) in delivered_cells:
        key = (
            file["workbook_id"],
            file["publisher_id"],
            file["edition"],
            sheet,
            sheet_index,
            row_index,
        )
        cells_by_row[key][column_index - 1] = (text, number)
    columns = [*zip(*cells_by_row), list(cells_by_row.values())]
    sheet_rows = pa.table(
        columns, schema=to_arrow_schema(StructType.fromDDL(schemas.SHEET_ROWS))
    )
    return run_sql(
        sql_statement("ingest_observations"), data_dir, sheet_rows=sheet_rows
    )


def test_ingest_workbooks(spark, data_dir, delivered_observations):
    assert_tables_equal(
        QUERIES["ingest_workbooks"](spark, data_dir), delivered_observations
    )


def test_stream_workbook_ingest(spark, data_dir, delivered_observations):
    statement = sql_statement("rows_by_workbook")
    expected = run_sql(statement, data_dir, observations=delivered_observations)
    assert_tables_equal(QUERIES["stream_workbook_ingest"](spark, data_dir), expected)


def test_workbooks_to_report(spark, data_dir, delivered_observations):
    result = QUERIES["workbooks_to_report"](spark, data_dir)
    statement = sql_statement("loaded_findings")
    assert_tables_equal(
        result, run_sql(statement, data_dir, observations=delivered_observations)
    )
