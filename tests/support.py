"""Test helpers for comparing results and building small DataFrames."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.runtime import sizing
from wardlens.sources.tables import local_table

LARGE_INPUT_SETTINGS = {
    sizing.SMALL_INPUT_BYTES.setting: "0",
    sizing.BROADCAST_BYTES.setting: "0",
    sizing.GROUP_ROWS.setting: "3",
    sizing.SOLVER_ROWS.setting: "3",
    sizing.SHARD_ROWS.setting: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(spark, schema: str, rows, **defaults) -> DataFrame:
    """Build a DataFrame from dicts. Missing fields fall back to ``defaults``, then to null."""
    columns = StructType.fromDDL(schema).names
    return local_table(
        spark, [[{**defaults, **row}.get(c) for c in columns] for row in rows], schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def approx_values(values: dict) -> dict:
    """Wrap values so that numbers compare with a relative tolerance of 1e-8 and None exactly."""
    return {
        key: v if v is None else pytest.approx(v, rel=1e-8) for key, v in values.items()
    }


def run_sql(statement: str, data_dir, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in overrides:
                source = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
                )
        for name, arrow_table in overrides.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared within ``tolerance`` because summation order can change their values.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                _is_close(actual_row[name], expected_row[name], tolerance)
                for name in actual_row
            ), (actual_row, expected_row)


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> list[dict]:
    fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by(
        [(field.name, "ascending") for field in fields]
    ).to_pylist()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
