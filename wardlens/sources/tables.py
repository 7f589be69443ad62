"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens import labels, schemas


class Tables:
    """Lazy table readers. Explicit schemas avoid running a Spark job for schema inference."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The long-format fact table: one row per delivered value cell, including duplicates."""
        return self._read("observations", schemas.OBSERVATIONS)

    @cached_property
    def states(self) -> DataFrame:
        """The region dimension, keyed by exact label, with code, English name and population."""
        return self._read("states", schemas.STATES)

    @cached_property
    def workbooks(self) -> DataFrame:
        """An archive of delivered .xlsx files, one per row."""
        return self._read("workbooks", schemas.WORKBOOKS)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Deliveries received as cell data instead of files, one record per sheet row."""
        return self._read("sheet_rows", schemas.SHEET_ROWS)

    @cached_property
    def boundary_files(self) -> DataFrame:
        """An archive of GeoJSON files, whose features are named by region label."""
        return self._read("boundary_files", schemas.BOUNDARY_FILES)

    @cached_property
    def revisions(self) -> DataFrame:
        """Corrections that set or withdraw a cell, with at-least-once delivery."""
        return self._read("revisions", schemas.REVISIONS)

    @cached_property
    def region_register(self) -> DataFrame:
        """Effective-dated, partial updates to region attributes."""
        return self._read("region_register", schemas.REGION_REGISTER)

    @cached_property
    def archive_observations(self) -> DataFrame:
        """Historical series, where each value uses the definitions and boundaries of its year."""
        return self._read("archive_observations", schemas.ARCHIVE_OBSERVATIONS)

    @cached_property
    def region_successions(self) -> DataFrame:
        """Boundary changes: the population share moved between regions and the effective date."""
        return self._read("region_successions", schemas.REGION_SUCCESSIONS)

    @cached_property
    def measure_catalog(self) -> DataFrame:
        """The expected measure labels of each table, with their plausible ranges."""
        return self._read("measure_catalog", schemas.MEASURE_CATALOG)


def local_table(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """Create a local relation from a few tuples. It has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def federal_states(spark: SparkSession) -> DataFrame:
    """Return the sixteen German states, the default region dimension when none is provided."""
    return local_table(spark, labels.FEDERAL_STATES, schemas.STATES)
