"""Publish outputs for downstream tools at fixed paths that contain only the latest run's rows.

A run first stages all its outputs under ``_runs``, so a failure while staging leaves the published
data unchanged. The outputs are then renamed into place, and the data they replace is kept in the
run's directory under ``_runs``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.parallel import run_concurrently
from wardlens.sources.versions import Writer, parquet_writers

_RUNS = "_runs"


class OutputFolder:
    """A directory with one subdirectory per named output. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        return self._at(name).exists()

    def publish(self, **writers: Writer) -> None:
        """Overwrite the named outputs, leaving all others unchanged."""
        run_dir = self._write(writers)
        for name in writers:
            self._swap(run_dir, name)

    def publish_partitions(self, partitions: Sequence[str], **writers: Writer) -> None:
        """Overwrite only the given partitions, such as ``year=2020``, of each named output."""
        run_dir = self._write(writers)
        for name in writers:
            self._at(name).create_folder()
            for partition in partitions:
                self._swap(run_dir, f"{name}/{partition}")

    def retired(self) -> list[str]:
        """List the run directories, oldest first. They contain replaced or incomplete outputs."""
        return [self.path(f"{_RUNS}/{run_id}") for run_id in self._at(_RUNS).children()]

    def _write(self, writers: dict[str, Writer]) -> str:
        run_dir = f"{_RUNS}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        writes = [
            partial(write, self.path(f"{run_dir}/new/{name}"))
            for name, write in writers.items()
        ]
        run_concurrently(self.spark, writes)
        return run_dir

    def _swap(self, run_dir: str, name: str) -> None:
        for source, target in (
            (name, f"{run_dir}/replaced/{name}"),
            (f"{run_dir}/new/{name}", name),
        ):
            if self.holds(source):
                self._at(source).move_to(self._at(target))

    def _at(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.path(name))


def save_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named Parquet outputs in ``folder`` and return DataFrames that read them."""
    spark = next(iter(tables.values())).sparkSession
    outputs = OutputFolder(spark, folder)
    outputs.publish(**parquet_writers(tables))
    return {
        name: spark.read.schema(table.schema).parquet(outputs.path(name))
        for name, table in tables.items()
    }
