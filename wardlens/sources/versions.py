"""Atomic commits across multiple datasets, so an interrupted job leaves the old version current.

Spark writes each dataset to a new directory under ``_data``, where plain readers cannot mistake
old and new files for one table. A small numbered manifest in ``_versions`` then records the current
directories. Nothing is overwritten or deleted; ``retired`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.parallel import run_concurrently
from wardlens.sources.tables import local_table

Writer = Callable[[str], None]


@dataclass(frozen=True)
class Version:
    """A snapshot: each dataset's directories, relative to ``root``, plus job metadata."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.folders.get(name, [])]

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a Parquet dataset, or return an empty DataFrame if it was never written."""
        if paths := self.paths(name):
            return self.spark.read.schema(schema).parquet(*paths)
        return local_table(self.spark, [], schema)

    def append(self, **writers: Writer) -> None:
        """Append a new directory to each named dataset, running the writers concurrently."""
        new_folders = {
            name: f"_data/{name}/version={self.number}-{uuid4().hex[:8]}"
            for name in writers
        }
        writes = [
            partial(writers[name], f"{self.root}/{new_folders[name]}")
            for name in writers
        ]
        run_concurrently(self.spark, writes)
        for name, folder in new_folders.items():
            self.folders.setdefault(name, []).append(folder)

    def replace(self, **writers: Writer) -> None:
        """Replace the contents of each named dataset with a newly written directory."""
        self.folders.update({name: [] for name in writers})
        self.append(**writers)


class VersionedFolder:
    """A directory of versioned datasets. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        number = self._newest_seen = self._newest_number()
        manifest = json.loads(self._version_file(number).read_text()) if number else {}
        return Version(self.spark, self.root, **manifest)

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield a draft version and commit it only if the block exits without an error."""
        current = self.current()
        draft = replace(current, number=current.number + 1)
        yield draft
        manifest = {
            "number": draft.number,
            "folders": draft.folders,
            "notes": draft.notes,
        }
        self._version_file(draft.number).create_text(json.dumps(manifest, indent=1))

    def publish(self, **writers: Writer) -> Version:
        """Atomically replace the named datasets, leaving all others unchanged."""
        with self.next_version() as draft:
            draft.replace(**writers)
        return draft

    def retired(self) -> list[str]:
        """List the unreferenced directories left by earlier versions or interrupted jobs."""
        current = self.current()
        referenced = {
            "/".join(f.split("/")[:3])
            for folders in current.folders.values()
            for f in folders
        }
        datasets = [f"_data/{name}" for name in current.folders]
        existing = [
            f"{name}/{f}" for name in datasets for f in self._path(name).children()
        ]
        draft_marker = f"/version={current.number + 1}-"
        return [
            f"{self.root}/{f}"
            for f in existing
            if f not in referenced and draft_marker not in f
        ]

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, since numbers are contiguous."""
        number, step = self._newest_seen, 1
        while self._version_file(number + step).exists():
            number, step = number + step, step * 2
        while step := step // 2:
            number += step * self._version_file(number + step).exists()
        return number

    def _version_file(self, number: int) -> SharedPath:
        return self._path(f"_versions/{number:010}.json")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")


def parquet_writers(tables: Mapping[str, DataFrame]) -> dict[str, Writer]:
    return {name: table.write.parquet for name, table in tables.items()}
