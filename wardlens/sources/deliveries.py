"""Read directories of delivered files and extract publisher metadata from their paths.

A path contains tags such as ``publisher_id=7`` or ``publisher_id_7``, as directory names or
separated by dots. Untagged files default to publisher 0 and edition 0, with the path hash as id.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from wardlens.runtime.filesystem import SharedPath, count_input_files
from wardlens.runtime.parallel import spread
from wardlens.runtime.sizing import estimate_input_bytes
from wardlens.sources.tables import local_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNPACKED_FILE_GLOB = "part-*.txt"
# Unpacked files are hash-partitioned into this many directories to keep each listing short. With
# more than 32, Spark lists them all in a single job instead of one job per directory.
_UNPACKED_FOLDERS = 48

# Spark estimates the file open cost in megabytes, so by default a task gets only a few small files.
_FILES_PER_TASK = 1000
_BYTES_PER_TASK = 4 << 20
_TASKS_PER_CORE = 4
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark's readers skip files and directories that match this pattern, as well as empty files.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*)(/|$)")


@dataclass(frozen=True)
class FileKind:
    """A delivered file type: its case-insensitive extensions, id column and other path tags."""

    suffixes: tuple[str, ...]
    id_column: str
    tags: Mapping[str, str]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read tags, ``path``, ``length``, ``modified_at`` and ``content`` of non-skipped files."""
        files = self._load(spark, spark.read, folder)
        return _coalesce_files(
            files, count_input_files(files), estimate_input_bytes(files)
        )

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the same rows as ``read``, processing each file once regardless of its age."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return _coalesce_files(self._load(spark, reader, folder), files_per_batch)

    def skipped(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the id, publisher, ``path`` and ``reason`` for each file that Spark skips."""
        root = SharedPath(spark, folder)
        patterns = self._patterns()
        skipped_files = []
        prefix = str(root)
        for path, size in root.walk():
            is_hidden = _HIDDEN_PATH_PATTERN.search(path.removeprefix(prefix))
            name = path.rpartition("/")[2]
            if (is_hidden or not size) and any(
                fnmatchcase(name, pattern) for pattern in patterns
            ):
                skipped_files.append(
                    (
                        path,
                        "The name marks it as hidden" if size else "The file is empty",
                    )
                )
        skipped_df = local_table(spark, skipped_files, "path string, reason string")
        tagged_df = skipped_df.select(*self._tag_columns(), "*")
        return tagged_df.select(self.id_column, "publisher_id", "path", "reason")

    def unpack(self, archive: DataFrame, folder: str) -> None:
        """Write each archived row (tags and ``content``) as a file in a new directory.

        Spark has no binary sink, but the text sink writes bytes unchanged on any file system. It
        appends a newline to each file, which zip and JSON readers ignore.
        """
        tags = (concat(lit(f"{tag}_"), tag) for tag in (*self.tags, self.id_column))
        files = spread(archive, self.id_column).select(
            pmod(F.hash(self.id_column), lit(_UNPACKED_FOLDERS)).alias("part"),
            concat_ws(".", *tags).alias("delivery"),
            col("content").cast("string"),
        )
        files.write.partitionBy("part", "delivery").text(folder)

    def _patterns(self) -> list[str]:
        suffix_globs = (
            "".join(f"[{c}{c.upper()}]" for c in suffix) for suffix in self.suffixes
        )
        return [*(f"*.{suffix}" for suffix in suffix_globs), _UNPACKED_FILE_GLOB]

    def _load(self, spark: SparkSession, reader, folder: str) -> DataFrame:
        if not SharedPath(spark, folder).exists():
            raise FileNotFoundError(f"There are no deliveries at {folder}")
        _limit_listing_parallelism(spark)
        files = reader.load(
            folder,
            format="binaryFile",
            schema=_BINARY_FILE_SCHEMA,
            pathGlobFilter="{" + ",".join(self._patterns()) + "}",
            recursiveFileLookup=True,
        )
        with_metadata = files.selectExpr(
            "_metadata.file_path AS path",
            "length",
            "modificationTime AS modified_at",
            "content",
        )
        return with_metadata.select(*self._tag_columns(), "*")

    def _tag_columns(self) -> list[Column]:
        def extract_tag(name: str, data_type: str, default: Column) -> Column:
            raw_value = regexp_extract("path", rf".*[/.=]{name}[=_](-?[0-9]+)[/.]", 1)
            return coalesce(raw_value.try_cast(data_type), default).alias(name)

        other_tags = [
            extract_tag(name, data_type, lit(0))
            for name, data_type in self.tags.items()
        ]
        return [extract_tag(self.id_column, "bigint", xxhash64("path")), *other_tags]


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to a few tasks per core instead of one per path, unless already set."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )


def _coalesce_files(
    files: DataFrame, file_count: int, total_bytes: int = 0
) -> DataFrame:
    min_partitions = (
        _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    return files.coalesce(
        max(
            min_partitions,
            file_count // _FILES_PER_TASK,
            total_bytes // _BYTES_PER_TASK,
        )
    )


WORKBOOK_FILES = FileKind(
    ("xlsx",), "workbook_id", {"publisher_id": "bigint", "edition": "int"}
)
BOUNDARY_FILES = FileKind(("geojson", "json"), "file_id", {"publisher_id": "bigint"})
