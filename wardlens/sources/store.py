"""The observation store: a long-format fact table and its region dimension.

The fact table is partitioned by table code and *shard*, a hash bucket of publisher and year. The
shard count scales with the table size, and an update rewrites only the affected partitions.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
)

from wardlens import schemas
from wardlens.operators.constraints import ConstraintError, Constraints
from wardlens.operators.numbering import NumberedRows
from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.session import configured
from wardlens.runtime.sizing import OPEN_FILES, SHARD_ROWS, TASK_ROWS, task_count
from wardlens.sources.tables import local_table
from wardlens.sources.versions import Version, VersionedFolder, Writer, parquet_writers

log = logging.getLogger(__name__)

REQUIRED_CONTENT_COLUMNS = ("table_code", "region", "measure")
OBSERVATION_CONSTRAINTS = Constraints(
    "observations", ("id", *REQUIRED_CONTENT_COLUMNS), ("id",)
)
STATE_CONSTRAINTS = Constraints(
    "states", ("region", "code", "name_en", "population"), ("region",)
)

# These side tables describe the stored observations, so every full load resets them.
_LOAD_METADATA_DATASETS = (
    "loaded_workbooks",
    "unreadable_files",
    "revision_ledger",
    "revision_quarantine",
    "stale_revisions",
)

SHARD_ORDER = ("shard", "year", "publisher_id")
_MAX_SHARDS = 4096
_PARTITION_PATH_PATTERN = re.compile(r"/table_code=([^/]*)/shard=(\d+)")
# Spark writes an empty partition value under this name and reads it back as null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load's input and for the resulting fact table."""

    extracted: int
    numeric: int
    flagged: int
    stored: int


class Store(VersionedFolder):
    """Versioned storage for the ``observations`` and ``states`` tables. All changes are atomic.

    Until a table is first written, it is read from ``<seed>/<table>.parquet``. A directory of plain
    Parquet tables can therefore be queried as a store, or seed a new one without being copied.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        super().__init__(spark, root)
        self._seed = seed or self.root

    def observations(self) -> DataFrame:
        """Return a snapshot of the fact table. Later commits do not affect the result."""
        version = self.current()
        if "observations" in version.folders:
            return self._read(version.folders["observations"])
        reader = self.spark.read.schema(schemas.STORED_OBSERVATIONS)
        return reader.parquet(self._seed_path("observations"))

    def observations_around(self, slices: DataFrame) -> DataFrame:
        """Read the partitions that contain the (publisher, table, year) keys in ``slices``."""
        version = self.current()
        if "observations" in version.folders:
            return self._read(self._split_partitions(version, slices)[0])
        return self.observations()

    def states(self) -> DataFrame:
        """Return a snapshot of the region dimension."""
        paths = self.current().paths("states") or [self._seed_path("states")]
        return self.spark.read.schema(schemas.STATES).parquet(*paths)

    def last_id(self) -> int:
        """Return the highest id assigned since the last load, including deleted rows, or 0."""
        recorded_id = self.current().notes.get("last_id")
        return (
            (self.observations().agg(F.max("id")).first()[0] or 0)
            if recorded_id is None
            else recorded_id
        )

    def holds_load_of(self, source: str) -> bool:
        """Return whether the latest commit was a completed ``load`` from ``source``."""
        version = self.current()
        return version.notes.get("load") == {
            "source": source,
            "version": version.number,
        }

    def load(
        self,
        observations: DataFrame | NumberedRows,
        states: DataFrame | None = None,
        source: str | None = None,
        **side_tables: DataFrame,
    ) -> LoadCounts:
        """Validate the inputs, then overwrite the stored tables and the ``side_tables``.

        ``NumberedRows`` must be numbered from 1. They include precomputed counts, so they are
        scanned only for the write, and their ids are verified by sum before the commit. If
        ``states`` is omitted, the stored dimension is unchanged.
        """
        is_numbered = isinstance(observations, NumberedRows)
        df, row_count, non_null_counts = (
            observations if is_numbered else _validate_observations(observations)
        )
        if columns_with_nulls := [
            column
            for column in REQUIRED_CONTENT_COLUMNS
            if non_null_counts[column] < row_count
        ]:
            raise ConstraintError(
                f"observations.{columns_with_nulls[0]} breaks not_null"
            )
        writers = parquet_writers(side_tables)
        if states is not None:
            STATE_CONSTRAINTS.enforce(states)
            writers["states"] = states.write.parquet
        with self.next_version() as draft:
            draft.folders.update({name: [] for name in _LOAD_METADATA_DATASETS})
            draft.notes["shards"] = shard_count(self.spark, row_count)
            draft.replace(
                observations=_observation_writer(df, draft, row_count), **writers
            )
            id_aggs = count("id"), F.max("id"), F.sum(col("id").cast("decimal(28)"))
            stored_count, last_id, id_sum = (
                self._read(draft.folders["observations"]).agg(*id_aggs).first()
            )
            if is_numbered and 2 * int(id_sum or 0) != row_count * (row_count + 1):
                raise ConstraintError(
                    "observations.id does not run from 1 without a gap"
                )
            draft.notes["load"] = {"source": source, "version": draft.number}
            draft.notes["last_id"] = last_id or 0
        counts = LoadCounts(
            row_count,
            non_null_counts["value"],
            row_count - non_null_counts["value"],
            stored_count,
        )
        log.info("Loaded %s: %s", self.root, counts)
        return counts

    def open_for_appends(self) -> None:
        """Initialize the fact table if needed, from the seed if there is one, otherwise empty."""
        if "observations" in self.current().folders:
            return
        if self._has_seed("observations"):
            self.compact()
        else:
            with self.next_version() as draft:
                draft.folders["observations"], draft.notes["shards"] = [], 1

    def append(
        self, draft: Version, observations: NumberedRows, **side_tables: DataFrame
    ) -> None:
        """Append observations whose ids continue from ``last_id``, and the ``side_tables`` rows."""
        draft.notes["last_id"] = self.last_id() + observations.total
        writer = _observation_writer(observations.rows, draft, observations.total)
        draft.append(observations=writer, **parquet_writers(side_tables))

    def compact(self) -> None:
        """Compact the small files created by appends and recompute the shard count."""
        with self.next_version() as draft:
            fragmented_tables = {
                name: self.spark.read.parquet(*draft.paths(name))
                for name in _LOAD_METADATA_DATASETS
                if len(draft.paths(name)) > 1
            }
            self.rewrite_all(draft, self.observations(), **fragmented_tables)

    def replace_states(self, states: DataFrame, **side_tables: DataFrame) -> None:
        """Validate ``states``, then overwrite the stored dimension and the ``side_tables``."""
        STATE_CONSTRAINTS.enforce(states)
        self.publish(states=states.write.parquet, **parquet_writers(side_tables))

    def rewrite_all(
        self, draft: Version, df: DataFrame, **side_tables: DataFrame
    ) -> None:
        """Overwrite the observations and the ``side_tables``. ``df`` should be cheap to count."""
        row_count = df.count()
        draft.notes["shards"] = shard_count(self.spark, row_count)
        writer = _observation_writer(df, draft, row_count)
        draft.replace(observations=writer, **parquet_writers(side_tables))

    def rewrite_around(
        self,
        draft: Version,
        slices: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        added: int = 0,
        **side_tables: DataFrame,
    ) -> None:
        """Apply ``transform`` to ``observations_around(slices)`` and overwrite the ``side_tables``.

        Other partitions are not rewritten. ``added`` is the estimated number of new rows.
        """
        if "observations" in draft.folders:
            affected, unaffected = self._split_partitions(draft, slices)
            existing_df = self._read(affected)
            writer = _observation_writer(
                transform(existing_df), draft, existing_df.count() + added
            )
        else:
            existing_df, unaffected = self.observations(), []
            row_count, table_count = existing_df.agg(
                count("*"), count_distinct("table_code")
            ).first()
            draft.notes["shards"] = shard_count(self.spark, row_count)
            writer = _seed_writer(
                transform(existing_df), draft, row_count + added, table_count
            )
        draft.replace(observations=writer, **parquet_writers(side_tables))
        draft.folders["observations"] += unaffected

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return local_table(self.spark, [], schemas.STORED_OBSERVATIONS)
        paths = [f"{self.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schemas.STORED_OBSERVATIONS)
        df = reader.option("basePath", paths[0].rpartition("/version=")[0]).parquet(
            *paths
        )
        table_code = coalesce("table_code", lit(""))
        return df.drop("version", "shard").withColumn("table_code", table_code)

    def _split_partitions(
        self, version: Version, slices: DataFrame
    ) -> tuple[list, list]:
        """Split the version's partition directories into those matching ``slices`` and the rest."""
        table_code = when(col("table_code") == "", _NULL_PARTITION).otherwise(
            col("table_code")
        )
        affected_keys = set(
            slices.select(table_code, shard_column(version.notes["shards"]))
            .distinct()
            .collect()
        )
        affected = []
        unaffected = []
        folders = list(version.folders["observations"])
        for folder in folders:
            if match := _PARTITION_PATH_PATTERN.search(folder):
                is_affected = (unquote(match[1]), int(match[2])) in affected_keys
                (affected if is_affected else unaffected).append(folder)
            else:
                names = self._path(folder).children()
                folders += [f"{folder}/{name}" for name in names if "=" in name]
        return affected, unaffected

    def _has_seed(self, table: str) -> bool:
        return SharedPath(self.spark, f"{self._seed}/{table}.parquet").exists()

    def _seed_path(self, table: str) -> str:
        if not self._has_seed(table):
            raise FileNotFoundError(
                f"The store {self.root} holds no {table}; load it first"
            )
        return f"{self._seed}/{table}.parquet"


def shard_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of shards for a fact table with ``row_count`` rows."""
    return min(row_count // SHARD_ROWS.of(spark) + 1, _MAX_SHARDS)


def shard_column(num_shards: int) -> Column:
    """Return the ``shard`` column. Rows with the same publisher and year share a shard."""
    key_hash = xxhash64(col("publisher_id").cast("long"), col("year").cast("int"))
    return pmod(key_hash, lit(num_shards)).cast("int").alias("shard")


def repartition_by_shard(
    df: DataFrame, num_shards: int, row_count: int, sort_columns: Sequence[str]
) -> DataFrame:
    """Add ``shard``, then repartition and sort so that each shard is written to few files.

    ``row_count`` may be an estimate. If it exceeds the per-task limit, the data is
    range-partitioned evenly, which also splits skewed shards.
    """
    spark = df.sparkSession
    sharded = df.withColumn("shard", shard_column(num_shards))
    if row_count > TASK_ROWS.of(spark):
        tie_breaker = xxhash64(*df.columns)
        sharded = sharded.repartitionByRange(
            task_count(spark, row_count), *sort_columns, tie_breaker
        )
    elif num_shards > 1:
        sharded = sharded.hint("rebalance", "shard")
    return sharded.sortWithinPartitions(*sort_columns)


def _observation_writer(df: DataFrame, draft: Version, row_count: int) -> Writer:
    """Return a writer that sorts each partition to enable data skipping by year and publisher."""
    sorted_df = repartition_by_shard(
        df, draft.notes["shards"], row_count, ("table_code", *SHARD_ORDER)
    )
    return sorted_df.write.partitionBy("table_code", "shard").parquet


def _seed_writer(
    df: DataFrame, draft: Version, row_count: int, table_count: int
) -> Writer:
    """Return a writer that copies the full seed table into partitions without a shuffle or sort.

    Rows keep their input order until a later rewrite or ``compact`` sorts them. Each task keeps one
    file open per partition, so a seed with too many partitions uses ``_observation_writer``.
    """
    spark = df.sparkSession
    num_shards = draft.notes["shards"]
    if table_count * num_shards >= (max_open_files := OPEN_FILES.of(spark)):
        return _observation_writer(df, draft, row_count)
    sharded = df.withColumn("shard", shard_column(num_shards))

    def write(path: str) -> None:
        with configured(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_files)}
        ):
            sharded.write.partitionBy("table_code", "shard").parquet(path)

    return write


def _validate_observations(observations: DataFrame) -> NumberedRows:
    non_null_counts = [
        count(column).alias(column) for column in (*REQUIRED_CONTENT_COLUMNS, "value")
    ]
    counts = OBSERVATION_CONSTRAINTS.enforce(
        observations, count("*").alias("total"), *non_null_counts
    )
    return NumberedRows(observations, counts.total, counts.asDict())
