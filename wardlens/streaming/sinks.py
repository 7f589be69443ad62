"""Exactly-once micro-batch writes, including batches that update multiple tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.runtime.scratch import scratch_scope
from wardlens.sources.versions import Version, VersionedFolder

_MAX_PENDING_UPDATES = 16


def start_writing(
    stream: DataFrame,
    folder: VersionedFolder,
    name: str,
    write: Callable[[DataFrame, Version], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch of new or changed rows as a version of ``folder``.

    Each version records its batch ID, so a batch replayed after a restart is not written twice.
    The checkpoint is stored in the folder under ``name``. The query stops after processing all
    available data, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.current().notes.get(name, -1) >= batch_id:
            # Already committed, but Spark must still evaluate the batch to update its state store.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_scope(), folder.next_version() as draft:
            write(batch_df, draft)
            draft.notes[name] = batch_id

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder.root}/_progress/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_batch)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that a stream upserts by key, writing only the changed rows.

    Updates are appended, and each key's rows are merged on read: a column takes its latest value
    unless ``totals`` maps it to an aggregate function. Updates are compacted periodically so that
    reads do not slow down as the stream runs.
    """

    name: str
    schema: str
    key: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)

    def read(self, version: Version) -> DataFrame:
        """Read the table at ``version``, merging updates into one row per key."""
        updates_df = version.read(self.name, f"{self.schema}, written_in bigint")
        columns = updates_df.columns[:-1]
        agg_exprs = [
            self._combined(column) for column in columns if column not in self.key
        ]
        return updates_df.groupBy(*self.key).agg(*agg_exprs).select(*columns)

    def update(self, changes_df: DataFrame, draft: Version) -> DataFrame:
        """Append one row per changed key and return those rows, read back from storage."""
        if len(draft.paths(self.name)) >= _MAX_PENDING_UPDATES:
            draft.replace(**self._writer(self.read(draft), draft.number - 1))
        draft.append(**self._writer(changes_df, draft.number))
        return draft.spark.read.schema(self.schema).parquet(draft.paths(self.name)[-1])

    def _combined(self, column: str) -> Column:
        if column in self.totals:
            return expr(f"{self.totals[column]}({column}) AS {column}")
        return expr(f"max_by({column}, written_in) AS {column}")

    def _writer(self, df: DataFrame, version_number: int) -> dict:
        versioned_df = df.withColumn("written_in", lit(version_number).cast("long"))
        return {self.name: versioned_df.write.parquet}
