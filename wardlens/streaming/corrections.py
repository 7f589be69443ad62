"""Tables maintained incrementally from the corrections feed: current cells, capacity and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardlens import labels, schemas
from wardlens.operators.joins import lookup, sparse_lookup
from wardlens.operators.partitioning import apply_partitioned_by_key
from wardlens.plans.indicators.selection import cell_values
from wardlens.plans.indicators.tables import (
    capacity_by_state,
    capacity_cells,
    regional_capacity,
)
from wardlens.plans.report.results import TABLE_SCHEMAS
from wardlens.plans.upkeep import revisions
from wardlens.runtime.scratch import (
    materialize,
    materialize_if_needed,
    scratch_folder,
    scratch_scope,
)
from wardlens.schemas import CELL, PUBLISHER, REGION
from wardlens.sources.store import (
    SHARD_ORDER,
    repartition_by_shard,
    shard_count,
    shard_column,
)
from wardlens.sources.versions import Version, VersionedFolder
from wardlens.streaming.feed import deduplicate_revisions
from wardlens.streaming.sinks import KeyedTable, start_writing

ALERTS = """revision_id bigint, publisher_id bigint, region string, measure string, year int,
    stored_value double, new_value double"""

# These tables keep withdrawals as tombstones, so that an older value cannot reappear.
_WINNERS = KeyedTable("current_cells", schemas.REVISIONS, CELL)
_CAPACITY_WINNERS = KeyedTable("capacity_corrections", schemas.REVISIONS, CELL)
_CAPACITY = KeyedTable("capacity_by_state", TABLE_SCHEMAS["capacity_by_state"], REGION)


def track_current_cells(
    feed: DataFrame, folder: VersionedFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest revision per cell. Duplicates and stale late arrivals have no effect."""
    return start_writing(
        revisions.winners(feed), folder, _WINNERS.name, _WINNERS.update, every
    )


def read_current_cells(folder: VersionedFolder) -> DataFrame:
    """Return the current value of each revised cell, excluding withdrawn cells."""
    active_cells = _WINNERS.read(folder.current()).filter("action = 'set'")
    return active_cells.select(*CELL, "revision_id", "value", "value_flag", "issued_at")


def quarantine_invalid(
    feed: DataFrame, folder: VersionedFolder, every: str | None = None
) -> StreamingQuery:
    """Append each invalid revision to ``revision_quarantine`` once, with its rejection reason."""

    def append_batch(batch: DataFrame, draft: Version) -> None:
        draft.append(revision_quarantine=batch.write.parquet)

    rejects = deduplicate_revisions(revisions.invalid_revisions(feed))
    return start_writing(rejects, folder, "quarantine", append_batch, every)


def track_capacity(
    feed: DataFrame,
    observations: DataFrame,
    states: DataFrame,
    folder: VersionedFolder,
    every: str | None = None,
    year: int = labels.REPORTING_YEAR,
) -> StreamingQuery:
    """Maintain the capacity table as if all corrections so far had been merged into the store.

    The first run snapshots the few cells that the table depends on. Each micro-batch then
    recomputes only the affected publishers, in full, since one change can shift all their ranks.
    """

    def build_capacity_table(cells: DataFrame) -> DataFrame:
        return capacity_by_state(regional_capacity(cells, states, year), states)

    def read_base_cells(version: Version) -> DataFrame:
        return version.read("capacity_cells", schemas.OBSERVATIONS)

    def upsert_batch(batch: DataFrame, draft: Version) -> None:
        changed = _CAPACITY_WINNERS.update(batch, draft)
        publishers = changed.select("publisher_id").distinct()
        base_cells = lookup(read_base_cells(draft), publishers, PUBLISHER, "left_semi")
        corrections = lookup(
            _CAPACITY_WINNERS.read(draft), publishers, PUBLISHER, "left_semi"
        )
        recomputed = build_capacity_table(revisions.overlay(base_cells, corrections))
        # A region with no cells left gets a tombstone (null ``place``) that supersedes its old row.
        _CAPACITY.update(
            recomputed.join(changed.select(*REGION).distinct(), [*REGION], "full"),
            draft,
        )

    if not folder.current().paths("capacity_cells"):
        with scratch_scope(), folder.next_version() as initial_version:
            initial_version.replace(
                capacity_cells=capacity_cells(observations, year).write.parquet
            )
            _CAPACITY.update(
                build_capacity_table(read_base_cells(initial_version)), initial_version
            )
    latest_revisions = revisions.winners(capacity_cells(feed, year))
    return start_writing(latest_revisions, folder, _CAPACITY.name, upsert_batch, every)


def read_capacity(folder: VersionedFolder) -> DataFrame:
    """Return the capacity table as of the last committed micro-batch."""
    return _CAPACITY.read(folder.current()).filter("place IS NOT NULL")


def track_alerts(
    feed: DataFrame,
    observations: DataFrame,
    folder: VersionedFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each correction that changes a stored value by more than 10%.

    Stored values are snapshotted at each query start, sharded by publisher and year like the store.
    A micro-batch reads only the affected shards and shuffles only the rows of the revised cells.
    """
    spark = folder.spark
    row_count = observations.count()
    num_shards = shard_count(spark, row_count)
    path = f"{scratch_folder(spark, 'cells')}/rows"
    non_null_cells = observations.filter("value IS NOT NULL").select(*CELL, "value")
    sharded = repartition_by_shard(non_null_cells, num_shards, row_count, SHARD_ORDER)
    sharded.write.partitionBy("shard").parquet(path)
    cells = spark.read.schema(sharded.schema).parquet(path)

    def append_alerts(batch: DataFrame, draft: Version) -> None:
        updates = materialize(batch, spark)
        shard_ids = [
            row.shard
            for row in updates.select(shard_column(num_shards)).distinct().collect()
        ]
        candidates = cells.filter(col("shard").isin(shard_ids))
        revised_keys = updates.select(*CELL).distinct()
        matched = materialize_if_needed(
            sparse_lookup(candidates, revised_keys, CELL, "left_semi", nulls_match=True)
        )
        stored = apply_partitioned_by_key(matched, CELL, cell_values).withColumnRenamed(
            "value", "stored_value"
        )
        joined = lookup(updates, stored, CELL, "inner", nulls_match=True)
        alerts = joined.filter(
            "abs(value - stored_value) * 10 > abs(stored_value)"
        ).selectExpr(
            "revision_id",
            *REGION,
            "measure",
            "year",
            "stored_value",
            "value AS new_value",
        )
        draft.append(alerts=alerts.write.parquet)

    value_updates = revisions.valid_revisions(feed).filter(
        "action = 'set' AND value IS NOT NULL"
    )
    deduplicated = deduplicate_revisions(
        value_updates.select("revision_id", *CELL, "value")
    )
    return start_writing(deduplicated, folder, "alerts", append_alerts, every)


def read_alerts(folder: VersionedFolder) -> DataFrame:
    """Return all alerts raised so far."""
    return folder.current().read("alerts", ALERTS)
