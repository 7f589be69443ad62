"""Build a cleaned copy of the store so that exact-match joins on labels do not drop data."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, zeroifnull

from wardlens.operators.joins import lookup
from wardlens.operators.partitioning import hash_prefixed_key, partitioned_by_key
from wardlens.plans.quality.catalog import (
    MEASURE_KEY,
    measure_label_audit,
    with_failure_reason,
)
from wardlens.plans.quality.integrity import region_label_repair
from wardlens.runtime.scratch import materialize, scratch_scope
from wardlens.schemas import CELL, SERIES
from wardlens.sources.outputs import save_tables

log = logging.getLogger(__name__)


class CleanedStore(NamedTuple):
    """Cleaned observations read back from storage, with kept, dropped and quarantined row counts."""

    observations: DataFrame
    kept: int
    dropped: int
    quarantined: int


def repair_store(
    observations: DataFrame,
    states: DataFrame,
    catalog: DataFrame,
    folder: str,
    max_edits: int = 3,
) -> CleanedStore:
    """Write a store with labels repaired, invalid rows quarantined and cells deduplicated.

    A region label is repaired if it matches exactly one known region once normalized, and a measure
    label if it is within ``max_edits`` edits of a catalog label. Each cell keeps the row with the
    largest value, breaking ties by lowest id, and records its row count in ``copies``. ``folder``
    can be opened as a ``Store``, and also holds the ``quarantine`` and ``label_repairs`` tables.
    """
    with scratch_scope():
        region_map = materialize(region_label_repair(observations, states).na.drop())
        suggestions = measure_label_audit(observations, catalog).filter(
            col("distance") <= max_edits
        )
        by_label = suggestions.groupBy(*MEASURE_KEY, "suggested_measure")
        measure_map = materialize(
            by_label.agg(F.sum("observation_rows").alias("observation_rows"))
        )
        region_repairs = region_map.selectExpr(
            "'region'", "region", "matched_region", "observation_rows"
        )
        repairs = region_repairs.union(
            measure_map.selectExpr(
                "'measure'", "measure", "suggested_measure", "observation_rows"
            )
        )

        joined = lookup(
            observations, region_map.select("region", "matched_region"), ["region"]
        )
        relabeled = lookup(joined, measure_map, MEASURE_KEY).withColumns(
            {
                "region": coalesce("matched_region", "region"),
                "measure": coalesce("suggested_measure", "measure"),
                "repaired": coalesce("matched_region", "suggested_measure").isNotNull(),
            }
        )
        validated = with_failure_reason(
            relabeled.select(*observations.columns, "repaired"), catalog
        )
        tables = {
            "observations.parquet": _deduplicate_cells(
                validated.filter("reason IS NULL")
            ),
            "states.parquet": states,
            "quarantine": validated.filter("reason IS NOT NULL"),
            "label_repairs": repairs.toDF(
                "column", "old_label", "new_label", "observation_rows"
            ),
        }
        written = save_tables(folder, **tables)

    cleaned = written["observations.parquet"]
    kept_count, valid_count = cleaned.agg(
        count("*"), zeroifnull(F.sum("copies"))
    ).first()
    result = CleanedStore(
        cleaned, kept_count, valid_count - kept_count, written["quarantine"].count()
    )
    log.info(
        "Cleaned %s: %d kept, %d dropped as repeats, %d quarantined",
        folder,
        *result[1:]
    )
    return result


@partitioned_by_key(SERIES)
def _deduplicate_cells(rows: DataFrame) -> DataFrame:
    best_row = "min(struct(value IS NULL, -value, id, statistic, value, value_flag, repaired)) AS best"
    cells = rows.groupBy(*hash_prefixed_key(CELL)).agg(
        expr(best_row), count("*").alias("copies")
    )
    value_columns = ("best.statistic", "best.value", "best.value_flag")
    return cells.select("best.id", *CELL, *value_columns, "copies", "best.repaired")
