"""Compare and load successive editions of a publisher's workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    expr,
    sort_array,
    xxhash64,
)

from wardlens.operators.joins import lookup
from wardlens.operators.reshape import pivot_max
from wardlens.plans.ingest.sheets import number_observations, tidy_rows
from wardlens.runtime.scratch import materialize
from wardlens.schemas import CELL, CONTENT, PUBLISHER, SLICE
from wardlens.sources.store import Store


def with_latest_editions(sheet_rows: DataFrame) -> DataFrame:
    """Return tidy rows with their publisher's ``new_edition`` and ``old_edition``, if any."""
    tidy_df = materialize(tidy_rows(sheet_rows))
    editions = tidy_df.groupBy("publisher_id").agg(
        sort_array(collect_set("edition"), asc=False).alias("years")
    )
    latest_editions = editions.selectExpr(
        "publisher_id", "years[0] AS new_edition", "get(years, 1) AS old_edition"
    )
    return lookup(tidy_df, latest_editions, PUBLISHER, "inner")


def edition_diff(sheet_rows: DataFrame) -> DataFrame:
    """Return the cells that were added, removed or restated between the two latest editions."""
    recent_df = with_latest_editions(sheet_rows).filter("edition >= old_edition")
    is_new = expr("edition = new_edition")
    cells = pivot_max(
        recent_df,
        [*CELL, "old_edition", "new_edition"],
        {"old_value": ~is_new, "new_value": is_new},
        bool_and(is_new).alias("only_new"),
        bool_and(~is_new).alias("only_old"),
    )
    return cells.filter(
        "only_new OR only_old OR NOT old_value <=> new_value"
    ).selectExpr(
        *CELL,
        "old_edition",
        "new_edition",
        "if(only_new, 'added', if(only_old, 'removed', 'restated')) AS change_kind",
        "old_value",
        "new_value",
    )


def reload_latest_edition(store: Store, sheet_rows: DataFrame) -> DataFrame:
    """Overwrite the stored slices (publisher, table, year) that each latest edition covers.

    Slices that already match the incoming rows are skipped, so the load is idempotent. Rows that
    are not overwritten keep their ids, and new rows get ids above the current high-water mark.
    Returns every slice, read back from the store, with its outcome.
    """
    before_df = store.observations()
    latest_df = with_latest_editions(sheet_rows).filter("edition = new_edition")
    incoming_checksums = materialize(_slice_checksums(latest_df))
    stored_checksums = _slice_checksums(store.observations_around(incoming_checksums))
    changed_slices = materialize(incoming_checksums.subtract(stored_checksums))
    if not changed_slices.isEmpty():
        last_id = store.last_id()
        new_rows = lookup(
            latest_df, changed_slices, SLICE, "left_semi", nulls_match=True
        )
        numbered = number_observations(new_rows, after_id=last_id)

        def replace_slices(df: DataFrame) -> DataFrame:
            unchanged_df = lookup(
                df, changed_slices, SLICE, "left_anti", nulls_match=True
            )
            return unchanged_df.unionByName(numbered.rows, allowMissingColumns=True)

        with store.next_version() as draft:
            draft.notes["last_id"] = last_id + numbered.total
            store.rewrite_around(draft, changed_slices, replace_slices, numbered.total)
            draft.append(
                loaded_workbooks=new_rows.select("workbook_id").distinct().write.parquet
            )
    return _classify_slice_outcomes(before_df, incoming_checksums, store.observations())


def _slice_checksums(df: DataFrame) -> DataFrame:
    """Return each slice's row count and an order-independent checksum (the sum of row hashes)."""
    row_hash = xxhash64(*CONTENT, *(col(column).isNull() for column in CONTENT))
    checksum = F.sum(row_hash.cast("decimal(28)")).alias("digest")
    return df.groupBy(*SLICE).agg(count("*").alias("rows"), checksum)


def _classify_slice_outcomes(
    before_df: DataFrame, incoming_slices: DataFrame, after_df: DataFrame
) -> DataFrame:
    tagged_df = (
        after_df.selectExpr(*SLICE, "'after' AS side", "value")
        .union(before_df.selectExpr(*SLICE, "'before'", "NULL"))
        .union(incoming_slices.selectExpr(*SLICE, "'delivered'", "NULL"))
    )
    return tagged_df.groupBy(*SLICE).agg(
        expr("""CASE
            WHEN NOT bool_or(side = 'delivered') THEN 'kept'
            WHEN bool_or(side = 'before') THEN 'replaced'
            ELSE 'added'
        END AS outcome"""),
        expr("count_if(side = 'before') AS rows_before"),
        expr("count_if(side = 'after') AS rows_after"),
        count("value").alias("numeric_after"),
        F.max("value").alias("max_after"),
    )
