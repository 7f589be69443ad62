"""Dry-run diagnostics that show how a delivery would be loaded, before anything is stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sha2

from wardlens import labels
from wardlens.functions.cells import clean_text
from wardlens.operators.joins import lookup
from wardlens.plans.ingest import sheets
from wardlens.runtime.scratch import materialize
from wardlens.schemas import SHEET


def sheet_inventory(sheet_rows: DataFrame) -> DataFrame:
    """List each sheet with its row counts and status: ``loaded`` or the first reason to skip it."""
    joined = sheets.with_table_code(
        lookup(sheet_rows, sheets.header_layouts(sheet_rows), SHEET)
    )
    status = expr(f"""CASE
        WHEN NOT startswith(sheet, '{labels.DATA_SHEET_PREFIX}') THEN 'not_data'
        WHEN zeroifnull(named_headers) = 0 THEN 'no_header'
        WHEN region_pos IS NULL THEN 'no_region'
        WHEN value_pos IS NULL THEN 'no_value'
        ELSE 'loaded'
    END""")
    region = clean_text(expr("get(cells, region_pos - 1).text"))
    return (
        joined.withColumns({"status": status, "region": region})
        .withColumn("table_code", expr("if(status = 'not_data', NULL, table_code)"))
        .groupBy(*SHEET, "status", "table_code")
        .agg(
            expr("count_if(row_index > 1) AS body_rows"),
            expr(
                "count_if(row_index > 1 AND status = 'loaded' AND region != '') AS kept_rows"
            ),
        )
    )


def resolve_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return each field's column position and the number of ignored headers per data sheet."""
    position_cols = [f"{field}_pos" for field in sheets.FIELDS]
    num_matched = f"size(array_compact(array({', '.join(position_cols)})))"
    layouts = sheets.header_layouts(sheets.data_sheets(sheet_rows))
    return layouts.selectExpr(
        *SHEET, *position_cols, f"named_headers - {num_matched} AS ignored_headers"
    )


def value_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the text, value and flag of each cell in a value column, regardless of sheet name."""
    layouts = sheets.header_layouts(sheet_rows).filter("value_pos IS NOT NULL")
    fields = sheets.read_fields(sheet_rows, layouts)
    return fields.select(*SHEET, "row_index", "value_text", "value", "value_flag")


def ingest_issues(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per data quality issue that drops or degrades a row of a loadable sheet."""
    issues = expr(f"""CASE WHEN region_text = '' THEN array('blank_region') ELSE array(
        if(size(cells) < header_cells, 'short_row', NULL),
        if(year_text != '' AND year IS NULL, 'bad_year', NULL),
        if(value_flag = '{labels.UNPARSED}', 'unparsed_value', NULL)
    ) END""")
    exploded = sheets.loadable_rows(sheet_rows).withColumn("issue", explode(issues))
    return exploded.filter("issue IS NOT NULL").selectExpr(
        *SHEET,
        "row_index",
        "issue",
        "decode(issue, 'bad_year', year_text, 'unparsed_value', value_text) AS cell_text",
    )


def frequent_unparsed_texts(sheet_rows: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the value texts that each account for at least ``min_percent`` of unparsed cells.

    Counts are aggregated map-side, so exact counting costs no more than an approximate sketch.
    """
    unparsed = value_cells(sheet_rows).filter(col("value_flag") == labels.UNPARSED)
    counts = materialize(unparsed.groupBy("value_text").count())
    total = counts.agg(F.sum("count")).scalar()
    frequent = counts.filter(col("count") * 100 >= total * min_percent)
    return frequent.toDF("cell_text", "estimated_count")


def delivery_audit(workbooks: DataFrame) -> DataFrame:
    """Return each workbook with the earlier one it duplicates, if any, and an ``outdated`` flag.

    A duplicate has the same publisher and content, and produces duplicate rows when loaded. A
    workbook is outdated if its publisher had already delivered a higher edition.
    """
    files = materialize(
        workbooks.withColumn("digest", sha2("content", 256)).drop("content")
    )
    originals = files.groupBy("publisher_id", "digest").agg(
        expr("min_by(workbook_id, struct(received_at, workbook_id)) AS original_id")
    )
    editions = files.groupBy("publisher_id", "edition").agg(
        F.min("received_at").alias("arrival")
    )
    edition_window = Window.partitionBy("publisher_id").orderBy(desc("edition"))
    higher_editions = edition_window.rowsBetween(Window.unboundedPreceding, -1)
    superseded_times = editions.withColumn(
        "overtaken_at", F.min("arrival").over(higher_editions)
    )
    files = lookup(files, originals, ["publisher_id", "digest"])
    return lookup(files, superseded_times, ["publisher_id", "edition"]).selectExpr(
        "workbook_id",
        "publisher_id",
        "edition",
        "nullif(original_id, workbook_id) AS repeat_of",
        "coalesce(overtaken_at < received_at, false) AS outdated",
    )
