"""Build the dashboard views from the exported result files, without reading the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from wardlens.operators.joins import lookup
from wardlens.plans.indicators.tables import REGION_NAME_COLUMNS
from wardlens.plans.maps.datasets import metric_map
from wardlens.plans.report import charts, findings, texts
from wardlens.plans.report.results import read_documents, read_table
from wardlens.runtime.scratch import materialize_if_needed
from wardlens.schemas import PUBLISHER
from wardlens.sources.boundaries import read_features
from wardlens.sources.outputs import OutputFolder, save_tables

# Maps each view to its row count column in the status output.
_COUNT_COLUMNS = {
    "kpi_tiles": "kpi_rows",
    "trend_dataset": "trend_rows",
    "metric_map": "map_rows",
    "metric_ranking": "ranking_rows",
    "capacity_ranking": "capacity_bars",
    "staffing_ranking": "staffing_bars",
}


def refresh_dashboard(
    spark: SparkSession,
    export_folder: str,
    view_folder: str,
    boundary_files: DataFrame,
    expected_publishers: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the six views and return each publisher's readiness and written row counts.

    Only publishers with national trends are ready and included in the views; ``metric_ranking``
    also requires a boundary file. ``expected_publishers`` are reported even if they have no export.
    """
    exports = OutputFolder(spark, export_folder)
    trends = read_table(exports, "national_trends")
    ready_publishers = materialize_if_needed(trends.select("publisher_id").distinct())

    def filter_ready(df: DataFrame) -> DataFrame:
        return lookup(df, ready_publishers, PUBLISHER, "left_semi")

    # CSV does not distinguish nulls from empty strings. Names are never null, so fill with "".
    capacity, staffing = (
        materialize_if_needed(filter_ready(read_table(exports, name)).na.fill(""))
        for name in ("capacity_by_state", "staffing_by_state")
    )
    supply = materialize_if_needed(_combine_map_metrics(capacity, staffing))
    boundary_publishers = boundary_files.select("publisher_id").distinct()
    supply_with_boundaries = lookup(supply, boundary_publishers, PUBLISHER, "left_semi")
    kpis = findings.from_documents(read_documents(exports)).filter(
        "first_year IS NOT NULL"
    )
    views = save_tables(
        view_folder,
        kpi_tiles=texts.kpi_tiles(filter_ready(kpis)),
        trend_dataset=charts.trend_dataset(trends),
        metric_map=metric_map(read_features(boundary_files), supply),
        metric_ranking=charts.metric_ranking(supply_with_boundaries),
        capacity_ranking=charts.capacity_ranking(capacity),
        staffing_ranking=charts.staffing_ranking(staffing),
    )
    tables = {"ready": ready_publishers, **views}
    if expected_publishers is not None:
        tables["expected"] = expected_publishers
    return _count_rows_by_publisher(tables)


def _combine_map_metrics(capacity: DataFrame, staffing: DataFrame) -> DataFrame:
    """Join the map metrics from both exports, using the ``regional_supply`` column names."""
    capacity_metrics = capacity.selectExpr(
        *REGION_NAME_COLUMNS,
        "beds_per_100k",
        "icu_beds_per_100k",
        "true AS has_capacity"
    )
    staffing_metrics = staffing.selectExpr(
        *REGION_NAME_COLUMNS, "beds_per_nursing_fte", "true AS has_staffing"
    )
    return capacity_metrics.join(
        staffing_metrics, list(REGION_NAME_COLUMNS), "full"
    ).na.fill(False)


def _count_rows_by_publisher(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``ready`` flag and per-view row counts for every publisher in ``tables``."""
    tagged_tables = [
        tables[name].select("publisher_id", lit(name).alias("list")) for name in tables
    ]
    counts = [
        count_if(col("list") == view).alias(name)
        for view, name in _COUNT_COLUMNS.items()
    ]
    by_publisher = reduce(DataFrame.union, tagged_tables).groupBy("publisher_id")
    return by_publisher.agg(expr("bool_or(list = 'ready') AS ready"), *counts)
