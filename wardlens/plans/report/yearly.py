"""Build the regional report for multiple reporting years in a single scan of the store."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardlens import labels
from wardlens.labels import Measure
from wardlens.plans.indicators import tables
from wardlens.plans.maps.datasets import choropleth
from wardlens.plans.report.findings import regional_findings
from wardlens.runtime.scratch import materialize, scratch_scope
from wardlens.sources.boundaries import read_features
from wardlens.sources.exports import csv_writer, json_writer, read_csv
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.store import Store

_PUBLISHER_YEAR = ("publisher_id", "year")
_HEADLINE_COLUMNS = (
    "highest_state",
    "lowest_state",
    "disparity_ratio",
    "national_mean",
    "leanest_state",
    "richest_state",
)


def publish_yearly_reports(
    spark: SparkSession,
    store_path: str,
    output_folder: str,
    boundary_files: DataFrame,
    years: Collection[int] | None = None,
    measures: Mapping[str, Measure] = labels.SUPPLY_MEASURES,
    metric: str = "beds_per_100k",
) -> DataFrame:
    """Publish capacity, staffing, regional findings and map data for ``years`` (default: all).

    Outputs are partitioned by year, e.g. ``capacity_by_state/year=2020``, and a run overwrites
    only the partitions of its years. A missing store or an unknown metric fails before anything
    is written. Returns a summary per publisher and year, read back from the published files.
    """
    store = Store(spark, store_path)
    outputs = OutputFolder(spark, output_folder)
    year_filter = col("year").isNotNull() if years is None else col("year").isin(*years)
    observations = store.observations().filter(year_filter)
    states = store.states()
    with scratch_scope():
        supply = materialize(
            tables.regional_supply(observations, states, None, measures)
        )
        capacity = tables.capacity_by_state(supply, states, _PUBLISHER_YEAR)
        staffing = tables.staffing_by_state(supply, states, _PUBLISHER_YEAR)
        findings = regional_findings(supply, _PUBLISHER_YEAR)
        map_df = choropleth(
            read_features(boundary_files), supply, states, metric, _PUBLISHER_YEAR
        )
        writers = {
            "capacity_by_state": csv_writer(capacity, "year"),
            "staffing_by_state": csv_writer(staffing, "year"),
            "regional_findings": json_writer(findings, "year"),
            "choropleth_dataset": map_df.write.partitionBy("year").parquet,
        }
        if years is None:
            outputs.publish(**writers)
        else:
            outputs.publish_partitions(
                [f"year={year}" for year in set(years)], **writers
            )

    def summarize(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            df.filter(year_filter).groupBy(*_PUBLISHER_YEAR).agg(*map(expr, agg_exprs))
        )

    capacity = read_csv(outputs, "capacity_by_state", capacity.schema)
    staffing = read_csv(outputs, "staffing_by_state", staffing.schema)
    findings = spark.read.schema(findings.schema).json(
        outputs.path("regional_findings")
    )
    map_df = spark.read.schema(map_df.schema).parquet(
        outputs.path("choropleth_dataset")
    )
    summary = summarize(capacity, "count(*) AS capacity_rows")
    for stats_df in (
        summarize(
            staffing,
            "count(*) AS staffing_rows",
            "count(fte_physicians) AS physician_rows",
        ),
        summarize(
            map_df, "count(shade) AS shaded_features", "avg(shade) AS mean_shade"
        ),
        findings.filter(year_filter).select(*_PUBLISHER_YEAR, *_HEADLINE_COLUMNS),
    ):
        summary = summary.join(stats_df, list(_PUBLISHER_YEAR), "left")
    return summary.na.fill(0, ["staffing_rows", "physician_rows", "shaded_features"])
