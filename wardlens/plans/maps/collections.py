"""Complete GeoJSON FeatureCollections enriched with a metric, ready to load in mapping tools."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    from_json,
    regexp_extract,
    size,
    struct,
)

from wardlens.functions.geometry import position_count
from wardlens.plans.maps.datasets import metric_map
from wardlens.runtime.parallel import register_pickle_by_value, spread
from wardlens.sources.boundaries import read_features, unreadable_files
from wardlens.sources.deliveries import BOUNDARY_FILES
from wardlens.sources.documents import document_writer
from wardlens.sources.outputs import OutputFolder

register_pickle_by_value(__name__)


def publish_collections(
    boundary_files: DataFrame, supply: DataFrame, folder: str
) -> None:
    """Write ``collections/metric=M/file_id=N/collection.geojson`` for each file and its metrics.

    Every feature gets the properties ``metric`` and ``state``, and all else stays as it is. Files
    that cannot be read are listed in ``unreadable_files``.
    """
    spark = boundary_files.sparkSession
    entries = collect_list(struct("feature_index", "value", "display_name")).alias(
        "entries"
    )
    grouped = metric_map(read_features(boundary_files), supply).groupBy(
        "file_id", "metric"
    )
    documents = spread(
        grouped.agg(entries).join(boundary_files, "file_id"), "file_id"
    ).select(
        "metric",
        "file_id",
        arrow_udf(_enrich_collections, "string")("content", "entries").alias("text"),
    )
    write_collections = document_writer(
        documents, ["metric", "file_id"], "collection.geojson"
    )
    write_unreadable = unreadable_files(boundary_files).write.parquet
    OutputFolder(spark, folder).publish(
        collections=write_collections, unreadable_files=write_unreadable
    )


def read_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the features of the published collections using the standard boundary file reader."""
    files = BOUNDARY_FILES.read(spark, OutputFolder(spark, folder).path("collections"))
    metric = regexp_extract("path", r".*/metric=(\w+)/", 1)
    properties = from_json("feature", "properties map<string, string>")["properties"]
    return read_features(files.withColumn("metric", metric), "metric").select(
        "file_id",
        "metric",
        "feature_index",
        "name",
        "geometry_type",
        position_count(col("coordinates")).alias("position_count"),
        properties["state"].alias("display_name"),
        properties["metric"].cast("double").alias("value"),
        size(properties).alias("property_count"),
    )


def _enrich_collections(contents: pa.Array, entries: pa.Array) -> pa.Array:
    def enrich_document(content: pa.Scalar, document_entries: pa.Scalar) -> bytes:
        document = json.loads(content.as_py())
        features = document["features"]
        for entry in document_entries.as_py():
            index = entry["feature_index"] - 1
            if not isinstance(features[index], dict):
                features[index] = {"type": "Feature", "geometry": None}
            existing = features[index].get("properties")
            added = {"metric": entry["value"], "state": entry["display_name"]}
            features[index]["properties"] = (
                existing | added if isinstance(existing, dict) else added
            )
        text = json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        return text.encode(errors="backslashreplace")

    return pa.array(map(enrich_document, contents, entries), pa.string())
