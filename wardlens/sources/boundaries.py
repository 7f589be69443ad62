"""Parse GeoJSON FeatureCollections into a DataFrame of features, parallelized by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    size,
)

from wardlens.operators.reshape import with_pushdown_barrier
from wardlens.runtime.parallel import spread

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = "documents array<struct<features: array<string>>>, closed boolean"

# Coordinate nesting depth varies by geometry type, so coordinates are kept as a JSON string.
_FEATURE_SCHEMA = "properties struct<name: string>, geometry struct<type: string, coordinates: string>"


def read_features(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per feature of each readable file.

    ``files`` must have ``file_id``, ``publisher_id`` and ``content``. The ``feature`` column holds
    the feature's full JSON, for writers that must output it unchanged. ``passthrough_columns`` are
    copied from each file to its features.
    """
    exploded = posexplode(_extract_feature_json()).alias("offset", "feature")
    features = spread(files, "file_id").select(
        "file_id", "publisher_id", *passthrough_columns, exploded
    )
    return with_pushdown_barrier(
        features, "parsed", from_json("feature", _FEATURE_SCHEMA)
    ).selectExpr(
        "file_id",
        "offset + 1 AS feature_index",
        "publisher_id",
        "parsed.properties.name",
        "parsed.geometry.type AS geometry_type",
        "parsed.geometry.coordinates",
        "feature",
        *passthrough_columns,
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files with no parsable features array, with their ``path`` and a ``reason``."""
    malformed = files.filter(_extract_feature_json().isNull()).select(
        "file_id", "publisher_id", "path"
    )
    reason = "The file is not one JSON document with a features array"
    return malformed.withColumn("reason", lit(reason))


def _extract_feature_json() -> Column:
    """Extract a file's features array, or null if the content is not a single valid JSON document.

    ``from_json`` stops after the first value and returns partial results for malformed input.
    Wrapping the content in an envelope forces the parser to consume all of it to reach ``closed``.
    """
    envelope = concat(
        lit('{"documents":['), col("content").cast("string"), lit('],"closed":true}')
    )
    valid_envelopes = F.filter(
        array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed["closed"] & (size(parsed["documents"]) == 1),
    )
    return get(valid_envelopes, 0)["documents"][0]["features"]
