"""Clustering and PCA of all publishers' regions by capacity, utilisation and staffing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, lit, log

from wardlens.operators.clustering import k_means
from wardlens.operators.fitting import (
    ScalingStats,
    first_principal_component,
    fit_scaling,
)
from wardlens.operators.numbering import with_row_number
from wardlens.runtime.scratch import materialize
from wardlens.schemas import REGION
from wardlens.sources.outputs import save_tables
from wardlens.sources.tables import local_table

FEATURES = (
    "beds_per_100k",
    "icu_beds_per_100k",
    "utilization_pct",
    "nursing_fte_per_bed",
)

SCALING_SCHEMA = "feature string, log_mean double, log_deviation double"
CENTROIDS_SCHEMA = "cluster_id int, " + ", ".join(
    f"{feature} double" for feature in FEATURES
)
WEIGHTS_SCHEMA = "feature string, weight double"

# Clip z-scores so that an outlier, such as a value ten times too large, does not form its own cluster.
_CLIP_DEVIATIONS = 3.0


def peer_clusters(
    supply: DataFrame, model_folder: str, num_clusters: int = 4
) -> DataFrame:
    """Return each region's k-means cluster and its distance from the centroid.

    Clusters are initialised as equal-sized groups by bed rate, so the final within-cluster
    variance is no higher than that of those groups.
    """
    standardised, scaling = _standardise_features(supply)
    limit = lit(_CLIP_DEVIATIONS)
    ranked = with_row_number(standardised, [FEATURES[0], *REGION], "rank")
    initial_cluster = expr(
        f"int((rank - 1) * {num_clusters} div {max(ranked.count(), 1)})"
    )
    clipped = {feature: least(greatest(feature, -limit), limit) for feature in FEATURES}
    assignments, centroids = k_means(
        ranked.withColumns({**clipped, "cluster_id": initial_cluster}), FEATURES
    )
    centroid_rows = [
        (cluster_id, *centroid) for cluster_id, centroid in centroids.items()
    ]
    save_tables(
        model_folder,
        cluster_centres=local_table(
            supply.sparkSession, centroid_rows, CENTROIDS_SCHEMA
        ),
        cluster_scaling=_scaling_table(supply, scaling),
    )
    return assignments.select(*REGION, "cluster_id", "distance")


def supply_index(supply: DataFrame, model_folder: str) -> DataFrame:
    """Return each region's first principal component score and the explained variance ratio."""
    standardised, scaling = _standardise_features(supply)
    component, explained_share = first_principal_component(scaling)
    save_tables(
        model_folder,
        index_weights=local_table(
            supply.sparkSession, component.weights.items(), WEIGHTS_SCHEMA
        ),
        index_scaling=_scaling_table(supply, scaling),
    )
    return standardised.select(
        *REGION,
        component.prediction().alias("index_value"),
        lit(explained_share).cast("double").alias("explained_share"),
    )


def _standardise_features(supply: DataFrame) -> tuple[DataFrame, ScalingStats]:
    """Log-transform and standardise the features, keeping only regions where all are positive."""
    valid_supply = supply.filter(" AND ".join(f"{feature} > 0" for feature in FEATURES))
    log_features = materialize(
        valid_supply.select(*REGION, *[log(name).alias(name) for name in FEATURES])
    )
    scaling = fit_scaling(log_features, FEATURES)
    return log_features.withColumns(scaling.standardised()), scaling


def _scaling_table(supply: DataFrame, scaling: ScalingStats) -> DataFrame:
    rows = zip(scaling.features, scaling.means, scaling.deviations)
    return local_table(supply.sparkSession, rows, SCALING_SCHEMA)
