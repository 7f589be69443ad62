"""Deterministic k-means clustering from a given initial assignment.

MLlib's initialization depends on partitioning, and it cannot reseed an empty cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit, sqrt

Centroids = dict[int, list[float]]

# Round centroids to hide floating-point noise caused by the order of a distributed sum.
_DECIMALS = 12


def k_means(
    df: DataFrame, features: Sequence[str], tolerance: float = 0.005
) -> tuple[DataFrame, Centroids]:
    """Refine ``cluster_id`` in a materialized ``df`` and add the ``distance`` to the centroid.

    Each iteration is one aggregation and never increases the sum of squared distances. Iteration
    stops when the fraction of rows closer to another centroid is at most ``tolerance``.
    """
    space = _FeatureSpace(df, features)
    assignment = "cluster_id"
    centroids, _ = space.means(assignment)
    while centroids:
        nearest = space.nearest(centroids)
        is_misassigned = (
            f"{nearest}.squared < {space.to_own_centre(assignment, centroids)}"
        )
        new_centroids, misassigned_fraction = space.means(
            f"{nearest}.id", is_misassigned
        )
        if misassigned_fraction <= tolerance:
            distance = sqrt(expr(space.to_own_centre(assignment, centroids)))
            return (
                df.withColumns({"cluster_id": expr(assignment), "distance": distance}),
                centroids,
            )
        assignment = f"{nearest}.id"
        for empty_cluster_id in sorted(centroids.keys() - new_centroids.keys()):
            assignment = f"if({space.is_farthest(assignment, new_centroids)}, {empty_cluster_id}, {assignment})"
            new_centroids, _ = space.means(assignment)
        centroids = new_centroids
    return df.withColumn("distance", lit(0.0)), centroids


@dataclass(frozen=True)
class _FeatureSpace:
    """Rows as points in feature space. Assignments and squared distances are SQL expressions."""

    rows: DataFrame
    features: Sequence[str]

    def means(
        self, assignment: str, condition: str = "false"
    ) -> tuple[Centroids, float]:
        """Return each cluster's centroid and the fraction of all rows matching ``condition``."""
        assigned_df = self.rows.selectExpr(
            f"{assignment} AS id", f"{condition} AS flagged", *self.features
        )
        mean = expr(f"array({', '.join(f'avg({name})' for name in self.features)})")
        summary_df = assigned_df.groupBy("id").agg(
            mean, count_if("flagged"), count("*")
        )
        clusters = sorted(summary_df.collect())
        centroids = {
            row[0]: [round(value, _DECIMALS) for value in row[1]] for row in clusters
        }
        return centroids, sum(row[2] for row in clusters) / max(
            1, sum(row[3] for row in clusters)
        )

    def nearest(self, centroids: Centroids) -> str:
        """Return SQL for a struct of the nearest centroid's ``squared`` distance and ``id``."""
        candidates = [
            f"struct({self._to(centroid)} AS squared, {i} AS id)"
            for i, centroid in centroids.items()
        ]
        return f"array_min(array({', '.join(candidates)}))"

    def to_own_centre(self, assignment: str, centroids: Centroids) -> str:
        """Return SQL for the squared distance to the assigned cluster's centroid."""
        cluster_ids = range(max(centroids) + 1)
        squared_distances = [
            self._to(centroids[i]) if i in centroids else "NULL" for i in cluster_ids
        ]
        return f"array({', '.join(squared_distances)})[{assignment}]"

    def is_farthest(self, assignment: str, centroids: Centroids) -> str:
        """Return a SQL predicate for the point farthest from its centroid, including duplicates."""
        sort_key = f"struct({self.to_own_centre(assignment, centroids)}, {', '.join(self.features)})"
        _, *farthest = self.rows.selectExpr(f"max({sort_key})").first()[0]
        return f"{self._to(farthest)} = 0"

    def _to(self, point: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}d, 2)" for name, value in zip(self.features, point)
        )
