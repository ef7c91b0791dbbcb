"""K-means clustering of RFM scores, used to validate the manually defined value tiers.

Three scores from 1 to 5 give at most 125 distinct points. Spark counts the customers per point,
weighted k-means runs on the driver, and the assignments are joined back. This is equivalent to
k-means on all customers, but takes two scans instead of one per iteration and is independent of
partitioning.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.customers.cleaning import CUSTOMER
from tallyhouse.plans.customers.rfm import SCORES
from tallyhouse.sources.schemas import DOUBLE, INT, build_schema
from tallyhouse.sources.tables import create_local_relation

RANDOM_STARTS = 40

_ASSIGNMENT_SCHEMA = build_schema(
    **dict.fromkeys(SCORES, INT), cluster_no=INT, distance=DOUBLE
)


def rfm_clusters(scores: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's cluster (1 is the highest scoring) and distance to its centroid."""
    score_counts = sorted(scores.groupBy(*SCORES, "tier").count().dropna().collect())
    rows = []
    if score_counts:
        points = np.array([row[: len(SCORES)] for row in score_counts])
        weights = np.array([row["count"] for row in score_counts], dtype=float)
        tier_labels = np.unique(
            [row.tier for row in score_counts], return_inverse=True
        )[1]
        labels, centroids = _fit_best_clustering(
            points, weights, tier_labels, min(num_clusters, len(score_counts)), seed
        )
        cluster_ranks = (
            np.argsort(np.argsort(-centroids.sum(axis=1), kind="stable")) + 1
        )
        rows = [
            (
                *point.tolist(),
                int(cluster_ranks[label]),
                float(np.linalg.norm(point - centroids[label])),
            )
            for point, label in zip(points, labels, strict=True)
        ]
    assignments = F.broadcast(
        create_local_relation(scores.sparkSession, rows, _ASSIGNMENT_SCHEMA)
    )
    return scores.join(assignments, list(SCORES), "left").select(
        CUSTOMER, "tier", "cluster_no", "distance"
    )


def _fit_best_clustering(
    points: np.ndarray, weights: np.ndarray, tier_labels: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means from multiple initializations and return the result with the lowest inertia.

    One run is initialized from the tiers, so the result is never worse than that baseline.
    """

    def generate_initial_labels() -> Iterator[np.ndarray]:
        yield tier_labels % k
        rng = np.random.default_rng(seed)
        for _ in range(RANDOM_STARTS):
            centroids = rng.choice(points, k, replace=False, p=weights / weights.sum())
            yield _squared_distances(points, centroids).argmin(axis=1)

    def compute_inertia(clustering: tuple[np.ndarray, np.ndarray]) -> float:
        labels, centroids = clustering
        return weights @ ((points - centroids[labels]) ** 2).sum(axis=1)

    return min(
        (
            _k_means(points, weights, initial_labels, k)
            for initial_labels in generate_initial_labels()
        ),
        key=compute_inertia,
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _k_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm, reseeding empty clusters.

    The loop terminates because every iteration reduces the inertia.
    """
    while True:
        nonempty_clusters, labels = np.unique(labels, return_inverse=True)
        membership = (labels == np.arange(len(nonempty_clusters))[:, None]) * weights
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        distances = _squared_distances(points, centroids)
        assigned_distances = distances[np.arange(len(points)), labels]
        needs_reassignment = distances.min(axis=1) < assigned_distances - 1e-12
        if len(nonempty_clusters) < k:
            labels[assigned_distances.argmax()] = len(nonempty_clusters)
        elif needs_reassignment.any():
            labels = np.where(needs_reassignment, distances.argmin(axis=1), labels)
        else:
            return labels, centroids
