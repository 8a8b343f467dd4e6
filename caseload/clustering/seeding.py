"""Initialise k-means centres from weighted candidate points within a single task."""

import numpy as np

from caseload.clustering.geometry import (
    nearest_centre,
    means_by_label,
    pairwise_squared_distances,
)


def kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007). Returns at most one centre per distinct point."""
    centre_indices = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(centre_indices) < count and min_sq_distances.any():
        candidates = (
            _sample_indices(weights * min_sq_distances, 2 + int(np.log(count)), rng)
            if centre_indices
            else _sample_indices(weights, 1, rng)
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, pairwise_squared_distances(points[candidates], points)
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
    return points[centre_indices]


def run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Update centres to their cluster means until the assignments converge or a cluster would become empty."""
    count = len(centres)
    labels = nearest_centre(points, centres)
    seen_assignments = set()
    while labels.tobytes() not in seen_assignments:
        seen_assignments.add(labels.tobytes())
        means = means_by_label(points, weights, labels)
        labels = nearest_centre(points, means)
        if not np.bincount(labels, minlength=count).all():
            break
        centres = means
    return centres


def generate_distinct_starts(
    points: np.ndarray, weights: np.ndarray, count: int, n_starts: int, seed: int
) -> list[np.ndarray]:
    """Run k-means from ``n_starts`` random initialisations and return the deduplicated sets of centres."""
    rng = np.random.default_rng(seed)
    distinct_starts = {}
    for _ in range(n_starts):
        centres = run_lloyd_iterations(
            points, weights, kmeans_plus_plus(points, weights, count, rng)
        )
        distinct_starts.setdefault(
            np.unique(centres.round(9), axis=0).tobytes(), centres
        )
    return list(distinct_starts.values())


def _sample_indices(
    weights: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    return rng.choice(len(weights), size, p=weights / weights.sum())
