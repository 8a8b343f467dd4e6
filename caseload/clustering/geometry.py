"""Vector arithmetic, on matrices inside a task and on array columns."""

from collections.abc import Iterable

import numpy as np

from caseload.functions.sql import quoted

# Squared distances that differ by less than this are equal but for rounding.
DISTANCE_EPSILON = 1e-12


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The matrix of squared Euclidean distances, by one matrix product; equal points get exactly 0."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    squares = left @ np.vstack(
        [-2 * others.T, np.ones(len(others)), (others**2).sum(axis=1)]
    )
    squares[squares < DISTANCE_EPSILON] = 0.0
    return squares


def nearest_centre_fast(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of a nearest centre for each point. Quicker than ``closest`` for many centres."""
    left = np.column_stack([points, np.ones(len(points))])
    return (left @ np.vstack([-2 * centres.T, (centres**2).sum(axis=1)])).argmin(axis=1)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre. Ties go by coordinates, so the centres' order is irrelevant."""
    order = np.lexsort(centres.T)
    scores = -2 * centres[order] @ points.T
    scores += (centres[order] ** 2).sum(axis=1)[:, None]
    return order[(scores <= scores.min(axis=0) + DISTANCE_EPSILON).argmax(axis=0)]


def sums_by_label(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """The weighted sum of the points under each label."""
    return np.column_stack(
        [np.bincount(labels, weights * axis, n_labels) for axis in points.T]
    )


def means_by_label(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """The weighted mean of the points under each label up to the greatest; 0 for an unused label."""
    totals = np.bincount(labels, weights)
    return (
        sums_by_label(points, weights, labels, len(totals))
        / np.where(totals > 0, totals, 1)[:, None]
    )


def vector_aggregate_sql(aggregate: str, vector: str, n_dims: int) -> str:
    """SQL that aggregates an array column place by place; ``aggregate`` has ``{}`` for the element.

    ``n_dims`` is the greatest length in the table. A group with shorter arrays gets a shorter result.
    """
    places = ", ".join(aggregate.format(f"get({vector}, {i})") for i in range(n_dims))
    return f"slice(array({places}), 1, max(size({vector})))"


def squared_distance_sql(first: str, second: str) -> str:
    """SQL for the squared Euclidean distance between two array columns."""
    return f"aggregate(zip_with({first}, {second}, (x, y) -> (x - y) * (x - y)), 0D, (x, y) -> x + y)"


def squared_norm_sql(vector: str, n_dims: int) -> str:
    """SQL for the squared length of an array of at most ``n_dims`` elements, spelt out for code generation."""
    return f"({' + '.join(f'coalesce(get({vector}, {i}) * get({vector}, {i}), 0)' for i in range(n_dims))})"


def vector_sql(columns: Iterable[str]) -> str:
    """SQL for numeric columns as one array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
