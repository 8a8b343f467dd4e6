"""Helpers for building clustering test data from NumPy arrays."""

import numpy as np

from caseload.clustering.points import CATEGORY, Points, Population
from tests.support.rows import table


def make_points(spark, x, weights=None, labels=None) -> Points:
    """Build a single group of points, using row indices as point ids."""
    columns = [
        ["all"] * len(x),
        range(len(x)),
        x.tolist(),
        np.ones(len(x), int) if weights is None else weights,
    ]
    schema = f"{CATEGORY} string, point_id long, point array<double>, weight long"
    if labels is not None:
        columns = [*columns, labels]
        schema = f"{schema}, cluster_no int"
    return Points(table(spark, schema, *zip(*columns)), (CATEGORY,), x.shape[1])


def make_population(spark, groups: dict[str, np.ndarray]) -> Population:
    """Build a population with sequential ids and one category per entry in `groups`."""
    rows = [
        (name, *row)
        for name, x in groups.items()
        for row in np.asarray(x, float).tolist()
    ]
    features = [f"x{i}" for i in range(len(rows[0]) - 1)]
    schema = "id long, kind string, " + ", ".join(f"{name} double" for name in features)
    return Population.of(
        table(spark, schema, *[(i, *row) for i, row in enumerate(rows)]),
        "id",
        features,
        "kind",
    )


def collect_column_by_id(df, column, id_column="point_id") -> np.ndarray:
    return np.array(
        [row[column] for row in sorted(df.collect(), key=lambda row: row[id_column])]
    )


def make_blobs(sizes, seed=0):
    """Return points from well-separated 2D Gaussian blobs and their 1-based cluster labels."""
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centres = 3.0 * np.column_stack([labels % 2, labels // 2])
    return (
        centres + np.random.default_rng(seed).normal(0, 0.2, centres.shape),
        labels + 1,
    )
