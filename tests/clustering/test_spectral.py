"""Test spectral clustering against the eigenvectors and normalised cuts of the dense affinity matrix."""

import numpy as np

from caseload.clustering.spectral import spectral
from tests.support import brute_force as exact
from tests.support.points import make_blobs, collect_column_by_id, make_points


def fit_spectral_labels(spark, x, count, weights=None, **options):
    return collect_column_by_id(
        spectral(make_points(spark, x, weights), [count], **options).frame, "cluster_no"
    )


def reference_spectral_labels(x, count):
    affinity = np.exp(-(exact.pairwise_distances(x, x) ** 2)) - np.eye(len(x))
    sqrt_deg = np.sqrt(affinity.sum(axis=1))
    return exact.kmeans(
        np.linalg.eigh(affinity / np.outer(sqrt_deg, sqrt_deg))[1][:, -count:]
        / sqrt_deg[:, None],
        count,
        3,
    )


def test_separates_concentric_rings(spark):
    rng = np.random.default_rng(31)
    rings = np.repeat([1, 2], [4000, 2000])
    angles = rng.uniform(0, 2 * np.pi, 6000)
    radii = np.where(rings == 1, 4.5, 1.0) + rng.normal(0, 0.1, 6000)
    assert (
        fit_spectral_labels(
            spark, (radii * [np.cos(angles), np.sin(angles)]).T, 2
        ).tolist()
        == rings.tolist()
    )


def test_normalised_cut_is_close_to_dense_reference(spark):
    x = np.random.default_rng(32).normal(size=(1800, 3)) * [1.6, 1.0, 0.5]
    assert exact.normalised_cut(
        x, fit_spectral_labels(spark, x, 5)
    ) <= 1.02 * exact.normalised_cut(x, reference_spectral_labels(x, 5))


def test_outlier_gets_own_cluster_only_if_it_represents_multiple_rows(spark):
    x, true_labels = make_blobs([1500, 900])
    outliers = [[40, 0], [0, 40], [-40, 9], [7, -40]]
    weights = np.r_[np.ones(2404, int), 5]
    labels = fit_spectral_labels(spark, np.r_[x, outliers, [[60, 60]]], 3, weights)
    assert labels[:2400].tolist() == true_labels.tolist() and labels[-1] == 3


def test_separates_near_duplicate_points(spark, either_size):
    x = np.array([[0.0], [0.001], [0.002], [0.003], [0.004], [1.0]])
    assert sorted(fit_spectral_labels(spark, x, 6)) == [1, 2, 3, 4, 5, 6]
