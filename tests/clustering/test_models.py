"""Test PCA, model persistence, model selection and cluster reports."""

import numpy as np
from numpy.testing import assert_allclose

from caseload.clustering.model import ClusterModel
from caseload.clustering.pca import fit_components
from caseload.clustering.report import (
    ReportLine,
    build_cluster_report,
    pivot_cluster_report,
)
from caseload.clustering.search import GridSearch, select_model
from tests.support import brute_force as exact
from tests.support.points import make_blobs, collect_column_by_id, make_population
from tests.support.rows import assert_rows


def test_pca_is_fitted_per_category_and_robust_to_large_offsets(spark, either_size):
    rng = np.random.default_rng(1)
    first, second = (
        rng.normal(size=(size, 4)) @ rng.normal(size=(4, 4)) for size in (200, 30)
    )
    first[:, 0], second[:, 1] = first[:, 0] + 1e7, 3.0
    population = make_population(
        spark, {"first": first, "second": second, "too small": first[:2]}
    )
    projection = fit_components(population.points, min_rows=3).projection(
        4, whiten=True
    )
    scores = projection.scores(population.rows, "features")
    expected = np.vstack([exact.scores(x, 4, whiten=True) for x in (first, second)])
    assert_allclose(
        collect_column_by_id(scores, "point", "row_id"), expected, atol=1e-6
    )
    reconstructed = projection.features(scores, "point")
    assert_allclose(
        collect_column_by_id(reconstructed, "features", "row_id"),
        np.vstack([first, second]),
    )


def test_zero_variance_components_score_zero(spark):
    population = make_population(
        spark, {"one row": [[1, 2]], "line": [[0, 0], [1, 1], [2, 2]]}
    )
    scores = (
        fit_components(population.points)
        .projection(2, whiten=True)
        .scores(population.rows, "features")
    )
    assert_allclose(
        collect_column_by_id(scores, "point", "row_id"),
        [[0, 0], [-1, 0], [0, 0], [1, 0]],
        atol=1e-12,
    )


def test_loaded_model_predicts_clusters_for_new_rows(spark, store):
    ClusterModel.fit(
        make_population(spark, {"a": make_blobs([50, 30, 20])[0]}), 2, 3
    ).save(store)
    x, true_labels = make_blobs([2, 5, 9], seed=1)
    predictions = ClusterModel.load(store).predict(
        make_population(spark, {"a": x, "unknown category": x})
    )
    assert (
        collect_column_by_id(predictions, "cluster_no", "row_id").tolist()
        == true_labels.tolist()
    )


def test_select_model_finds_cluster_count_and_handles_identical_points(spark):
    result = select_model(
        make_population(
            spark,
            {
                "four": make_blobs([30] * 4)[0],
                "same": np.ones((9, 2)),
                "tiny": np.eye(2),
            },
        )
    )
    assert_rows(result.choices, [("four", 2, 4), ("same", 2, 1)])


def test_grid_search_stops_on_misassigned_rows_or_too_few_distinct_points(spark):
    duplicates = np.repeat(make_blobs([1] * 7)[0], 5, axis=0)
    mixed_density = np.r_[
        np.zeros((200, 2)), np.random.default_rng(2).uniform(size=(200, 2))
    ]
    population = make_population(
        spark,
        {"seven places": duplicates, "mixed": mixed_density, "small": duplicates[:20]},
    )
    trials = (
        GridSearch(component_counts=range(2, 3))
        .run(population)
        .select("category", "n_clusters", "kept")
    )
    assert_rows(
        trials,
        [
            *[("seven places", count, True) for count in range(3, 8)],
            ("mixed", 3, False),
        ],
    )


def test_grid_search_accepts_custom_algorithm_and_metric(spark):
    x, true_labels = make_blobs([20, 15, 10])
    search = GridSearch(
        range(2, 3), range(3, 4), algorithm="Ward", metric="manhattan", whiten=True
    )
    expected = exact.silhouettes(
        exact.scores(x, 2, whiten=True), true_labels, "manhattan"
    ).mean()
    trials = search.run(make_population(spark, {"a": x}))
    assert_rows(
        trials.select("cluster_sizes", "silhouette_avg", "kept"),
        [([20, 15, 10], expected, True)],
    )


def test_pivoted_report_is_paginated(spark):
    report = build_cluster_report(
        spark.range(10_001), "id", [ReportLine("all", "id", "min", "id")]
    )
    pivoted = pivot_cluster_report(report, per_page=2).filter("clusters_before >= 9998")
    assert_rows(
        pivoted,
        [
            (9998, 1, "all", "id", 9998.0, 9999.0),
            (10_000, 1, "all", "id", 10_000.0, None),
        ],
    )
