"""Tests for the clustering algorithms on data with known ground truth."""

import numpy as np
import pytest

from caseload.clustering import hierarchy, merge_tree
from caseload.clustering import mean_shift as shifting
from caseload.clustering.algorithms import ALGORITHMS, get_algorithm
from caseload.clustering.kmeans import KMeans
from caseload.clustering.mean_shift import mean_shift
from caseload.clustering.summaries import Cells, summarize_into_cells, weighted_sample
from caseload.session import BROADCAST_BYTES, SLICE_ROWS, session_setting
from tests.support import brute_force as exact
from tests.support.points import (
    make_blobs,
    collect_column_by_id,
    make_points,
    make_population,
)
from tests.support.rows import assert_rows, table


@pytest.mark.parametrize("name", ALGORITHMS)
def test_labels_separated_blobs_by_size_and_handles_tiny_groups(spark, name):
    x, true_labels = make_blobs([60, 25, 15])
    population = make_population(
        spark, {"heaps": x, "two places": [[0, 0], [0, 0], [5, 5]], "one row": [[1, 1]]}
    )
    labelled = get_algorithm(name)(population.points, [3]).labelled
    labels = collect_column_by_id(
        population.rows_with(labelled.frame, "cluster_no"), "cluster_no", "row_id"
    )
    # Mean shift cannot estimate a bandwidth for the tiny groups.
    assert labels.tolist() == [
        *true_labels,
        *([] if name == "MeanShift" else [1, 1, 2, 1]),
    ]


def test_rejects_unknown_algorithm():
    with pytest.raises(ValueError, match="Unknown clustering algorithm 'kmeans'"):
        get_algorithm("kmeans")


def test_kmeans_is_independent_of_partitioning_and_execution_path(spark, request):
    points = make_points(spark, np.random.default_rng(3).normal(size=(3000, 2)))
    expected = KMeans().fit(points, [2, 4]).frame.collect()
    request.getfixturevalue("as_if_large")
    assert_rows(
        KMeans().fit(points.with_frame(points.frame.repartition(3)), [2, 4]).frame,
        expected,
    )


def test_kmeans_with_zero_tolerance_converges_on_full_dataset(spark):
    x = make_blobs([2000, 1500])[0] + np.random.default_rng(4).normal(0, 0.8, (3500, 2))
    centroids = collect_column_by_id(
        KMeans(tolerance=0).fit(make_points(spark, x), [2]).frame,
        "centre",
        "cluster_no",
    )
    np.testing.assert_allclose(
        exact.compute_centroids(
            x, exact.pairwise_distances(x, centroids).argmin(axis=1)
        ),
        centroids,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("algorithm", "linkage"),
    [
        (hierarchy.ward, exact.ward_rise),
        (
            hierarchy.average_linkage,
            lambda a, b: exact.pairwise_distances(a, b, "manhattan").mean(),
        ),
    ],
)
def test_agglomerative_clustering_matches_brute_force_on_knn_graph(
    spark, algorithm, linkage
):
    x = np.random.default_rng(5).standard_t(2, (70, 2))
    adjacency = np.zeros((70, 70), bool)
    np.put_along_axis(adjacency, exact.nearest_others(x, 20), True, axis=1)
    adjacency |= adjacency.T
    result_df = algorithm(make_points(spark, x), [3, 8]).frame
    for n_clusters in (3, 8):
        labels = collect_column_by_id(
            result_df.where(f"n_clusters = {n_clusters}"), "cluster_no"
        )
        expected = exact.agglomerate(
            x, n_clusters, linkage, may_merge=lambda a, b: adjacency[np.ix_(a, b)].any()
        )
        assert exact.labels_to_partition(labels) == expected


def test_birch_merges_subcluster_centroids_as_unweighted_points(spark):
    x = np.random.default_rng(6).normal(0, 0.8, (500, 2))
    result_df = hierarchy.birch(make_points(spark, x), [4]).frame
    subclusters = collect_column_by_id(result_df, "subcluster_no")
    labels = collect_column_by_id(result_df, "cluster_no")
    merged_labels = labels[np.unique(subclusters, return_index=True)[1]]
    assert exact.labels_to_partition(merged_labels) == exact.agglomerate(
        exact.compute_centroids(x, subclusters), 4, exact.ward_rise
    )


def test_mean_shift_converges_on_all_points_not_just_cells(spark):
    x = np.random.default_rng(7).uniform(size=(4000, 2)) ** 2
    modes = mean_shift(make_points(spark, x), quantile=0.1).table.collect()
    centres = np.array([mode.centre for mode in modes])
    bandwidth = modes[0].bandwidth
    assert bandwidth == pytest.approx(
        np.sort(exact.pairwise_distances(x, x))[:, 399].mean(), rel=0.02
    )
    assert (
        np.linalg.norm(
            exact.mean_shift_step(centres, x, bandwidth) - centres, axis=1
        ).max()
        < 0.01 * bandwidth
    )
    assert sum(mode.n_points for mode in modes) == len(x)


def test_sample_size_is_bounded_and_cells_cover_all_rows(spark):
    x = np.random.default_rng(8).normal(size=(5000, 2))
    weights = np.r_[2500, np.ones(4999, int)]
    points = make_points(spark, x, weights)
    sample = weighted_sample(points, 500).toPandas().set_index("point_id").weight
    assert (
        len(sample) == 500
        and sample[0] == 2500
        and sample.sum() == pytest.approx(weights.sum(), rel=0.1)
    )
    cells = Cells.around_landmarks(points, 50).summary().toPandas()
    means = np.vstack(cells.point)
    assert len(cells) == 50 and cells.weight.sum() == weights.sum()
    np.testing.assert_allclose(cells.weight @ means, weights @ x)
    assert cells.weight @ (cells.spread + (means**2).sum(axis=1)) == pytest.approx(
        weights @ (x**2).sum(axis=1)
    )


def test_multi_stage_sample_matches_direct_sample(spark):
    points = make_points(
        spark, np.random.default_rng(14).normal(size=(3000, 2)), np.arange(3000) % 7 + 1
    )
    expected = weighted_sample(points, 100).collect()
    with session_setting(spark, "spark.sql.shuffle.partitions", "400"):
        multi_stage_df = weighted_sample(
            points.with_frame(points.frame.repartition(30, "point_id")), 100
        )
        assert "relay" in multi_stage_df._jdf.queryExecution().executedPlan().toString()
        assert_rows(multi_stage_df, expected)


def test_cells_are_refined_until_spread_is_small_enough(spark):
    x = np.random.default_rng(9).normal(size=(8000, 2))
    cells = summarize_into_cells(
        make_points(spark, x), tolerance=0.025
    ).frame.toPandas()
    assert (
        len(cells) > 1000
        and np.sqrt(
            np.average(cells.spread, weights=cells.weight) / x.var(axis=0).sum()
        )
        <= 0.05
    )


def test_kmeans_selects_initialization_with_lowest_cost_at_convergence(spark):
    x = np.array([[0.0], [1.0], [2.0], [6.0], [7.0], [20.0], [21.0]])
    # The first initialization is a local optimum with cost 38.8. The second costs 197.5 after one iteration but converges to 3.
    inits = [
        ("all", 3, init_id, 1.0, [c])
        for init_id, init in enumerate([(3.2, 20.0, 21.0), (0.0, 1.0, 9.0)])
        for c in init
    ]
    inits = table(
        spark,
        "category string, n_clusters int, start int, variance double, centre array<double>",
        *inits,
    )
    centroids_df = KMeans().fit_from(make_points(spark, x), inits).frame
    assert_rows(
        centroids_df.select("cluster_no", "centre"),
        [(1, [1.0]), (2, [6.5]), (3, [20.5])],
    )


def test_mini_batch_kmeans_approximates_full_kmeans_and_finds_outlier_cluster(spark):
    x = np.r_[
        make_blobs([12_000, 9000, 6000, 3000])[0]
        + np.random.default_rng(1).normal(0, 0.6, (30_000, 2)),
        [[900, 0]],
    ]
    centroids = collect_column_by_id(
        KMeans().fit_mini_batches(make_points(spark, x), [5]).frame,
        "centre",
        "cluster_no",
    )
    labels = exact.pairwise_distances(x, centroids).argmin(axis=1)
    assert exact.cost(x, labels) <= 1.02 * exact.cost(x, exact.kmeans(x, 5, starts=3))
    assert exact.nearest_centroid_accuracy(x, labels) >= 0.98 and centroids[
        -1
    ].tolist() == [900, 0]


def test_average_linkage_matches_all_pairs_reference_on_large_input(spark):
    x = np.random.default_rng(10).normal(size=(1050, 3))
    adjacency = np.zeros((len(x), len(x)), bool)
    distance_sums = exact.pairwise_distances(x, x, "manhattan")
    np.put_along_axis(adjacency, exact.nearest_others(x, 20), True, axis=1)
    (src, dst), labels = np.nonzero(adjacency), np.arange(len(x))
    for _ in range(len(x) - 5):
        a = labels[src]
        b = labels[dst]
        sizes = np.bincount(labels)
        best = np.where(
            a == b, np.inf, distance_sums[a, b] / (sizes[a] * sizes[b])
        ).argmin()
        distance_sums[a[best]] += distance_sums[b[best]]
        distance_sums[:, a[best]] += distance_sums[:, b[best]]
        labels[labels == b[best]] = a[best]
    actual = collect_column_by_id(
        hierarchy.average_linkage(make_points(spark, x), [5]).frame, "cluster_no"
    )
    assert exact.labels_to_partition(actual) == exact.labels_to_partition(labels)


def assert_exact_average_linkage(spark, x, weights, cluster_counts, **options):
    result_df = hierarchy.average_linkage(
        make_points(spark, x, weights), cluster_counts, **options
    ).frame
    for n_clusters, expected in exact.average_linkage(
        x.repeat(weights, 0), cluster_counts
    ).items():
        labels = collect_column_by_id(
            result_df.where(f"n_clusters = {n_clusters}"), "cluster_no"
        )
        assert exact.labels_to_partition(
            labels.repeat(weights)
        ) == exact.labels_to_partition(expected)


def test_average_linkage_is_exact_above_4000_points(spark):
    x = np.random.default_rng(15).normal(size=(4300, 3))
    assert_exact_average_linkage(spark, x, np.ones(len(x), int), [5, 300])


def test_average_linkage_is_exact_with_ties_disconnected_components_and_bounded_tasks(
    spark, monkeypatch
):
    rng = np.random.default_rng(16)
    merge_region = merge_tree._merge_region
    x = rng.permutation(
        np.unique(np.r_[make_blobs([500, 300])[0].round(2), [[40, 0], [40, 9]]], axis=0)
    )
    weights = np.r_[30, 30, rng.integers(1, 3, len(x) - 2)]
    n_points = len(x)

    def merge_with_size_check(region, schema):
        n_clusters, n_values = (
            len(region[name].drop_null()) for name in ("margin", "value")
        )
        assert n_clusters < n_points / 2 and n_values < 2 * n_points
        return merge_region(region, schema)

    monkeypatch.setattr(merge_tree, "_merge_region", merge_with_size_check)
    with session_setting(spark, SLICE_ROWS, "300"):
        assert_exact_average_linkage(spark, x, weights, [2, 4, 40], region_clusters=250)


def test_average_linkage_is_exact_in_nine_dimensions_with_bounded_regions(
    spark, monkeypatch
):
    x = np.random.default_rng(17).normal(size=(400, 9))
    merge_region = merge_tree._merge_region

    def merge_with_size_check(region, schema):
        assert len(region["margin"].drop_null()) <= 1.5 * 220
        return merge_region(region, schema)

    monkeypatch.setattr(merge_tree, "_merge_region", merge_with_size_check)
    assert_exact_average_linkage(
        spark, x, np.ones(len(x), int), [5, 60, 250], region_clusters=220
    )


def test_average_linkage_is_exact_without_large_broadcasts(
    spark, broadcast_rows, monkeypatch
):
    x = np.random.default_rng(19).normal(size=(300, 2))
    # Force exact margins to be computed from the second pass onward.
    monkeypatch.setattr(merge_tree, "_HELD_UP", 0)
    # The raw values of all 300 clusters fit within this limit, but their hash tables don't.
    with session_setting(spark, BROADCAST_BYTES, "50000"):
        assert_exact_average_linkage(
            spark, x, np.ones(len(x), int), [5], region_clusters=150
        )
    assert max(broadcast_rows) < 80


def test_region_merges_are_subset_of_global_merges():
    rng, n_merges = np.random.default_rng(18), 0
    for _ in range(300):
        x = rng.permutation(
            np.unique(rng.normal(size=(40, 2)).round(rng.integers(3)), axis=0)
        )
        costs = exact.pairwise_distances(x, x, "manhattan")
        adjacency = rng.random((len(x),) * 2) < 0.4
        in_region = x[:, 0] < 0.6
        adjacency, indices, margins = (
            adjacency | adjacency.T,
            np.flatnonzero(in_region),
            costs[in_region][:, ~in_region].min(axis=1),
        )
        global_merges = merge_tree._find_safe_merges(
            costs.copy(), adjacency.copy(), np.ones(len(x)), np.full(len(x), np.inf)
        )
        region_merges = merge_tree._find_safe_merges(
            costs[np.ix_(indices, indices)],
            adjacency[np.ix_(indices, indices)],
            np.ones(len(indices)),
            margins,
        )
        reindexed_merges = {
            (indices[a], indices[b], round(cost, 6)) for a, b, cost in region_merges
        }
        assert reindexed_merges <= {
            (a, b, round(cost, 6)) for a, b, cost in global_merges
        }
        n_merges += len(reindexed_merges)
    assert n_merges > 1500


def test_partitioned_average_linkage_is_independent_of_point_ids(spark):
    points = make_points(spark, np.random.default_rng(11).normal(size=(1500, 2)))
    shifted = points.with_frame(
        points.frame.withColumn("point_id", points.frame.point_id + 1)
    )
    original_df, shifted_df = (
        hierarchy.average_linkage(variant, [5], region_clusters=800).frame
        for variant in (points, shifted)
    )
    assert (
        collect_column_by_id(original_df, "cluster_no").tolist()
        == collect_column_by_id(shifted_df, "cluster_no").tolist()
    )


def test_birch_handles_thousands_of_subclusters(spark):
    x = (
        np.arange(8100)
        + 10**6 * (np.arange(8100) // 3000)
        + np.random.default_rng(12).uniform(size=8100)
    )[:, None]
    result_df = hierarchy.birch(
        make_points(spark, x + np.arange(8100)[:, None] * 2), [3]
    ).frame
    assert_rows(
        result_df.groupBy("cluster_no").agg({"subcluster_no": "max"}),
        [(1, 3000), (2, 6000), (3, 8100)],
    )


def test_mean_shift_converges_without_acceleration(spark, monkeypatch):
    monkeypatch.setattr(shifting, "_PASSES_WITH_SHORT_CUTS", 0)
    monkeypatch.setattr(shifting, "_CLIMB_STEPS", 1)
    x = np.random.default_rng(13).normal(size=(12, 2))
    modes = mean_shift(make_points(spark, x)).table.collect()
    centres = np.array([mode.centre for mode in modes])
    bandwidth = modes[0].bandwidth
    assert (
        np.linalg.norm(
            exact.mean_shift_step(centres, x, bandwidth) - centres, axis=1
        ).max()
        < 0.01 * bandwidth
    )
