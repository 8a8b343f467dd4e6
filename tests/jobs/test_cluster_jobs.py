"""Test the clustering jobs against brute-force references, on enough patients to exercise sampling and grid cells."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from caseload.clustering.model import ClusterModel
from caseload.clustering.pca import Projection
from caseload.plans.profiles import clusters, components, features, similarity, studies
from caseload.plans.profiles.definitions import FEATURES, REPORT_METRICS
from tests.support import brute_force as exact
from tests.support.rows import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def profiles(data_dir):
    return exact.read_complete_profiles(data_dir)


@pytest.fixture(scope="module")
def points(profiles):
    return exact.scores(exact.to_feature_matrix(profiles), 3, whiten=True)


def align_with_profiles(df, profiles):
    """Sort the result by patient ID and assert that its IDs match those of the profiles exactly."""
    result = (df if isinstance(df, pd.DataFrame) else df.toPandas()).sort_values(
        "patient_id"
    )
    assert result.patient_id.tolist() == profiles.patient_id.tolist()
    return result


def split_by_category(df, profiles, column, size_threshold):
    """Return a (profiles, result rows) pair for each category with more than `size_threshold` profiles."""
    result_groups = dict(list(df.toPandas().groupby(column)))
    profile_groups = {
        name: group
        for name, group in profiles.groupby(column)
        if len(group) > size_threshold
    }
    assert result_groups.keys() == profile_groups.keys()
    return [(profile_groups[name], result_groups[name]) for name in profile_groups]


def validate_cluster_labels(result, points, count):
    """Return the labels, asserting that they run from 1 to `count` by descending size and match for duplicate points."""
    labels = result.cluster_no.to_numpy()
    sizes = np.bincount(labels)[1:]
    assert (
        len(sizes) == count
        and sizes.all()
        and sizes.sum() == len(labels)
        and (np.diff(sizes) <= 0).all()
    )
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    return labels


def cost_ratio(points, labels):
    return exact.cost(points, labels) / exact.cost(
        points, exact.kmeans(points, len(set(labels)))
    )


def find_scree_elbows(eigenvalues):
    return np.flatnonzero(-np.diff(eigenvalues) > 0.01) + 1


def test_scree(spark, data_dir, profiles):
    eigenvalues = exact.eigenvalues(exact.to_feature_matrix(profiles))
    drops = eigenvalues - np.append(eigenvalues[1:], eigenvalues[0])
    assert_rows(
        components.pca_scree(spark, data_dir),
        zip(range(1, 21), eigenvalues, drops, drops > 0.01),
    )


def test_scree_by_category(spark, data_dir, profiles):
    expected = []
    for column in components.CATEGORY_COLUMNS:
        for category, group in profiles.groupby(column):
            if len(group) > 20:
                eigenvalues = exact.eigenvalues(exact.to_feature_matrix(group))
                elbows = find_scree_elbows(eigenvalues)
                expected.append(
                    (
                        column,
                        category,
                        len(group),
                        list(eigenvalues),
                        elbows[0] + 1,
                        elbows[-1],
                    )
                )
    assert_rows(components.pca_scree_by_category(spark, data_dir), expected)


def test_whitened_scores(spark, data_dir, profiles, points, store):
    result = align_with_profiles(
        components.pca_whitened_scores(spark, data_dir, store.root), profiles
    )
    assert_allclose(result[["pc1", "pc2", "pc3"]], points, atol=1e-9)
    assert Projection.load(store).n_dims == 3


def test_correlated_features_are_dropped_in_order(spark, data_dir, store):
    corr = pd.read_parquet(f"{data_dir}/patient_profiles.parquet")[
        list(FEATURES)
    ].corr()
    expected = []
    for name in FEATURES:
        correlated = [
            earlier
            for earlier, is_kept, *_ in expected
            if is_kept and abs(corr[name][earlier]) > 0.5
        ]
        expected.append(
            (name, False, correlated[0], corr[name][correlated[0]])
            if correlated
            else (name, True, None, None)
        )
    assert_rows(
        features.correlated_features_drop(spark, data_dir, store.root), expected
    )
    assert store.load("profiles_uncorrelated").columns[4:] == [
        name for name, is_kept, *_ in expected if is_kept
    ]


def test_neighbour_graph_is_exact(spark, data_dir, profiles, points):
    knn_indices = exact.nearest_others(points, 20)
    edge_counts = Counter(
        (min(i, j), max(i, j))
        for i, neighbours in enumerate(knn_indices)
        for j in neighbours
    )
    ids = profiles.patient_id.tolist()
    edges = [
        (ids[i], ids[j], n / 2, np.linalg.norm(points[i] - points[j]))
        for (i, j), n in edge_counts.items()
    ]
    assert_rows(similarity.neighbour_graph(spark, data_dir), edges)


def test_neighbour_graph_does_not_shuffle_exploded_edges(spark, data_dir):
    plan = get_executed_plan(similarity.neighbour_graph(spark, data_dir))
    assert (
        "Aggregate" not in plan
        and "Exchange" not in plan.partition("Generate posexplode")[0]
    )


def test_approximate_neighbour_search_has_high_recall(spark, data_dir, profiles):
    x = exact.min_max_scale(exact.to_feature_matrix(profiles))
    ids = profiles.patient_id.to_numpy()
    actual = (
        similarity.neighbour_search_approx(spark, data_dir)
        .toPandas()
        .sort_values(["patient_id", "neighbour_no"])
    )
    patient, rank, neighbour, distance = (
        actual[name].to_numpy().reshape(len(x), 20) for name in actual.columns
    )
    exact_distance = np.linalg.norm(x[exact.nearest_others(x, 20)] - x[:, None], axis=2)
    assert (
        (patient == ids[:, None]).all()
        and (rank == np.arange(1, 21)).all()
        and (neighbour != patient).all()
    )
    assert not actual.duplicated(["patient_id", "neighbour_id"]).any()
    assert_allclose(
        distance,
        np.linalg.norm(x[ids.searchsorted(neighbour)] - x[:, None], axis=2),
        atol=1e-12,
    )
    assert (np.diff(distance) >= 0).all()
    assert (distance <= exact_distance[:, -1:] + 1e-9).mean() >= 0.95
    assert (
        distance <= exact_distance * (1 + similarity.ANN_SEARCH_TOLERANCE) + 1e-9
    ).all()


@pytest.mark.parametrize(
    ("metric", "allowed"), [("euclidean", 0.03), ("manhattan", 1e-9), ("cosine", 1e-9)]
)
def test_product_group_silhouettes_match_reference(
    spark, data_dir, profiles, metric, allowed
):
    labelled = profiles.dropna(subset="main_prod")
    expected = exact.silhouettes(
        exact.min_max_scale(exact.to_feature_matrix(labelled)),
        labelled.main_prod.to_numpy(),
        metric,
    )
    result = align_with_profiles(
        getattr(similarity, f"silhouette_{metric}")(spark, data_dir), labelled
    )
    assert result.main_prod.tolist() == labelled.main_prod.tolist()
    assert_allclose(result.silhouette, expected, atol=allowed)
    assert_allclose(result.silhouette_avg, expected.mean(), atol=allowed / 5)


def test_kmeans_cost_matches_reference_with_ten_restarts(
    spark, data_dir, profiles, points
):
    labels = validate_cluster_labels(
        align_with_profiles(clusters.kmeans_clusters(spark, data_dir), profiles),
        points,
        5,
    )
    assert cost_ratio(points, labels) <= 1.02
    assert exact.nearest_centroid_accuracy(points, labels) >= 0.98


def test_minibatch_kmeans_cost_is_close_to_kmeans(spark, data_dir, profiles, points):
    labels = validate_cluster_labels(
        align_with_profiles(
            clusters.minibatch_kmeans_clusters(spark, data_dir), profiles
        ),
        points,
        5,
    )
    assert cost_ratio(points, labels) <= 1.05
    assert exact.nearest_centroid_accuracy(points, labels) >= 0.95


def test_centres_in_original_units_reproduce_cluster_assignments(
    spark, data_dir, profiles, points, store
):
    result = clusters.kmeans_centres_original_units(
        spark, data_dir, store.root
    ).toPandas()
    pivoted = result.pivot(index="cluster_no", columns="feature")
    centres = exact.to_feature_matrix(pivoted.centre_value)
    labels = exact.pairwise_distances(
        points, exact.scores(centres, 3, True, exact.to_feature_matrix(profiles))
    ).argmin(axis=1)
    assert np.bincount(labels).tolist() == pivoted.n_points.age_num.tolist()
    assert cost_ratio(points, labels) <= 1.02
    assert_allclose(
        exact.to_feature_matrix(pivoted.centre_scaled),
        exact.min_max_scale(centres),
        atol=1e-9,
    )
    assert (
        align_with_profiles(store.load("clustered_profiles"), profiles).cluster_no
        == labels + 1
    ).all()


def test_model_fitted_on_training_years_scores_other_years(spark, data_dir, profiles):
    result = align_with_profiles(
        clusters.cluster_fit_and_score_new_year(spark, data_dir), profiles
    )
    x = exact.to_feature_matrix(profiles)
    train_mask = profiles.yr_treatment.between(2014, 2016).to_numpy()
    points = exact.scores(x, 3, True, x[train_mask])
    labels = result.cluster_no.to_numpy()
    assert (result.is_training == train_mask).all()
    assert_allclose(result[["pc1", "pc2", "pc3"]], points, atol=1e-9)
    assert cost_ratio(points[train_mask], labels[train_mask]) <= 1.02
    nearest = exact.pairwise_distances(
        points, exact.compute_centroids(points[train_mask], labels[train_mask])
    ).argmin(axis=1)
    assert (nearest + 1 == labels).mean() >= 0.97


def test_spectral_normalised_cut_is_no_worse_than_kmeans(
    spark, data_dir, profiles, points
):
    labels = validate_cluster_labels(
        align_with_profiles(clusters.spectral_clusters(spark, data_dir), profiles),
        points,
        5,
    )
    assert exact.normalised_cut(points, labels) <= 1.02 * exact.normalised_cut(
        points, exact.kmeans(points, 5)
    )


def test_ward_cuts_are_nested_and_compact(spark, data_dir, profiles, points):
    result = clusters.ward_clusters(spark, data_dir).toPandas()
    cuts = {
        k: validate_cluster_labels(align_with_profiles(cut, profiles), points, k)
        for k, cut in result.groupby("n_clusters")
    }
    assert list(cuts) == [3, 4, 5, 6]
    assert all(len(set(zip(cuts[k], cuts[k - 1]))) == k for k in (4, 5, 6))
    assert max(cost_ratio(points, labels) for labels in cuts.values()) <= 1.3


def test_average_linkage_finds_separated_clusters(spark, data_dir, profiles, points):
    labels = validate_cluster_labels(
        align_with_profiles(
            clusters.average_linkage_clusters(spark, data_dir), profiles
        ),
        points,
        5,
    )
    assert exact.silhouettes(points, labels, "manhattan").mean() > 0.25


def test_birch_subcluster_radius_and_count_are_bounded(
    spark, data_dir, profiles, points
):
    result = align_with_profiles(clusters.birch_clusters(spark, data_dir), profiles)
    labels = validate_cluster_labels(result, points, 5)
    subclusters = result.subcluster_no.to_numpy() - 1
    squared_distances = (
        (points - exact.compute_centroids(points, subclusters)[subclusters]) ** 2
    ).sum(axis=1)
    assert (
        np.bincount(subclusters, squared_distances) / np.bincount(subclusters)
    ).max() <= 0.5**2
    assert (
        len(set(zip(subclusters, labels)))
        == subclusters.max() + 1
        <= len(np.unique(points // 0.25, axis=0))
    )


def test_mean_shift_converges_to_density_modes(spark, data_dir, profiles, store):
    result = clusters.mean_shift_clusters(spark, data_dir, store.root)
    assignments = (
        store.load("patient_modes").toPandas().set_index("patient_id").cluster_no
    )
    for group, actual in split_by_category(result, profiles, "main_prod", 20):
        x, actual = exact.scores(
            exact.to_feature_matrix(group), 2, False
        ), actual.sort_values("cluster_no")
        modes = actual[["mode_x", "mode_y"]].to_numpy()
        bandwidth = actual.bandwidth.iloc[0]
        median_distances = exact.apply_in_blocks(
            x,
            lambda block: np.sort(exact.pairwise_distances(x[block], x))[
                :, len(x) // 2 - 1
            ].copy(),
        )
        assert bandwidth == pytest.approx(median_distances.mean(), rel=0.02)
        assert (
            np.linalg.norm(
                exact.mean_shift_step(modes, x, bandwidth) - modes, axis=1
            ).max()
            < 0.02 * bandwidth
        )
        assert (exact.pairwise_distances(modes, modes) <= bandwidth).sum() == len(modes)
        seeds = x[:: 1 + len(x) // 200]
        for _ in range(60):
            seeds = exact.mean_shift_step(seeds, x, bandwidth)
        assert (
            exact.pairwise_distances(seeds, modes).min(axis=1) <= bandwidth
        ).mean() >= 0.9
        nearest = exact.pairwise_distances(x, modes).argmin(axis=1)
        assert (
            np.bincount(nearest).tolist()
            == actual.n_points.tolist()
            == sorted(actual.n_points, reverse=True)
        )
        assert (assignments[group.patient_id] == nearest + 1).all()


def test_all_algorithms_are_compared_on_all_patients(spark, odd_tables):
    result = (
        clusters.clustering_algorithm_comparison(spark, odd_tables)
        .toPandas()
        .set_index("algorithm")
    )
    points = exact.scores(
        exact.to_feature_matrix(exact.read_complete_profiles(odd_tables)),
        3,
        whiten=True,
    )
    assert len(result) == 7 and (result.cluster_sizes.map(sum) == len(points)).all()
    assert (result.drop("MeanShift").n_clusters == 5).all()
    expected_silhouette = exact.silhouettes(points, exact.kmeans(points, 5)).mean()
    assert result.silhouette_avg["KMeans"] == pytest.approx(
        expected_silhouette, abs=0.03
    )


def test_study_selects_near_optimal_model_and_stores_diagnostics(
    spark, data_dir, profiles, store
):
    categories = split_by_category(
        studies.cluster_study(spark, data_dir, store.root), profiles, "program_type", 20
    )
    for group, actual in categories:
        x = exact.to_feature_matrix(group)
        actual = align_with_profiles(actual, group)
        n_comps = find_scree_elbows(exact.eigenvalues(x))[0] + 1
        points = exact.scores(x, n_comps, whiten=True)
        labels = validate_cluster_labels(actual, points, actual.n_clusters.iloc[0])
        best_silhouette = max(
            exact.silhouettes(points, exact.kmeans(points, k)).mean()
            for k in range(3, 10)
        )
        assert (actual.n_comps == n_comps).all()
        assert exact.nearest_centroid_accuracy(points, labels) >= 0.98
        assert exact.silhouettes(points, labels).mean() >= best_silhouette - 0.03
    store = store.section("study")
    assert store.load("scree").count() == 20 * len(categories)
    assert store.load("silhouettes").count() == 7 * len(categories)
    assert store.load("report").count() == len(REPORT_METRICS) * len(categories)
    assert ClusterModel.load(store.section("model")).centres.n_rows == sum(
        rows.n_clusters.max() for _, rows in categories
    )


def test_grid_search_stops_each_series_at_misclassification_threshold(
    spark, data_dir, profiles, store
):
    result = studies.cluster_grid_search(spark, data_dir, store.root)
    for group, actual in split_by_category(result, profiles, "program_type", 20):
        assert (
            set(actual.n_comps) == set(range(2, 10))
            and (actual.n_rows == len(group)).all()
        )
        for n_comps, series in actual.sort_values("n_clusters").groupby("n_comps"):
            assert series.n_clusters.tolist() == list(range(3, 3 + len(series)))
            assert series.kept.iloc[:-1].all() and (
                not series.kept.iloc[-1] or len(series) == 17
            )
            points = exact.scores(exact.to_feature_matrix(group), n_comps, whiten=False)
            for trial in series.itertuples():
                labels = exact.pairwise_distances(
                    points, np.vstack(trial.centres)
                ).argmin(axis=1)
                silhouettes = exact.silhouettes(points, labels)
                assert trial.silhouette_avg == pytest.approx(
                    silhouettes.mean(), abs=0.01
                )
                assert (
                    (silhouettes < -0.02).mean()
                    <= trial.miss_classified_share
                    <= (silhouettes < 0.02).mean()
                )
                assert trial.kept == (trial.miss_classified_share <= 0.001)
                assert (
                    len(trial.centres) == trial.n_clusters
                    and cost_ratio(points, labels) <= 1.15
                )
    assert store.load("cluster_scores").count() == result.where("kept").count()


def test_cluster_count_validity_is_consistent_with_silhouettes(
    spark, data_dir, profiles
):
    for group, actual in split_by_category(
        studies.cluster_count_validity(spark, data_dir), profiles, "program_type", 6
    ):
        points = exact.scores(exact.to_feature_matrix(group), 2, whiten=False)
        assert actual.n_clusters.value_counts().to_dict() == {3: 3, 4: 4, 5: 5, 6: 6}
        for _, trial in actual.sort_values("cluster_no").groupby("n_clusters"):
            labels = exact.pairwise_distances(
                points, trial[["centre_x", "centre_y"]].to_numpy()
            ).argmin(axis=1)
            silhouettes = pd.Series(exact.silhouettes(points, labels))
            assert (
                np.bincount(labels).tolist() == trial.n_points.tolist()
                and cost_ratio(points, labels) <= 1.1
            )
            expected_ranges = silhouettes.groupby(labels).agg(["min", "max"])
            assert_allclose(
                trial[["silhouette_min", "silhouette_max"]], expected_ranges, atol=0.02
            )
            assert_allclose(trial.silhouette_avg, silhouettes.mean(), atol=0.01)
            is_cluster_valid = (trial.silhouette_min >= 0) & (
                trial.silhouette_max > trial.silhouette_avg
            )
            assert (trial.is_valid == is_cluster_valid.all()).all()


def test_cluster_map_2d(spark, data_dir, profiles, store):
    result = studies.cluster_map_2d(spark, data_dir, store.root)
    centres = (
        store.load("map_centres")
        .toPandas()
        .sort_values("cluster_no")
        .groupby("program_type")
    )
    for group, actual in split_by_category(result, profiles, "program_type", 6):
        points = exact.scores(exact.to_feature_matrix(group), 2, whiten=False)
        actual = align_with_profiles(actual, group)
        labels = validate_cluster_labels(actual, points, 3)
        assert_allclose(actual[["x", "y"]], points, atol=1e-9)
        assert_allclose(actual.silhouette, exact.silhouettes(points, labels), atol=0.02)
        assert cost_ratio(points, labels) <= 1.05
        bars = actual.sort_values(["silhouette", "patient_id"])
        assert (bars.bar_no == bars.groupby("cluster_no").cumcount() + 1).all()
        group_centres = centres.get_group(group.program_type.iloc[0])[
            ["x", "y"]
        ].to_numpy()
        assert (
            exact.pairwise_distances(points, group_centres).argmin(axis=1) + 1 == labels
        ).all()


def test_cluster_map_3d(spark, data_dir, profiles):
    for group, actual in split_by_category(
        studies.cluster_map_3d(spark, data_dir), profiles, "main_prod", 9
    ):
        points = exact.scores(exact.to_feature_matrix(group), 3, whiten=False)
        actual = align_with_profiles(actual, group)
        labels = validate_cluster_labels(actual, points, 3)
        assert_allclose(actual[["x", "y", "z"]], points, atol=1e-9)
        assert (
            cost_ratio(points, labels) <= 1.05
            and exact.nearest_centroid_accuracy(points, labels) >= 0.98
        )


def test_age_box_plots_match_2d_map_clusters(spark, odd_tables):
    clustered = (
        studies.cluster_map_2d(spark, odd_tables)
        .toPandas()
        .merge(exact.read_complete_profiles(odd_tables))
    )
    age_stats = (
        clustered.groupby(["program_type", "cluster_no"])
        .age_num.agg(["size", "median"])
        .reset_index()
    )
    box_plots = studies.cluster_age_box_plots(spark, odd_tables).select(
        "program_type", "cluster_no", "n_rows", "q2"
    )
    assert_rows(box_plots, age_stats.itertuples(index=False))


def test_algorithm_selection_picks_best_clustering(spark, data_dir, profiles, store):
    result = studies.cluster_algorithm_selection(spark, data_dir, store.root)
    for group, actual in split_by_category(result, profiles, "program_type", 6):
        x, candidates = exact.scores(exact.to_feature_matrix(group), 2, False), []
        baseline_labels = {k: exact.kmeans(x, k) for k in set(actual.n_clusters)}
        for (algorithm, k), rows in actual.groupby(["algorithm", "n_clusters"]):
            rows = align_with_profiles(rows, group)
            labels = validate_cluster_labels(rows, x, k)
            silhouettes = rows.silhouette
            objective = exact.normalised_cut if algorithm == "Spectral" else exact.cost
            assert (
                objective(x, labels)
                <= (2 if algorithm == "Ward" else 1.25)
                * objective(x, baseline_labels[k])
                + 1e-9
            )
            assert_allclose(silhouettes, exact.silhouettes(x, labels), atol=0.05)
            is_valid = (
                silhouettes.min() >= 0
                and (silhouettes.groupby(labels).max() > silhouettes.mean()).all()
            )
            assert set(rows.is_valid) == {is_valid} and np.allclose(
                rows.silhouette_avg, silhouettes.mean()
            )
            candidates.append(
                (is_valid, round(silhouettes.mean(), 9), rows.is_best.all())
            )
        assert [is_best for *_, is_best in sorted(candidates)] == [False] * 11 + [True]
    assert store.load("selection_map").count() == result.where("is_best").count()


def test_cluster_count_validity_accepts_non_default_algorithm(spark, samples):
    result = studies.cluster_count_validity(
        spark, str(samples / "sf0.001"), "Ward"
    ).toPandas()
    assert (
        result.groupby(["program_type", "n_clusters"])
        .size()
        .reset_index(name="n")
        .eval("n == n_clusters")
    ).all()
