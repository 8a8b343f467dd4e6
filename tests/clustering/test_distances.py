"""Test nearest neighbours, nearest-centroid assignment and silhouettes against brute-force references."""

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from caseload.clustering import silhouette
from caseload.clustering.group_centres import GroupCentres
from caseload.clustering.neighbours import (
    find_nearest_neighbours,
    build_symmetric_graph,
)
from caseload.clustering.spatial_search import find_nearest_targets
from caseload.clustering.summaries import COARSE, FINE
from tests.support import brute_force as exact
from tests.support.points import collect_column_by_id, make_points
from tests.support.rows import assert_rows, get_executed_plan, table

METRICS = ["euclidean", "manhattan", "cosine"]
POINT_SCHEMA = "category string, row_id long, point array<double>"


@pytest.mark.parametrize("region_size", [1, 40])
def test_search_is_exact_with_small_regions_and_multiple_levels(
    spark, region_size, either_size
):
    rng = np.random.default_rng(1)
    targets = rng.standard_t(2, (3000, 2)).round(1)
    queries = np.r_[rng.normal(size=(200, 2)).round(1), [[900, 0]]]
    result = find_nearest_targets(
        make_points(spark, queries),
        make_points(spark, targets),
        7,
        region_size=region_size,
    )
    expected = (
        exact.pairwise_distances(queries, targets)
        .round(9)
        .argsort(axis=1, kind="stable")[:, :7]
    )
    assert collect_column_by_id(result, "ids").tolist() == expected.tolist()


@pytest.mark.parametrize(("leeway", "expected"), [(0.0, [1, 2, 0]), (1e-12, [2, 1, 0])])
def test_only_exact_search_breaks_cross_region_near_ties_by_id(spark, leeway, expected):
    targets = make_points(
        spark, np.array([[0, 1 + 2e-9], [1 + 3e-10, 0], [-1, 0], [0, -5]])
    )
    result = find_nearest_targets(
        make_points(spark, np.zeros((1, 2))), targets, 3, leeway, region_size=1
    )
    assert result.first().ids == expected


def test_region_candidate_lists_are_shuffled_without_sort_keys(spark):
    points = make_points(spark, np.eye(3))
    pre_shuffle_plan = get_executed_plan(
        find_nearest_targets(points, points, 2)
    ).partition("Exchange")[2]
    assert (
        "partial_collect_list" in pre_shuffle_plan and "rounded" not in pre_shuffle_plan
    )


@pytest.mark.parametrize("size", [1, 4, 150])
def test_duplicate_points_are_neighbours_in_id_order(spark, size):
    x = np.random.default_rng(2).integers(0, 5, (size, 2)).astype(float)
    x[::3] = 2.0
    df = (
        make_points(spark, x)
        .frame.drop("weight")
        .withColumnRenamed("point_id", "row_id")
    )
    expected = [
        (i, rank, j, np.linalg.norm(x[i] - x[j]))
        for i, neighbour_ids in enumerate(exact.nearest_others(x, 5).tolist())
        for rank, j in enumerate(neighbour_ids, 1)
    ]
    assert_rows(find_nearest_neighbours(df, 2, count=5), expected)


def test_mutual_neighbours_across_regions_duplicate_points_and_categories(
    spark, either_size
):
    x = np.random.default_rng(3).standard_t(3, (1400, 2)).round(1)
    x[::5] = 0.5
    counts = Counter(
        (min(i, j), max(i, j))
        for i, row in enumerate(exact.nearest_others(x, 5).tolist())
        for j in row
    )
    rows, edges = [], []
    for category, offset in (("a", 0), ("b", len(x))):
        rows += [(category, offset + i, point) for i, point in enumerate(x.tolist())]
        edges += [
            (offset + i, offset + j, n / 2, np.linalg.norm(x[i] - x[j]))
            for (i, j), n in counts.items()
        ]
    neighbours = find_nearest_neighbours(
        table(spark, POINT_SCHEMA, *rows), 2, count=5, mark_mutual=True
    )
    assert "is_mutual" in neighbours.columns
    assert_rows(build_symmetric_graph(neighbours), edges)


@pytest.mark.parametrize(
    ("rows", "edges"),
    [
        ([], []),
        ([("a", 1, 0.0)], []),
        (
            [("a", 1, 0.0), ("a", 2, -0.0), ("a", 3, 0.0)],
            [(1, 2, 1.0, 0.0), (1, 3, 0.5, 0.0)],
        ),
        (
            [("a", 1, 0.0), ("a", 2, 1e-12), ("a", 3, 2e-12)],
            [(1, 2, 1.0, 0.0), (1, 3, 0.5, 0.0)],
        ),
        (
            [("a", 1, 0.0), ("a", 2, 1.0), ("a", 1, 10.0), ("a", 2, 12.0)],
            [(1, 2, 2.0, 1.0)],
        ),
        (
            [("a", 1, 0.0), ("a", 2, 1.0), (None, 3, 0.0), (None, 4, 2.0)],
            [(1, 2, 1.0, 1.0)],
        ),
    ],
    ids=[
        "empty",
        "alone",
        "signed zeros",
        "near ties",
        "repeated ids",
        "null category",
    ],
)
def test_mark_mutual_does_not_change_graph_for_edge_cases(spark, rows, edges):
    points = table(
        spark, POINT_SCHEMA, *[(category, row_id, [x]) for category, row_id, x in rows]
    )
    for mark_mutual in (False, True):
        assert_rows(
            build_symmetric_graph(
                find_nearest_neighbours(points, 1, count=1, mark_mutual=mark_mutual)
            ),
            edges,
        )


@pytest.mark.parametrize("n_groups", [3, 2500])
def test_nearest_group_breaks_ties_by_name(spark, n_groups):
    train_df = spark.range(n_groups).selectExpr(
        "format_string('%04d', 9999 - id) AS kind", "2 * id AS x"
    )
    result = GroupCentres.fit(train_df, ["x"], "kind").place(
        table(spark, "id int, x int", (1, 1), (2, 4), (3, None))
    )
    assert_rows(result, [(1, "9998", 1 / (2 * n_groups - 2)), (2, "9997", 0.0)])


@pytest.mark.parametrize("n_groups", [2000, 2001])
def test_nearest_group_breaks_near_ties_by_name_on_both_code_paths(spark, n_groups):
    near = [
        (name, 0.25 + gap * 1e-10) for name, gap in zip("Aabcde", (30, 8, 3, 2, 1, 0))
    ]
    far = [(f"z{n}", 1 - n / 10**4) for n in range(n_groups - 7)]
    model = GroupCentres.fit(
        table(spark, "kind string, x double", ("low", 0.0), *near, *far), ["x"], "kind"
    )
    assert_rows(
        model.place(table(spark, "id int, x double", (1, 0.2))), [(1, "a", 0.05)]
    )


def test_model_without_groups_keeps_all_rows_unassigned(spark):
    df = table(spark, "kind string, x int", (None, 1), (None, 2))
    assert_rows(GroupCentres.fit(df, ["x"], "kind").place(df), [(None, None, None)] * 2)
    assert_rows(
        GroupCentres.fit(df.limit(0), ["x"], "kind").place(df), [(None, None, None)] * 2
    )


def assert_exact_silhouettes(spark, metric):
    """Check exact scores with a high-weight point, a zero vector, a singleton cluster and a cluster of duplicates."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (40, 3)) / 7
    labels = rng.integers(1, 4, 40)
    weights = rng.integers(1, 4, 40)
    x[0], weights[1], labels[2:4], weights[2:4] = 0, 40, (4, 5), (1, 3)
    actual = collect_column_by_id(
        silhouette.silhouettes(make_points(spark, x, weights, labels), metric),
        "silhouette",
    )
    expected = exact.silhouettes(x.repeat(weights, 0), labels.repeat(weights), metric)
    assert_allclose(actual.repeat(weights), expected, atol=1e-9)


@pytest.mark.parametrize("metric", METRICS)
def test_silhouettes_of_small_clusters_are_exact(spark, metric, either_size):
    assert_exact_silhouettes(spark, metric)


@pytest.mark.parametrize(("n_dims", "tolerance"), [(9, COARSE), (20, FINE)])
def test_euclidean_silhouettes_are_refined_in_high_dimensions(spark, n_dims, tolerance):
    labels = np.arange(3000) % 2 + 1
    x = np.random.default_rng(17).normal(size=(3000, n_dims))
    x[:40] *= 200
    x += 10 * labels[:, None]
    scores = silhouette.silhouettes(
        make_points(spark, x, labels=labels), tolerance=tolerance
    )
    errors = collect_column_by_id(scores, "silhouette") - exact.silhouettes(x, labels)
    assert np.abs(errors).max() <= 0.025 and abs(errors.mean()) <= 0.005


def test_silhouettes_are_exact_when_clusters_are_processed_in_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouette, "SLAB_ROWS", 10)
    assert_exact_silhouettes(spark, "euclidean")


@pytest.mark.parametrize("metric", METRICS)
def test_silhouettes_of_single_cluster_and_coincident_clusters(spark, metric):
    x = np.array([[0.1, 0.7], [0.1, 0.7]])
    for labels, expected in (([1, 1], None), ([1, 2], 0.0)):
        scores = silhouette.silhouettes(make_points(spark, x, [3, 7], labels), metric)
        assert_rows(scores.select("silhouette"), [(expected,)] * 2)


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="Unknown metric"):
        silhouette.silhouettes(
            make_points(spark, np.eye(2), labels=[1, 2]), "chebyshev"
        )
