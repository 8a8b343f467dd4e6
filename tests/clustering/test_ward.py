"""Test single-task and distributed Ward clustering against sequential merging, on up to thousands of points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.clustering import contraction
from caseload.clustering.hierarchy import ward
from caseload.session import BROADCAST_BYTES, SLICE_ROWS, session_setting
from tests.support import brute_force as exact
from tests.support.points import collect_column_by_id, make_points, make_population
from tests.support.rows import count_size_estimate_digits, table

_CLUSTER_COUNTS = [3, 4, 5, 6]


def fit_ward_labels(points, counts=_CLUSTER_COUNTS):
    labels_df = ward(points, counts).stored().frame
    return {
        count: collect_column_by_id(
            labels_df.filter(f"n_clusters = {count}"), "cluster_no"
        )
        for count in counts
    }


def build_neighbour_edges(x):
    edges = np.column_stack(
        [np.arange(len(x)).repeat(20), exact.nearest_others(x, 20).ravel()]
    )
    return np.unique(np.sort(edges, axis=1), axis=0)


def reference_ward_labels(x, counts):
    (src, dst), means, sizes, labels, cuts = (
        build_neighbour_edges(x).T.copy(),
        x.copy(),
        np.ones(len(x)),
        np.arange(len(x)),
        {},
    )
    merge_costs = np.zeros(len(src))
    stale_edges = np.arange(len(src))
    for n_clusters in range(len(x) - 1, min(counts) - 1, -1):
        a, b = src[stale_edges], dst[stale_edges]
        sq_distances = ((means[a] - means[b]) ** 2).sum(axis=1)
        merge_costs[stale_edges] = np.where(
            a == b, np.inf, sq_distances / (1 / sizes[a] + 1 / sizes[b])
        )
        target = src[merge_costs.argmin()]
        absorbed = dst[merge_costs.argmin()]
        means[target] = np.average(
            means[[target, absorbed]], axis=0, weights=sizes[[target, absorbed]]
        )
        sizes[target] += sizes[absorbed]
        labels[labels == absorbed] = src[src == absorbed] = dst[dst == absorbed] = (
            target
        )
        stale_edges, cuts[n_clusters] = (
            np.flatnonzero((src == target) | (dst == target)),
            labels.copy(),
        )
    return {count: cuts[count] for count in counts}


@pytest.fixture(scope="module")
def cloud():
    return np.random.default_rng(21).normal(size=(4000, 3))


def test_matches_sequential_merging_on_thousands_of_points(spark, cloud):
    actual = fit_ward_labels(make_points(spark, cloud), [3, 6, 200])
    expected = reference_ward_labels(cloud, [3, 6, 200])
    assert all(
        exact.labels_to_partition(actual[count])
        == exact.labels_to_partition(expected[count])
        for count in expected
    )


def test_distributed_and_single_task_merges_match_despite_ties(
    spark, monkeypatch, either_size
):
    rng = np.random.default_rng(22)
    x = rng.permutation(np.unique(rng.normal(size=(700, 2)).round(1), axis=0))
    points = make_points(spark, x, rng.integers(1, 4, len(x))).stored()
    edges = table(
        spark,
        "category string, point_id long, other long",
        *[("all", *edge) for edge in build_neighbour_edges(x)],
    )
    with session_setting(spark, SLICE_ROWS, "1000"):
        single_task_merges = sorted(contraction.contract_graph(points, edges).collect())
    original_play_rounds = contraction._play_rounds

    def checked_play_rounds(clusters, local_edges):
        assert clusters.num_rows <= 250 < len(x)
        return original_play_rounds(clusters, local_edges)

    monkeypatch.setattr(contraction, "_play_rounds", checked_play_rounds)
    with session_setting(spark, SLICE_ROWS, "250"):
        assert (
            sorted(contraction.contract_graph(points, edges).collect())
            == single_task_merges
        )
    assert len(single_task_merges) == len(x) - 1


def test_plan_size_estimates_stay_bounded_over_many_distributed_rounds(
    spark, monkeypatch
):
    x = np.random.default_rng(24).normal(size=(300, 2))
    original_has_large_group = contraction._has_large_group
    sizes = []
    points = make_points(spark, x).stored()
    edges = table(
        spark,
        "category string, point_id long, other long",
        *[("all", *edge) for edge in build_neighbour_edges(x)],
    )
    single_task_merges = sorted(contraction.contract_graph(points, edges).collect())

    def checked_has_large_group(clusters, keys):
        assert count_size_estimate_digits(clusters.frame) < 100
        sizes.append(clusters.n_rows)
        return original_has_large_group(clusters, keys)

    monkeypatch.setattr(contraction, "_has_large_group", checked_has_large_group)
    with session_setting(spark, SLICE_ROWS, "30"):
        assert (
            sorted(contraction.contract_graph(points, edges).collect())
            == single_task_merges
        )
    assert len(sizes) > 7


def test_small_group_is_unaffected_by_distributed_rounds_of_large_group(
    spark, monkeypatch
):
    rng = np.random.default_rng(25)
    original_last_rounds = contraction._last_rounds
    groups = {"large": rng.normal(size=(200, 2)), "small": rng.normal(size=(25, 2))}
    points = make_population(spark, groups).points
    rows = [
        (name, *edge)
        for name, offset in zip(groups, (0, 200))
        for edge in build_neighbour_edges(groups[name]) + offset
    ]
    edges = table(spark, "category string, point_id long, other long", *rows)
    single_task_merges = sorted(contraction.contract_graph(points, edges).collect())

    def checked_last_rounds(clusters, remaining_edges, keys):
        assert (
            max(
                count_size_estimate_digits(clusters),
                count_size_estimate_digits(remaining_edges),
            )
            < 100
        )
        return original_last_rounds(clusters, remaining_edges, keys)

    monkeypatch.setattr(contraction, "_last_rounds", checked_last_rounds)
    with session_setting(spark, SLICE_ROWS, "90"):
        assert (
            sorted(contraction.contract_graph(points, edges).collect())
            == single_task_merges
        )
    assert len(single_task_merges) == 199 + 24


def test_falls_back_to_shuffle_join_above_broadcast_limit_with_same_result(
    spark, broadcast_rows
):
    rng = np.random.default_rng(26)
    points = make_population(
        spark, {name: rng.normal(size=(150, 2)) for name in ("one", "other")}
    ).points
    broadcast_result = sorted(ward(points, _CLUSTER_COUNTS).frame.collect())
    assert max(broadcast_rows) == 300

    broadcast_rows.clear()
    # The raw data of all 300 clusters fits within this limit, but the broadcast hash tables don't.
    with session_setting(spark, BROADCAST_BYTES, "40000"), session_setting(
        spark, SLICE_ROWS, "100"
    ):
        assert sorted(ward(points, _CLUSTER_COUNTS).frame.collect()) == broadcast_result
    assert max(broadcast_rows) < 40


def test_clusters_are_independent_of_ids_and_span_disconnected_components(spark):
    # Each line is a separate connected component of the neighbour graph, and its even spacing makes distances tie.
    x = np.array(
        [[position / 100, 0.4 * line] for line in range(4) for position in range(800)]
    )
    points = make_points(spark, x)
    labels = fit_ward_labels(points)
    reversed_labels = fit_ward_labels(
        points.with_frame(
            points.frame.withColumn("point_id", 7 - 3 * F.col("point_id"))
        )
    )
    for count in _CLUSTER_COUNTS:
        assert exact.labels_to_partition(labels[count]) == exact.labels_to_partition(
            reversed_labels[count][::-1]
        )
        assert exact.cost(x, labels[count]) <= 1.5 * exact.cost(
            x, exact.kmeans(x, count, starts=3)
        )
    assert [
        len(set(zip(labels[count], labels[count + 1])))
        for count in _CLUSTER_COUNTS[:-1]
    ] == _CLUSTER_COUNTS[1:]


def test_unconstrained_distributed_rounds_give_exact_dendrogram_in_nine_dimensions(
    spark, monkeypatch
):
    x = np.random.default_rng(23).standard_t(4, (400, 9))
    original_follow_chains = contraction._follow_chains

    def checked_follow_chains(clusters):
        assert len(clusters) <= 280
        return original_follow_chains(clusters)

    monkeypatch.setattr(contraction, "_follow_chains", checked_follow_chains)
    with session_setting(spark, SLICE_ROWS, "280"):
        merges = contraction.contract_unconstrained(make_points(spark, x)).orderBy(
            *contraction.CONTRACTION_ORDER
        )
    means = x.copy()
    sizes = np.ones(len(x))
    active = list(range(len(x)))
    expected = []
    while len(active) > 1:
        costs = exact.pairwise_distances(
            means[active], means[active]
        ) ** 2 / np.add.outer(1 / sizes[active], 1 / sizes[active])
        np.fill_diagonal(costs, np.inf)
        target, absorbed = (active[i] for i in divmod(costs.argmin(), len(active)))
        means[target] = np.average(
            means[[target, absorbed]], axis=0, weights=sizes[[target, absorbed]]
        )
        sizes[target] += sizes[absorbed]
        active.remove(absorbed)
        expected.append((absorbed, target))
    assert merges.select("point_id", "into").collect() == expected
