"""Brute-force reference implementations used to validate the distributed clustering code."""

import numpy as np
import pandas as pd

from caseload.plans.profiles.definitions import FEATURES


def read_complete_profiles(data_dir) -> pd.DataFrame:
    profiles = pd.read_parquet(f"{data_dir}/patient_profiles.parquet")
    return (
        profiles.dropna(subset=list(FEATURES))
        .sort_values("patient_id")
        .reset_index(drop=True)
    )


def to_feature_matrix(profiles: pd.DataFrame) -> np.ndarray:
    return profiles[list(FEATURES)].to_numpy(float)


def min_max_scale(x, x_train=None):
    x_train = x if x_train is None else x_train
    data_range = np.ptp(x_train, axis=0)
    return (x - x_train.min(axis=0)) / np.where(data_range > 0, data_range, np.inf)


def eigenvalues(x):
    values = np.linalg.eigvalsh(np.cov(min_max_scale(x).T))[::-1]
    return np.where(values < 1e-10, 0, values)


def scores(x, n_components, whiten, x_train=None):
    x_train = x if x_train is None else x_train
    mean = min_max_scale(x_train).mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        min_max_scale(x_train) - mean, full_matrices=False
    )
    components, stddevs = components[:n_components], singular_values[
        :n_components
    ] / np.sqrt(len(x_train) - 1)
    signs = [
        np.sign(component[np.abs(component) >= np.abs(component).max() - 1e-9][0])
        for component in components
    ]
    scales = np.where(stddevs**2 < 1e-10, np.inf, stddevs if whiten else 1)
    unique_rows, inverse = np.unique(
        min_max_scale(x, x_train), axis=0, return_inverse=True
    )
    return ((unique_rows - mean) @ components.T * signs / scales)[inverse]


def pairwise_distances(a, b, metric="euclidean"):
    if metric == "cosine":
        unit_a, unit_b = (
            x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
            for x in (a, b)
        )
        return 1 - unit_a @ unit_b.T
    power = {"euclidean": 2, "manhattan": 1}[metric]
    return sum(np.abs(np.subtract.outer(x, y)) ** power for x, y in zip(a.T, b.T)) ** (
        1 / power
    )


def apply_in_blocks(x, block_fn):
    """Apply a function to blocks of up to 300 row indices and concatenate the results."""
    return np.concatenate(
        [
            block_fn(block)
            for block in np.array_split(np.arange(len(x)), 1 + len(x) // 300)
        ]
    )


def silhouettes(x, labels, metric="euclidean"):
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    sizes = membership.sum(axis=0)

    def score_block(block):
        distances = pairwise_distances(x[block], x, metric)
        distances[np.arange(len(block)), block] = 0
        sums = distances @ membership.astype(float)
        own_cluster = membership[block]
        a = sums[own_cluster] / np.maximum(own_cluster @ sizes - 1, 1)
        b = np.where(own_cluster, np.inf, sums / sizes).min(axis=1)
        denominator = np.maximum(a, b)
        return np.where(
            (own_cluster @ sizes > 1) & (denominator > 1e-12),
            (b - a) / np.maximum(denominator, 1e-12),
            0,
        )

    return apply_in_blocks(x, score_block)


def compute_centroids(x, labels):
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def cost(x, labels):
    return sum(
        ((x[labels == label] - x[labels == label].mean(axis=0)) ** 2).sum()
        for label in np.unique(labels)
    )


def nearest_centroid_accuracy(x, labels):
    return (
        np.unique(labels)[
            pairwise_distances(x, compute_centroids(x, labels)).argmin(axis=1)
        ]
        == labels
    ).mean()


def kmeans(x, count, starts=10):
    rng, results = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = x[[rng.integers(len(x))]]
        while (
            len(centroids) < count
            and (
                sq_distances := pairwise_distances(x, centroids).min(axis=1) ** 2
            ).any()
        ):
            centroids = np.vstack(
                [centroids, x[rng.choice(len(x), p=sq_distances / sq_distances.sum())]]
            )
        labels, prev_labels = pairwise_distances(x, centroids).argmin(axis=1), None
        while not np.array_equal(labels, prev_labels):
            prev_labels, labels = labels, pairwise_distances(
                x, compute_centroids(x, labels)
            ).argmin(axis=1)
        results.append(labels)
    return min(results, key=lambda labels: cost(x, labels))


def nearest_others(x, count):
    """Return the indices of each row's nearest neighbours. Rows must be sorted by id; ties go to the lowest index."""

    def find_block_neighbours(block):
        distances = pairwise_distances(x[block], x).round(9)
        distances[np.arange(len(block)), block] = np.inf
        return distances.argsort(axis=1, kind="stable")[
            :, : min(count, len(x) - 1)
        ].copy()

    return apply_in_blocks(x, find_block_neighbours)


def normalised_cut(x, labels):
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    affinity = membership.T @ (
        apply_in_blocks(
            x, lambda block: np.exp(-pairwise_distances(x[block], x) ** 2) @ membership
        )
        - membership
    )
    return (1 - affinity.diagonal() / affinity.sum(axis=1)).sum()


def agglomerate(x, count, linkage, may_merge=lambda a, b: True):
    """Repeatedly merge the allowed cluster pair with the lowest linkage cost, recomputing all costs at each step."""
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > count:
        pairs = [
            (a, b)
            for i, a in enumerate(clusters)
            for b in clusters[:i]
            if may_merge(a, b)
        ]
        a, b = min(pairs, key=lambda pair: linkage(x[pair[0]], x[pair[1]]))
        clusters = [cluster for cluster in clusters if cluster not in (a, b)] + [a + b]
    return {frozenset(cluster) for cluster in clusters}


def average_linkage(x, cluster_counts):
    """Return average-linkage labels for each cluster count, merging one adjacent pair at a time.

    Points in different connected components of the k-nearest-neighbour graph are treated as adjacent.
    """
    adjacency = np.zeros((len(x), len(x)), bool)
    mean_distances = apply_in_blocks(
        x, lambda block: pairwise_distances(x[block], x, "manhattan")
    )
    np.put_along_axis(adjacency, nearest_others(x, 20), True, axis=1)
    (src, dst), component = np.nonzero(adjacency | adjacency.T), np.arange(len(x))
    while (component[src] != component[dst]).any():
        np.minimum.at(component, src, component[dst])
    src, dst = np.nonzero(
        np.triu(adjacency | adjacency.T | (component[:, None] != component))
    )
    costs = mean_distances[src, dst].round(9)
    labels = np.arange(len(x))
    sizes = np.ones(len(x))
    labels_by_count = {}
    for n_clusters in range(len(x) - 1, min(cluster_counts) - 1, -1):
        a, b = min(
            sorted((src[edge], dst[edge]))
            for edge in np.flatnonzero(costs == costs.min())
        )
        mean_distances[a] = mean_distances[:, a] = np.average(
            mean_distances[[a, b]], axis=0, weights=sizes[[a, b]]
        )
        sizes[a] += sizes[b]
        labels[labels == b] = src[src == b] = dst[dst == b] = a
        affected = np.flatnonzero((src == a) | (dst == a))
        costs[affected] = np.where(
            src[affected] == dst[affected],
            np.inf,
            mean_distances[src[affected], dst[affected]].round(9),
        )
        if n_clusters in cluster_counts:
            labels_by_count[n_clusters] = labels.copy()
    return labels_by_count


def ward_rise(a, b):
    return (
        len(a)
        * len(b)
        / (len(a) + len(b))
        * ((a.mean(axis=0) - b.mean(axis=0)) ** 2).sum()
    )


def labels_to_partition(labels):
    return {frozenset(np.flatnonzero(labels == label)) for label in np.unique(labels)}


def mean_shift_step(positions, x, bandwidth):
    within_bandwidth = (pairwise_distances(positions, x) <= bandwidth).astype(float)
    return within_bandwidth @ x / within_bandwidth.sum(axis=1, keepdims=True)
