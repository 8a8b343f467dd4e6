"""Distributed, connectivity-constrained average linkage that yields the same tree as sequential merging.

Each pass partitions the space into regions, using different split points than the previous pass, and one task merges
the clusters of each region. A linked pair is merged only if the two are closer to each other than to any other
cluster, linked or not, and than to the region boundary. A merged cluster is never closer than its closest part, so no
merge elsewhere can invalidate the pair. Being mutual nearest neighbours among linked clusters only is not sufficient,
since merges elsewhere add new links. Closer unlinked clusters are harmless, however, if they can't merge earlier
themselves. All other pairs are deferred to a later pass, at the latest until their group fits in a single region.

Once region boundaries block nearly every pair, as happens in high dimensions, the distance to the boundary is replaced
by the measured distance to the clusters outside the region. If that also yields few merges, the clusters due to merge
first are colocated from across the whole space. Neither fallback changes the region size.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from caseload.clustering.arrays import (
    Arrays,
    Result,
    table_to_arrays,
    group_indices,
    to_arrow,
)
from caseload.clustering.geometry import means_by_label
from caseload.clustering.group_map import map_groups, reduce_groups
from caseload.clustering.margins import colocate_closest_clusters, refine_margins
from caseload.clustering.points import Points
from caseload.clustering.summaries import SEED, STRATUM_SIZE, weighted_sample
from caseload.operators.components import connected_components
from caseload.operators.joins import lookup_join, node_join
from caseload.operators.staging import MaterializedTable, checkpoint, stage
from caseload.session import (
    SLICE_ROWS,
    run_concurrently,
    get_shuffle_partitions,
    get_size_limit,
    get_parallelism,
)

CLUSTERS_PER_REGION = 2048
_MAX_CHILDREN = 256
_SPLIT_SAMPLE_SIZE = 8 * STRATUM_SIZE
_RUN_LENGTH = 128
# Start refining margins once more than this fraction of the clusters remains after a pass.
_HELD_UP = 0.95
# Toggle colocation of the closest clusters after a pass with fewer merges than this fraction of the region size.
_LOW_MERGE_RATIO = 0.25

# Round distances to nine decimals before comparing, so that ties are broken by id and not by floating-point error.
_DECIMALS = 9

# The highest-cost merge within a cluster: its distance and the two ids. A merge may cost less than one it depends on.
_PEAK_COLUMNS = ("peak", "peak_kept", "peak_gone")
MERGE_ORDER = (*_PEAK_COLUMNS, "n_points")


def build_merge_tree(
    points: Points, links: DataFrame, region_clusters: int = CLUSTERS_PER_REGION
) -> DataFrame:
    """Return all merges of the checkpointed points along the checkpointed links from ``point_id`` to ``other``.

    A cluster is identified by its smallest id. Each row records that cluster ``point_id`` was merged ``into`` another,
    and sorting by ``MERGE_ORDER`` gives the sequential merge order. Separate connected components count as linked.
    """
    keys = list(points.keys)
    spark = links.sparkSession
    merges = []
    is_stalled = should_colocate = was_idle = False
    initial_state = (
        "1L AS n_points",
        "false AS mixed",
        "-1D AS peak",
        "0L AS peak_kept",
        "0L AS peak_gone",
    )
    clusters = stage(
        with_connected_components(points, links).selectExpr(
            *keys, "point_id", "point", "weight", "piece", *initial_state
        )
    )
    members = points.frame.select(*keys, "point_id", "point", "weight")
    while True:
        assigned = _assign_regions(
            points.with_frame(clusters.frame),
            clusters.n_rows,
            region_clusters,
            SEED + len(merges),
        )
        if is_stalled:
            refined = refine_margins(
                assigned.frame.drop("region_size", "region_points"),
                points.with_frame(members),
            )
            refined = (
                colocate_closest_clusters(refined, keys, region_clusters)
                if should_colocate
                else refined
            )
            assigned = _with_region_sizes(refined.drop("nearest"), [*keys, "region"])
        merged = stage(
            _merged(assigned, members, links, keys, region_clusters),
            left="count_if(`into` = point_id)",
        )
        absorbed = merged.narrowed(lambda df: df.where("`into` != point_id"))
        merges.append(absorbed.frame.select(*keys, "point_id", "into", *MERGE_ORDER))
        if not merged.observed["left"]:
            return reduce(DataFrame.unionByName, merges)
        n_merged = clusters.n_rows - merged.observed["left"]
        # Both strategies fail only if a full region of clusters each have a neighbour as close as the lowest-cost link.
        if should_colocate and was_idle and not n_merged:
            region_clusters *= 2
        if is_stalled and n_merged < _LOW_MERGE_RATIO * region_clusters:
            should_colocate = not should_colocate
        is_stalled = is_stalled or merged.observed["left"] > _HELD_UP * clusters.n_rows
        was_idle = not n_merged
        remaining = merged.frame.where("`into` = point_id").drop("into", "root")
        members = _remap_to_roots(members, absorbed, keys, "point_id")
        links = _remap_to_roots(
            _remap_to_roots(links, absorbed, keys, "point_id"), absorbed, keys, "other"
        ).where("point_id != other")
        checkpoint_jobs = [
            partial(stage, remaining),
            partial(checkpoint, members),
            partial(checkpoint, links.distinct()),
        ]
        clusters, members, links = run_concurrently(spark, checkpoint_jobs)


def with_connected_components(points: Points, links: DataFrame) -> DataFrame:
    """Add ``piece``, the id of each point's connected component under the links from ``point_id`` to ``other``."""
    src, dst = (
        F.xxhash64(*points.keys, endpoint) for endpoint in ("point_id", "other")
    )
    roots = connected_components(links.select(src, dst))
    with_roots = node_join(points.frame.withColumn("node", src), roots, ["node"])
    return with_roots.withColumn("piece", F.coalesce("root", "node")).drop(
        "root", "node"
    )


def _remap_to_roots(
    df: DataFrame, absorbed: MaterializedTable, keys: list[str], column: str
) -> DataFrame:
    root_lookup = absorbed.narrowed(
        lambda merges: merges.select(*keys, F.col("point_id").alias(column), "root")
    )
    return (
        node_join(df, root_lookup, [*keys, column])
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )


def _assign_regions(
    clusters: Points, n_clusters: int, region_clusters: int, seed: int
) -> MaterializedTable:
    """Add each cluster's ``region``, the ``margin`` from its centroid to the boundary, and ``region_points``."""
    keys = [*clusters.keys, "region"]
    max_size = n_clusters
    choose_splits = partial(_choose_splits, region_clusters=region_clusters, seed=seed)
    df = clusters.frame.selectExpr("*", "0L AS region", "double('inf') AS margin")
    while True:
        if max_size > region_clusters:
            unweighted = clusters.with_frame(
                df.withColumn("weight", F.lit(1)), "region"
            )
            sample = weighted_sample(unweighted, _SPLIT_SAMPLE_SIZE, seed)
            splits = reduce_groups(
                sample,
                keys,
                "point_id",
                choose_splits,
                "new int, old int, axis int, beyond double",
            )
            df = map_groups(
                df,
                splits,
                keys,
                _apply_splits,
                "child long, margin double",
                clusters.attributes,
            )
            df = df.drop("region").withColumnRenamed("child", "region")
        assigned = _with_region_sizes(df, keys)
        df = assigned.frame
        prev_max_size = max_size
        max_size = assigned.observed["largest"]
        if max_size <= 1.5 * region_clusters or max_size == prev_max_size:
            return assigned


def _with_region_sizes(df: DataFrame, region_keys: list[str]) -> MaterializedTable:
    over_region = f"OVER (PARTITION BY {', '.join(region_keys)})"
    with_sizes = df.selectExpr(
        "*",
        f"count(1) {over_region} AS region_size",
        f"sum(n_points) {over_region} AS region_points",
    )
    return stage(
        with_sizes,
        largest="coalesce(max(region_size), 0)",
        most_points="coalesce(max(region_points), 0)",
    )


def _choose_splits(sample: Arrays, region_clusters: int, seed: int) -> Result:
    """Split the largest child region near the median of its widest axis until all fit or ``_MAX_CHILDREN`` exist."""
    points = sample["point"]
    weights = sample["weight"]
    rng = np.random.default_rng(seed)
    child = np.zeros(len(sample), int)
    child_sizes = [weights.sum()]
    splits = [(0, 0, 0, np.inf)]
    while len(splits) < _MAX_CHILDREN and max(child_sizes) > region_clusters:
        parent = int(np.argmax(child_sizes))
        in_parent = child == parent
        low, high = np.quantile(points[in_parent], [0.3, 0.7], axis=0)
        axis = (high - low).argmax()
        threshold = rng.uniform(low[axis], high[axis])
        in_new_child = in_parent & (points[:, axis] > threshold)
        if not in_new_child.any():
            child_sizes[parent] = 0
            continue
        child[in_new_child] = len(splits)
        splits.append((len(splits), parent, axis, threshold))
        child_sizes.append(weights[in_new_child].sum())
        child_sizes[parent] -= child_sizes[-1]
    return dict(zip(("new", "old", "axis", "beyond"), map(np.array, zip(*splits))))


def _apply_splits(rows: Arrays, cuts: Arrays) -> Result:
    child = np.zeros(len(rows), np.int64)
    margin = rows["margin"].copy()
    for i in np.argsort(cuts["new"]):
        in_parent = child == cuts["old"][i]
        offset = rows["point"][:, cuts["axis"][i]] - cuts["beyond"][i]
        np.minimum(margin, np.abs(offset), out=margin, where=in_parent)
        child[in_parent & (offset > 0)] = cuts["new"][i]
    return {"child": rows["region"] * _MAX_CHILDREN + child, "margin": margin}


def _merged(
    assigned: MaterializedTable,
    members: DataFrame,
    links: DataFrame,
    keys: list[str],
    region_clusters: int,
) -> DataFrame:
    """Run one merge pass and return each cluster with the cluster it was merged ``into`` and its final ``root``.

    The last remaining cluster of a fully merged group is omitted.
    """

    def get_region_lookup(column: str) -> MaterializedTable:
        return assigned.narrowed(
            lambda df: df.select(
                *keys, F.col("point_id").alias(column), "region", "region_points"
            )
        )

    spark = links.sparkSession
    region_keys = [*keys, "region"]
    links = node_join(
        links, get_region_lookup("point_id"), [*keys, "point_id"], "inner"
    )
    links = node_join(
        links, get_region_lookup("other"), [*region_keys, "other"], "left_semi"
    )
    values = node_join(
        members, get_region_lookup("point_id"), [*keys, "point_id"], "inner"
    )
    values = values.select(
        *region_keys,
        "region_points",
        "point_id",
        "weight",
        F.posexplode("point").alias("axis", "value"),
    )
    input_dfs = [
        assigned.frame,
        links.selectExpr(
            *region_keys, "point_id", "other", "true AS link", "double(NULL) AS overlap"
        ),
    ]

    # With this slab size, the slab tasks and the region task both scale with the square root of the region's points.
    max_region_points = assigned.observed["most_points"]
    slice_rows = get_size_limit(spark, SLICE_ROWS)
    slab_rows = max(slice_rows, math.isqrt(max_region_points * region_clusters))
    is_large = F.col("region_points") > slab_rows
    input_dfs.append(values.where(~is_large))
    if max_region_points > slab_rows:
        input_dfs += _compress_by_slab(
            values.where(is_large),
            region_keys,
            math.ceil(max_region_points / slab_rows),
        )

    output = assigned.frame.drop("region", "margin", "region_size", "region_points")
    schema = output.selectExpr(
        "*", "point_id AS `into`", "point_id AS root"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    n_partitions = max(
        get_parallelism(spark),
        min(assigned.n_rows // slice_rows, get_shuffle_partitions(spark)),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    by_region = combined.repartition(n_partitions, *region_keys).groupBy(*region_keys)
    return by_region.applyInArrow(
        lambda region: _merge_region(region, arrow_schema), schema
    )


def _compress_by_slab(
    values: DataFrame, by: list[str], n_slabs: int
) -> list[DataFrame]:
    """Compress the values of large regions into summaries that preserve the pairwise distance sums.

    Each axis is bucketed into quantile ranges (slabs). A cluster's mean and weight per slab give exact distance sums
    across slabs. The residual within slabs is summed per pair of clusters as their ``overlap``.
    """
    axis_keys = [*by, "axis"]
    values = checkpoint(
        values.groupBy(*axis_keys, "point_id", "value").agg(
            F.sum("weight").alias("weight")
        )
    )
    edges = F.percentile_approx(
        "value", [i / n_slabs for i in range(1, n_slabs)]
    ).alias("edges")
    slabs = lookup_join(values, values.groupBy(*axis_keys).agg(edges), axis_keys)
    slabs = slabs.selectExpr(
        "* EXCEPT (edges)", "size(filter(edges, edge -> edge < value)) AS slab"
    )
    schema = "point_id long, other long, value double, weight double, overlap double"
    pairs = checkpoint(
        reduce_groups(slabs, [*axis_keys, "slab"], "value", _compress_slab, schema)
    )
    return [
        pairs.where("point_id = other").select(
            *axis_keys, "point_id", "value", "weight"
        ),
        pairs.where("point_id != other")
        .groupBy(*by, "point_id", "other")
        .agg(F.sum("overlap").alias("overlap")),
    ]


def _compress_slab(slab: Arrays) -> Result:
    """Return one row per cluster, paired with itself, and one per pair of clusters whose value ranges overlap."""
    values = slab["value"]
    ids, first_idx, cluster_idx = np.unique(
        slab["point_id"], return_index=True, return_inverse=True
    )
    weights = np.bincount(cluster_idx, slab["weight"])
    means = np.bincount(cluster_idx, slab["weight"] * values) / weights
    low, high = values[first_idx], values[first_idx]
    np.maximum.at(high, cluster_idx, values)
    a, b = np.nonzero(
        np.triu((low[:, None] < high) & (high[:, None] > low))
        | np.eye(len(ids), dtype=bool)
    )
    sums = _pairwise_distance_sums(cluster_idx, values, slab["weight"], len(ids))[a, b]
    overlap = sums - weights[a] * weights[b] * np.abs(means[a] - means[b])
    return {
        "point_id": ids[a],
        "other": ids[b],
        "value": means[a],
        "weight": weights[a],
        "overlap": overlap,
    }


def _pairwise_distance_sums(
    labels: np.ndarray, values: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return the weighted sum of absolute differences between the values of each pair of labels.

    Values are sorted and compared pairwise only within short runs. Across runs, cumulative weights are sufficient.
    """
    order = values.argsort()
    labels, values, weights = (
        labels[order],
        values[order] - np.median(values),
        weights[order].astype(float),
    )
    bins = np.arange(len(values)) // _RUN_LENGTH * size + labels
    n_bins = math.ceil(len(values) / _RUN_LENGTH) * size
    run_weights, run_moments = (
        np.bincount(bins, x, n_bins).reshape(-1, size)
        for x in (weights, weights * values)
    )
    signed_sums = run_moments.T @ (
        2 * run_weights.cumsum(axis=0) - run_weights - run_weights.sum(axis=0)
    )
    sums = (signed_sums + signed_sums.T).ravel()
    for run in (
        slice(start, start + _RUN_LENGTH)
        for start in range(0, len(values), _RUN_LENGTH)
    ):
        weighted_diffs = np.abs(values[run, None] - values[run]) * np.outer(
            weights[run], weights[run]
        )
        np.add.at(
            sums,
            (labels[run, None] * size + labels[run]).ravel(),
            weighted_diffs.ravel(),
        )
    return sums.reshape(size, size)


def _merge_region(region: pa.Table, schema: pa.Schema) -> pa.Table:
    clusters, values, links, overlaps = (
        table_to_arrays(region.filter(region[name].is_valid()).sort_by("point_id"))
        for name in ("margin", "value", "link", "overlap")
    )
    ids = clusters["point_id"]
    n_clusters = len(clusters)
    weights = clusters["weight"].astype(float)
    n_points = clusters["n_points"].copy()
    is_mixed = clusters["mixed"].copy()

    costs = np.zeros((n_clusters, n_clusters))
    a = ids.searchsorted(overlaps["point_id"])
    b = ids.searchsorted(overlaps["other"])
    costs[a, b] = costs[b, a] = overlaps["overlap"]
    cluster_idx = ids.searchsorted(values["point_id"])
    for axis_rows in group_indices(values["axis"]):
        costs += _pairwise_distance_sums(
            cluster_idx[axis_rows],
            values["value"][axis_rows],
            values["weight"][axis_rows],
            n_clusters,
        )
    costs /= weights
    costs /= weights[:, None]

    components = clusters["piece"]
    adjacency = (components[:, None] != components) | is_mixed[:, None] | is_mixed
    a = ids.searchsorted(links["point_id"])
    b = ids.searchsorted(links["other"])
    adjacency[a, b] = adjacency[b, a] = True

    parents = np.arange(n_clusters)
    labels = np.arange(n_clusters)
    peaks = list(zip(*(clusters[name] for name in _PEAK_COLUMNS)))
    for a, b, cost in _find_safe_merges(
        costs, adjacency, weights.copy(), clusters["margin"].copy()
    ):
        parents[b] = labels[labels == b] = a
        peaks[a] = peaks[b] = max(peaks[a], peaks[b], (cost, ids[a], ids[b]))
        n_points[a] = n_points[b] = n_points[a] + n_points[b]
        is_mixed[a] |= is_mixed[b] or components[a] != components[b]

    updates = dict(
        zip(_PEAK_COLUMNS, map(np.array, zip(*peaks))),
        into=ids[parents],
        root=ids[labels],
    )
    updates |= {
        "n_points": n_points,
        "mixed": is_mixed,
        "weight": np.bincount(labels, weights)[labels],
    }
    updates["point"] = means_by_label(clusters["point"], weights, labels)[labels]
    columns = {
        name: to_arrow([updates[name]]) if name in updates else clusters.arrow(name)
        for name in schema.names
    }
    return pa.table(columns).cast(schema).slice(int(np.isinf(clusters["margin"]).all()))


def _find_safe_merges(
    costs: np.ndarray, adjacency: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Repeatedly take the lowest-cost linked pair and either merge or defer it. Mutates the arguments in place."""
    is_whole_group = np.isinf(margins).all()
    np.fill_diagonal(costs, np.inf)
    nearest, min_cost, is_deferred = (
        np.zeros(len(weights), dtype) for dtype in (int, float, bool)
    )

    def update_nearest(cluster: int) -> np.ndarray:
        link_costs = np.where(
            adjacency[cluster], costs[cluster].round(_DECIMALS), np.inf
        )
        nearest[cluster] = link_costs.argmin()
        min_cost[cluster] = link_costs[nearest[cluster]]
        return link_costs

    def is_nearest(cluster: int, other: int) -> bool:
        # Average distance is at least the centroid distance, so no cluster outside the region is within the margin.
        distances = costs[cluster].round(_DECIMALS)
        return distances.argmin() == other and distances[other] < margins[
            cluster
        ].round(_DECIMALS)

    def is_neighbourhood_stable(pair: list[int], cost: float) -> bool:
        # If no cluster reachable in hops of at most this cost has a cheaper link or a boundary that close, none merges first.
        visited = np.zeros(len(weights), bool)
        frontier = pair
        while len(frontier):
            if (
                is_deferred[frontier].any()
                or margins[frontier].round(_DECIMALS).min() <= cost
            ):
                return False
            visited[frontier] = True
            frontier = np.flatnonzero(
                (costs[frontier].round(_DECIMALS) <= cost).any(axis=0) & ~visited
            )
        return True

    for cluster in range(len(weights)):
        update_nearest(cluster)
    while min_cost[a := min_cost.argmin()] < np.inf:
        a, b, cost = min(a, nearest[a]), max(a, nearest[a]), min_cost[a]
        if (
            is_whole_group
            or (is_nearest(a, b) and is_nearest(b, a))
            or is_neighbourhood_stable([a, b], cost)
        ):
            yield a, b, cost
            total_weight = weights[a] + weights[b]
            costs[a] = costs[:, a] = (
                weights[a] * costs[a] + weights[b] * costs[b]
            ) / total_weight
            margins[a] = (
                weights[a] * margins[a] + weights[b] * margins[b]
            ) / total_weight
            adjacency[a] = adjacency[:, a] = adjacency[a] | adjacency[b]
            weights[a], costs[:, b] = total_weight, np.inf
        else:
            adjacency[a] = adjacency[:, a] = adjacency[:, b] = False
            is_deferred[[a, b]] = True
        min_cost[[a, b]] = np.inf
        for cluster in np.flatnonzero(
            ((nearest == a) | (nearest == b)) & (min_cost < np.inf)
        ):
            update_nearest(cluster)
        link_costs = update_nearest(a)
        is_closer = (link_costs < min_cost) | ((link_costs == min_cost) & (a < nearest))
        nearest[is_closer], min_cost[is_closer] = a, link_costs[is_closer]
