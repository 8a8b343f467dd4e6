"""Agglomerative clustering: Ward, average linkage and BIRCH.

Ward and average linkage merge points along their nearest-neighbour graph. BIRCH first summarises the points into
subclusters and merges the subcluster centroids. All three build their merge trees in parallel across tasks.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays
from caseload.clustering.contraction import (
    CONTRACTION_ORDER,
    NORMALIZED_EDGE_COLUMNS,
    contract_graph,
    contract_unconstrained,
)
from caseload.clustering.feature_tree import BRANCHING_FACTOR, build_subclusters
from caseload.clustering.merge_tree import (
    MERGE_ORDER,
    CLUSTERS_PER_REGION,
    build_merge_tree,
    with_connected_components,
)
from caseload.clustering.neighbours import N_NEIGHBOURS
from caseload.clustering.points import Points
from caseload.clustering.spatial_search import find_nearest_targets
from caseload.clustering.summaries import Cells
from caseload.operators.joins import lookup_join, node_join
from caseload.operators.ordered import WindowScan, number_rows, scan_groups
from caseload.operators.staging import checkpoint, stage

BIRCH_RADIUS = 0.5


def ward(points: Points, cluster_counts: Sequence[int]) -> Points:
    """Cluster by Ward linkage (smallest increase in squared error) on the 20-nearest-neighbour graph of distinct points.

    Duplicate rows start as one cluster. Ties are broken by a hash of the coordinates, so the tree is independent of ids.
    """
    members = _deduplicate_points(points)
    distinct_points = points.with_frame(
        members.summary().withColumn("point_id", F.col("cell"))
    ).stored()
    edges = checkpoint(
        _build_neighbour_edges(
            distinct_points.with_frame(
                distinct_points.frame.withColumn("weight", F.lit(1))
            )
        )
    )
    merges = contract_graph(
        distinct_points, _connect_components(distinct_points, edges)
    )
    return _cut_tree(
        members, distinct_points, merges, CONTRACTION_ORDER, cluster_counts
    )


def average_linkage(
    points: Points,
    cluster_counts: Sequence[int],
    region_clusters: int = CLUSTERS_PER_REGION,
) -> Points:
    """Cluster by smallest mean Manhattan distance on the exact 20-nearest-neighbour graph of all rows.

    The result matches sequential pairwise merging at any scale, with ties broken by smallest id. ``region_clusters``
    only controls the approximate number of clusters that one task processes at a time.
    """
    members = _deduplicate_points(points)
    distinct_points = points.with_frame(members.summary()).stored()
    merges = build_merge_tree(
        distinct_points,
        checkpoint(_build_neighbour_edges(distinct_points)),
        region_clusters,
    )
    return _cut_tree(members, distinct_points, merges, MERGE_ORDER, cluster_counts)


def birch(
    points: Points,
    cluster_counts: Sequence[int],
    radius: float = BIRCH_RADIUS,
    branching: int = BRANCHING_FACTOR,
) -> Points:
    """Summarise the points into subclusters of bounded radius, then merge their centroids by Ward linkage.

    Each centroid has unit weight. The output also includes ``subcluster_no``, numbered from 1 in order of minimum id.
    """
    subclusters = build_subclusters(points, radius, branching)
    cell_keys = [*points.keys, "cell"]
    means = stage(subclusters.summary().withColumn("weight", F.lit(1)))
    subcluster_numbers = number_rows(
        means, points.keys, ["point_id"], "nth"
    ).selectExpr(*cell_keys, "int(nth) AS subcluster_no")
    members, centroids = map(
        points.with_frame,
        (
            lookup_join(subclusters.members.frame, subcluster_numbers, cell_keys),
            means.frame,
        ),
    )
    return _cut_tree(
        Cells(members),
        centroids,
        contract_unconstrained(centroids),
        CONTRACTION_ORDER,
        cluster_counts,
    )


def _deduplicate_points(points: Points) -> Cells:
    """Assign points that differ only by rounding error to the same cell."""
    cell_expr = "xxhash64(transform(point, x -> rint(x / 1e-9) + 0D)) AS cell"
    return Cells(points.with_frame(points.frame.selectExpr("*", cell_expr))).stored()


def _cut_tree(
    members: Cells,
    leaves: Points,
    merges: DataFrame,
    merge_order: Sequence[str],
    cluster_counts: Sequence[int],
) -> Points:
    """Cut the merge tree of ``leaves`` at each cluster count. Only the last few merges are collected in a single task."""

    def label_cells(cells: Arrays, counts: Sequence[int]) -> list[np.ndarray]:
        labels = np.tile(np.arange(len(cells)), (len(counts), 1))
        name_order = cells["name"].argsort()
        parents = name_order[
            cells["name"].searchsorted(cells["into"], sorter=name_order)
        ]
        for cell in name_order:
            is_merged = cells["nth_last"][cell] >= np.array(counts)
            labels[is_merged, cell] = labels[is_merged, parents[cell]]
        return list(labels)

    keys = leaves.keys
    cell_keys = [*keys, "cell"]
    id_keys = [*keys, "point_id"]
    nth_last = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, merge_order))
    )
    last_merges = stage(
        merges.select(*id_keys, "into", nth_last.alias("nth_last")).filter(
            F.col("nth_last") <= max(cluster_counts)
        )
    )
    last_merges = last_merges.narrowed(
        lambda df: df.filter(F.col("nth_last") < max(cluster_counts))
    )
    earlier_merges = lookup_join(
        merges, last_merges, id_keys, "left_anti"
    ).withColumnRenamed("into", "other")
    components = with_connected_components(leaves, earlier_merges).selectExpr(
        *cell_keys, "piece", "point_id AS name"
    )
    finest_cut = (
        node_join(members.members.frame, components, cell_keys)
        .drop("cell")
        .withColumnRenamed("piece", "cell")
    )

    last_merges = last_merges.narrowed(
        lambda df: df.withColumnRenamed("point_id", "name")
    )
    summary = lookup_join(
        Cells(leaves.with_frame(finest_cut)).summary(name="min(name)"),
        last_merges,
        [*keys, "name"],
    )
    summary = summary.withColumn("into", F.coalesce("into", "name")).fillna(
        0, "nth_last"
    )
    return Cells(leaves.with_frame(finest_cut.drop("name"))).clustered(
        label_cells, cluster_counts, summary
    )


def _build_neighbour_edges(points: Points) -> DataFrame:
    """Return the ``(point_id, other)`` neighbour edges. Points are replicated by weight, capped at the search size."""
    keys, n_nearest = points.keys, N_NEIGHBOURS + 1
    replicated_ids = F.explode(
        F.array_repeat("point_id", F.least("weight", F.lit(n_nearest)).cast("int"))
    ).alias("point_id")
    queries = points.with_frame(points.frame.select(*keys, "point_id", "point"))
    targets = points.with_frame(points.frame.select(*keys, "point", replicated_ids))
    edges = (
        find_nearest_targets(queries, targets, n_nearest)
        .withColumn("other", F.explode("ids"))
        .filter("point_id != other")
    )
    return edges.selectExpr(*keys, *NORMALIZED_EDGE_COLUMNS).distinct()


def _connect_components(points: Points, edges: DataFrame) -> DataFrame:
    """Add an edge wherever two points from different connected components are consecutive along an axis."""
    keys = points.keys
    # Each component has exactly one point that is its own root.
    n_components_sql = f"count_if(piece = xxhash64({', '.join(keys)}, point_id))"
    components = stage(
        with_connected_components(points, edges).select(
            *keys, "point_id", "piece", "point"
        ),
        n_pieces=n_components_sql,
    )
    if components.observed["n_pieces"] <= 1:
        return edges
    coordinates = components.frame.select(
        "*", F.posexplode("point").alias("axis", "value")
    ).drop("point")
    order_by = [F.expr("rint(value / 1e-9)"), "point_id"]
    lagged_df = scan_groups(
        coordinates,
        WindowScan(
            [*keys, "axis"],
            order_by,
            previous={"before": F.struct("point_id", "piece")},
        ),
    )
    connecting_edges = lagged_df.filter("piece != before.piece").withColumn(
        "other", F.col("before.point_id")
    )
    return edges.unionByName(
        checkpoint(
            connecting_edges.selectExpr(*keys, *NORMALIZED_EDGE_COLUMNS).distinct()
        )
    )
