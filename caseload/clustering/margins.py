"""Lower bounds on the mean Manhattan distance from each cluster to the clusters of other regions.

In high dimensions nearly every cluster touches its region's boundary, although most clusters beyond it are far away.
Each cluster is therefore summarised by a histogram sketch: its weight and first moment in a few bins per axis. Two
sketches give the mean distance excluding within-bin differences, so they never overestimate it. A sketch is replicated
only to regions that could hold a cluster about as close as its nearest neighbour in its own region. Each task holds
one region and a slice of the sketches sent to it.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import vector_aggregate_sql
from caseload.clustering.group_map import SOURCE_ROW, salted_cogroup, map_groups
from caseload.clustering.points import Points
from caseload.operators.expressions import aggregate_by, with_expressions
from caseload.operators.joins import lookup_join, node_join
from caseload.operators.ordered import number_rows
from caseload.operators.staging import checkpoint

_N_BINS = 32
# Searching slightly beyond the nearest cluster lets a merged cluster merge again in the same pass.
_SEARCH_RADIUS_FACTOR = 1.25
_ROUNDING_TOLERANCE = 1e-8


def refine_margins(clusters_df: DataFrame, members: Points) -> DataFrame:
    """Raise each cluster's ``margin`` to a lower bound on its distance to the nearest cluster outside its ``region``.

    Also adds ``nearest``, the same bound over all other clusters. ``members`` contains all points, each keyed by the
    ``point_id`` of its cluster.
    """
    keys, n_dims = members.keys, members.n_dims
    region_keys = [*keys, "region"]
    id_keys = [*keys, "point_id"]
    sketches = checkpoint(
        clusters_df.select(*id_keys, "region", "point").join(
            _build_sketches(members).hint("merge"), id_keys
        )
    )

    def compute_bounds(visitors: DataFrame, *passthrough_cols: str) -> DataFrame:
        search = partial(_nearest_cluster_bound, n_dims=n_dims)
        return salted_cogroup(
            visitors,
            sketches,
            region_keys,
            search,
            "bound double",
            passthrough_cols,
            n_dims * _N_BINS,
        )

    local_bounds = checkpoint(
        compute_bounds(sketches, "point_id", "point", "sketch").withColumn(
            "bound", _SEARCH_RADIUS_FACTOR * F.col("bound")
        )
    )
    low, high = (
        vector_aggregate_sql(template, "point", n_dims)
        for template in ("min({})", "max({})")
    )
    boxes = aggregate_by(sketches, region_keys, {"low": low, "high": high})
    candidates = map_groups(
        local_bounds,
        boxes,
        keys,
        _find_candidate_regions,
        "region long",
        ["point_id", "sketch"],
    )
    cross_region_bounds = compute_bounds(candidates, "point_id").selectExpr(
        *id_keys, "bound", "bound AS nearest"
    )
    all_bounds = cross_region_bounds.union(
        local_bounds.selectExpr(*id_keys, "bound", f"bound / {_SEARCH_RADIUS_FACTOR}")
    )
    min_bounds = aggregate_by(
        all_bounds,
        id_keys,
        {name: f"min({name}) - {_ROUNDING_TOLERANCE}" for name in ("bound", "nearest")},
    )
    bounded_df = node_join(clusters_df, min_bounds, id_keys)
    return checkpoint(
        bounded_df.withColumn("margin", F.greatest("margin", "bound")).drop("bound")
    )


def colocate_closest_clusters(
    clusters_df: DataFrame, keys: Sequence[str], region_size: int
) -> DataFrame:
    """Move the ``region_size`` clusters of each group with the smallest ``nearest`` bound into a single region.

    The bound of the first excluded cluster holds for all excluded clusters, so every cheaper merge lies in that region.
    The excluded clusters are skipped in this pass.
    """
    ranked_df = checkpoint(
        number_rows(clusters_df, keys, ["nearest", "point_id"], "rank")
    )
    first_excluded = ranked_df.filter(F.col("rank") == region_size + 1).selectExpr(
        *keys, "nearest AS limit"
    )
    updates = {
        "region": f"IF(rank > {region_size}, region, -1)",
        "margin": f"IF(rank > {region_size}, 0, nvl(limit, double('inf')))",
    }
    return with_expressions(lookup_join(ranked_df, first_excluded, keys), updates).drop(
        "rank", "limit"
    )


def _build_sketches(members: Points) -> DataFrame:
    axis_keys = [*members.keys, "axis"]
    id_keys = [*members.keys, "point_id"]
    coordinates = members.frame.select(
        *id_keys, "weight", F.posexplode("point").alias("axis", "value")
    )
    bin_edges = F.percentile_approx(
        "value", [edge / _N_BINS for edge in range(1, _N_BINS)]
    ).alias("edges")
    binned_df = lookup_join(
        coordinates, coordinates.groupBy(*axis_keys).agg(bin_edges), axis_keys
    )
    binned_df = binned_df.withColumn(
        "bin", F.expr("size(filter(edges, edge -> edge < value))")
    )
    bin_sums = aggregate_by(
        binned_df,
        [*id_keys, "axis", "bin"],
        {"weight": "sum(weight)", "moment": "sum(weight * value)"},
    )
    return bin_sums.groupBy(*id_keys).agg(
        F.collect_list(F.struct("axis", "bin", "weight", "moment")).alias("sketch")
    )


def _expand_sketches(clusters: Arrays, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per cluster and bin, the moment and the weight below minus the weight above, normalised by cluster weight."""
    sketches = clusters.arrow("sketch")
    cluster_idx = np.repeat(
        np.arange(len(clusters)), sketches.value_lengths().to_numpy()
    )
    axis, bin_idx, *sums = (field.to_numpy() for field in sketches.flatten().flatten())
    dense = np.zeros((2, len(clusters), n_dims, _N_BINS))
    dense[:, cluster_idx, axis, bin_idx] = sums
    fractions, moments = dense / dense[0, :, 0].sum(axis=1)[:, None, None]
    imbalances = (
        2 * fractions.cumsum(axis=2) - fractions - fractions.sum(axis=2, keepdims=True)
    )
    return moments.reshape(len(clusters), -1), imbalances.reshape(len(clusters), -1)


def _nearest_cluster_bound(visitors: Arrays, region: Arrays, n_dims: int) -> Result:
    (moments, imbalances), (region_moments, region_imbalances) = _expand_sketches(
        visitors, n_dims
    ), _expand_sketches(region, n_dims)
    distances = moments @ region_imbalances.T + imbalances @ region_moments.T
    distances[visitors["point_id"][:, None] == region["point_id"]] = np.inf
    return {"bound": distances.min(axis=1)}


def _find_candidate_regions(clusters: Arrays, boxes: Arrays) -> Result:
    """Prune regions by the bounding box of their centroids, since clusters are at least as far apart as their centroids."""
    per_axis = zip(clusters["point"].T[:, :, None], boxes["low"].T, boxes["high"].T)
    box_distances = sum(
        np.maximum(np.maximum(low - coord, coord - high), 0)
        for coord, low, high in per_axis
    )
    cluster_idx, box_idx = np.nonzero(
        (box_distances < clusters["bound"][:, None])
        & (clusters["region"][:, None] != boxes["region"])
    )
    return {SOURCE_ROW: cluster_idx, "region": boxes["region"][box_idx]}
