"""Compute silhouette scores in O(points * clusters), without computing all pairwise distances.

A silhouette only requires the sum of distances from a point to each cluster. For each metric, that sum can
be derived from a per-cluster summary:

- Cosine: the sum of the cluster's unit vectors. Exact.
- Manhattan: per axis, the cumulative weights and weighted sums of the cluster's distinct values. Exact.
- Euclidean: the weight, mean and spread of cells that cover the cluster, with cell width bounded by
  ``tolerance``. Exact if every cell holds one point. Otherwise approximate, and the cells are refined until the
  estimate matches the exact silhouettes of a sample of probe points.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result, group_indices
from caseload.clustering.folds import update_model
from caseload.clustering.geometry import (
    DISTANCE_EPSILON,
    pairwise_squared_distances,
    squared_norm_sql,
    vector_aggregate_sql,
)
from caseload.clustering.group_map import SOURCE_ROW, map_groups
from caseload.clustering.points import Points
from caseload.clustering.summaries import (
    FINE,
    SEED,
    summarize_into_cells,
    weighted_sample,
)
from caseload.operators.expressions import aggregate_by
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.staging import MaterializedTable, stage

SLAB_ROWS = 100_000
_MEAN_DISTANCES_SCHEMA = "own double, other double, own_size long"

# At this sample size, an error affecting 1% of rows goes undetected with probability below 1%.
_N_PROBES = 500
_WORST_ERROR, _ERROR_OF_MEAN = 0.025, 0.005

# (points, summaries, one cluster's summary row indices) -> (cluster size, each point's sum of distances to it).
_DistanceSum = Callable[[np.ndarray, Arrays, np.ndarray], tuple[int, np.ndarray]]


def silhouettes(
    labelled: Points, metric: str = "euclidean", tolerance: float = FINE
) -> DataFrame:
    """Replace ``point`` with its ``silhouette`` within its group. Expects stored points with a ``cluster_no``.

    The score is (b - a) / max(a, b), where a is the mean distance to the other rows in the same cluster and b is
    the lowest mean distance to any other cluster. It is 0 for a single-row cluster, and null if there is no other
    cluster. Cluster labels may be names instead of numbers.
    """
    if metric in ("euclidean", "l2"):
        means_df = _euclidean_mean_distances(labelled, tolerance)
    elif metric in ("manhattan", "cityblock", "l1"):
        means_df = _manhattan_mean_distances(labelled)
    elif metric == "cosine":
        means_df = _cosine_mean_distances(labelled)
    else:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from euclidean, l2, manhattan, cityblock, l1, cosine."
        )
    return _with_silhouette(means_df)


def _with_silhouette(means_df: DataFrame) -> DataFrame:
    a, b = F.col("own"), F.col("other")
    is_degenerate = (F.col("own_size") == 1) | (F.greatest(a, b) < DISTANCE_EPSILON)
    score = F.when(
        b < math.inf, F.when(is_degenerate, 0.0).otherwise((b - a) / F.greatest(a, b))
    )
    return means_df.withColumn("silhouette", score).drop("own", "other", "own_size")


def mean_silhouette(where: Column | None = None) -> Column:
    """Return an aggregate expression for the weighted mean silhouette, optionally filtered by ``where``."""
    weight = F.col("weight") if where is None else F.when(where, F.col("weight"))
    return F.sum(weight * F.col("silhouette")) / F.sum(weight)


def _euclidean_mean_distances(labelled: Points, tolerance: float) -> DataFrame:
    def sum_distances(
        points: np.ndarray, cells: Arrays, indices: np.ndarray
    ) -> tuple[int, np.ndarray]:
        # Adding a cell's full spread would give the RMS distance, which overestimates the mean distance.
        # Spread along the point-to-cell direction contributes very little, so subtract most of one axis's share.
        spread = cells["spread"][indices] * (1 - 0.75 / points.shape[1])
        sq_distances = pairwise_squared_distances(points, cells["point"][indices])
        sq_distances += np.where(spread < DISTANCE_EPSILON, 0.0, spread)
        return cells["weight"][indices].sum(), np.sqrt(
            sq_distances, out=sq_distances
        ) @ cells["weight"][indices].astype(float)

    def estimate_mean_distances(
        points: Points, summary: MaterializedTable
    ) -> DataFrame:
        return _compute_mean_distances(
            points, summary, sum_distances, summary.observed["most_cells"]
        )

    def find_inaccurate_groups(points: Points, summary: MaterializedTable) -> DataFrame:
        error_exprs = ("point_id", "weight", "zeroifnull(silhouette - exact) AS error")
        errors = points.model(
            _with_silhouette(
                estimate_mean_distances(_probes(points), summary)
            ).selectExpr(*points.keys, *error_exprs),
            _N_PROBES,
        )
        return update_model(
            errors, points.keys, _flag_excessive_error, "worst double", "point_id"
        ).frame.select(*points.keys)

    return estimate_mean_distances(
        labelled,
        summarize_into_cells(
            labelled,
            tolerance,
            ["cluster_no"],
            find_inaccurate_groups,
            labelled.most_clusters,
        ),
    )


def _flag_excessive_error(probes: Arrays) -> Result:
    """Return one row if the group's maximum or mean probe error exceeds its threshold, and no rows otherwise."""
    max_error = np.abs(probes["error"]).max()
    mean_error = abs(np.average(probes["error"], weights=probes["weight"]))
    return {
        "worst": np.array(
            [max_error]
            if max_error > _WORST_ERROR or mean_error > _ERROR_OF_MEAN
            else []
        )
    }


def _probes(labelled: Points) -> Points:
    """Sample points from each group and compute their ``exact`` Euclidean silhouette against all rows in the group."""

    def compute_partial_sums(rows: Arrays, probes: Arrays) -> Result:
        cluster_indices = group_indices(rows["cluster_no"])
        weights = rows["weight"]
        distances = np.sqrt(pairwise_squared_distances(rows["point"], probes["point"]))
        first_indices = [indices[0] for indices in cluster_indices]
        return {
            SOURCE_ROW: np.repeat(first_indices, len(probes)),
            "point_id": np.tile(probes["point_id"], len(cluster_indices)),
            "is_own": (
                rows["cluster_no"][first_indices, None] == probes["cluster_no"]
            ).ravel(),
            "size": np.repeat(
                [weights[indices].sum() for indices in cluster_indices], len(probes)
            ),
            "distance": np.concatenate(
                [weights[indices] @ distances[indices] for indices in cluster_indices]
            ),
        }

    point_keys = [*labelled.keys, "point_id"]
    # Use a different seed from the cells, or the probes would coincide with the cell landmarks.
    sample = labelled.model(
        weighted_sample(labelled, _N_PROBES, SEED + 1, ["cluster_no"]), _N_PROBES
    )
    schema = "point_id long, is_own boolean, size long, distance double"
    partial_sums_df = map_groups(
        labelled.frame,
        sample,
        labelled.keys,
        compute_partial_sums,
        schema,
        ["cluster_no"],
        width=_N_PROBES // 8,
    )
    totals_df = aggregate_by(
        partial_sums_df,
        [*point_keys, "cluster_no", "is_own"],
        {"size": "sum(size)", "distance": "sum(distance)"},
    )
    mean_exprs = {
        "own": "max(IF(is_own, distance / greatest(size - 1, 1), 0))",
        "other": "min(IF(is_own, double('inf'), distance / size))",
        "own_size": "max(IF(is_own, size, 0))",
    }
    passthrough_exprs = {
        name: f"any_value({name}, true)" for name in ("point", "weight", "cluster_no")
    }
    combined_df = totals_df.drop("cluster_no").unionByName(
        sample.frame, allowMissingColumns=True
    )
    exact_df = _with_silhouette(
        aggregate_by(combined_df, point_keys, mean_exprs | passthrough_exprs)
    )
    return labelled.with_frame(exact_df.withColumnRenamed("silhouette", "exact"))


def _cosine_mean_distances(labelled: Points) -> DataFrame:
    def sum_distances(
        points: np.ndarray, totals: Arrays, indices: np.ndarray
    ) -> tuple[int, np.ndarray]:
        size = totals["weight"][indices[0]]
        norms = np.linalg.norm(points, axis=1)
        similarity_sums = (
            points @ totals["total"][indices[0]] / np.where(norms > 0, norms, 1)
        )
        # A zero vector is equidistant from all other points, so return sums of 0 to give it a silhouette of 0.
        return size, np.where(norms > 0, np.maximum(size - similarity_sums, 0), 0)

    scale_expr = f"zeroifnull(try_divide(weight, sqrt({squared_norm_sql('point', labelled.n_dims)}))) AS pull"
    aggregates = {
        "weight": "sum(weight)",
        "total": vector_aggregate_sql("sum(pull * {})", "point", labelled.n_dims),
    }
    totals_df = aggregate_by(
        labelled.frame.selectExpr("*", scale_expr),
        [*labelled.keys, "cluster_no"],
        aggregates,
    )
    return _compute_mean_distances(
        labelled, stage(totals_df), sum_distances, labelled.n_dims
    )


def _manhattan_mean_distances(labelled: Points) -> DataFrame:
    def sum_distances(
        points: np.ndarray, counts: Arrays, indices: np.ndarray
    ) -> tuple[int, np.ndarray]:
        sums = np.zeros(len(points))
        for axis, coordinates in enumerate(points.T):
            axis_indices = indices[counts["axis"][indices] == axis]
            axis_indices = axis_indices[counts["value"][axis_indices].argsort()]
            values = counts["value"][axis_indices]
            weights = counts["weight"][axis_indices]
            cum_weight = np.r_[0, weights.cumsum()]
            cum_moment = np.r_[0, (weights * values).cumsum()]
            n_below = np.searchsorted(values, coordinates)
            sums += coordinates * (2 * cum_weight[n_below] - cum_weight[-1]) - (
                2 * cum_moment[n_below] - cum_moment[-1]
            )
        return counts["weight"][indices].sum() // points.shape[1], sums

    grouped_values = _explode_coordinates(labelled).groupBy(
        *labelled.keys, "cluster_no", "axis", "value"
    )
    counts = stage(grouped_values.agg(F.sum("weight").alias("weight")))
    if counts.is_small:
        return _compute_mean_distances(labelled, counts, sum_distances, labelled.n_dims)
    return _manhattan_mean_distances_by_join(labelled, counts.frame)


def _manhattan_mean_distances_by_join(
    labelled: Points, counts_df: DataFrame
) -> DataFrame:
    """Sum distances per value and cluster, then join to the points. Used when there are too many values to broadcast."""
    keys, value = list(labelled.keys), F.col("value")
    coordinate_keys = [*keys, "axis", "value"]
    clusters_df = counts_df.groupBy(*keys).agg(
        F.collect_set("cluster_no").alias("clusters")
    )
    pairs_df = lookup_join(
        counts_df.select(*coordinate_keys).distinct(), clusters_df, keys
    )
    pairs_df = pairs_df.select(
        *coordinate_keys, F.explode("clusters").alias("cluster_no")
    )
    axis_scan = WindowScan(
        [*keys, "cluster_no", "axis"],
        ["value"],
        running={
            "weight_below": F.col("weight"),
            "moment_below": F.col("weight") * value,
        },
        totals={"size": F.col("weight"), "moment": F.col("weight") * value},
    )
    cumulative_df = scan_groups(
        stage(pairs_df.join(counts_df, [*coordinate_keys, "cluster_no"], "left")),
        axis_scan,
    )
    distance = F.expr(
        "value * (2 * weight_below - size) - (2 * moment_below - moment)"
    ).alias("distance")
    cluster_distances = F.collect_list(
        F.struct(F.col("cluster_no").alias("to"), "size", distance)
    ).alias("to_clusters")
    sums_df = (
        lookup_join(
            _explode_coordinates(labelled),
            cumulative_df.groupBy(*coordinate_keys).agg(cluster_distances),
            coordinate_keys,
        )
        .select(*keys, *_get_id_columns(labelled), F.inline("to_clusters"))
        .groupBy(*keys, *_get_id_columns(labelled), "to", "size")
        .agg(F.sum("distance").alias("distance"))
    )
    mean_exprs = {
        "own": F.expr("if(to = cluster_no, distance / greatest(size - 1, 1), 0)"),
        "other": F.expr("if(to = cluster_no, double('inf'), distance / size)"),
        "own_size": F.expr("if(to = cluster_no, size, 0)"),
    }
    return _merge_partial_means(sums_df.withColumns(mean_exprs), labelled)


def _compute_mean_distances(
    labelled: Points,
    summaries: MaterializedTable,
    sum_distances: _DistanceSum,
    width: int,
) -> DataFrame:
    """Compute each point's mean distance to its ``own`` cluster and the nearest ``other`` (infinite if there is none)."""

    def compute_means(rows: Arrays, model: Arrays) -> Result:
        own = np.zeros(len(rows))
        other = np.full(len(rows), np.inf)
        own_size = np.zeros(len(rows), np.int64)
        for indices in group_indices(model["cluster_no"]):
            size, sums = sum_distances(rows["point"], model, indices)
            in_cluster = rows["cluster_no"] == model["cluster_no"][indices[0]]
            own[in_cluster], own_size[in_cluster] = (
                sums[in_cluster] / max(size - 1, 1),
                size,
            )
            np.minimum(other, sums / size, out=other, where=~in_cluster)
        return {"own": own, "other": other, "own_size": own_size}

    keys, id_columns, n_buckets = labelled.keys, _get_id_columns(labelled), 1
    if summaries.n_rows > SLAB_ROWS:
        n_buckets = math.ceil(
            summaries.frame.groupBy(*keys).count().agg(F.max("count")).first()[0]
            / SLAB_ROWS
        )
    if n_buckets == 1:
        return map_groups(
            labelled.frame,
            summaries,
            keys,
            compute_means,
            _MEAN_DISTANCES_SCHEMA,
            id_columns,
            width,
        )

    # A group has too many clusters for one task, so hash them into buckets and replicate each point to every bucket.
    bucketed_summaries = summaries.narrowed(
        lambda df: df.withColumn("slab", F.pmod(F.hash("cluster_no"), F.lit(n_buckets)))
    )
    replicated_df = labelled.frame.withColumn(
        "slab", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return _merge_partial_means(
        map_groups(
            replicated_df,
            bucketed_summaries,
            [*keys, "slab"],
            compute_means,
            _MEAN_DISTANCES_SCHEMA,
            id_columns,
            width,
        ),
        labelled,
    )


def _merge_partial_means(partial_means_df: DataFrame, labelled: Points) -> DataFrame:
    return partial_means_df.groupBy(*labelled.keys, *_get_id_columns(labelled)).agg(
        F.max("own").alias("own"),
        F.min("other").alias("other"),
        F.max("own_size").alias("own_size"),
    )


def _get_id_columns(labelled: Points) -> list[str]:
    return [name for name in labelled.attributes if name != "point"]


def _explode_coordinates(labelled: Points) -> DataFrame:
    return labelled.frame.select(
        *labelled.keys,
        *_get_id_columns(labelled),
        F.posexplode("point").alias("axis", "value"),
    )
