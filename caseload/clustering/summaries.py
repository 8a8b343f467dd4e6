"""Bounded-size summaries of arbitrarily large groups: weighted samples, and cells that cover every point."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.folds import Fold, min_id_by_label, with_slot_ids
from caseload.clustering.geometry import (
    DISTANCE_EPSILON,
    nearest_centre_fast,
    pairwise_squared_distances,
    squared_norm_sql,
    sums_by_label,
    vector_aggregate_sql,
)
from caseload.clustering.group_map import map_groups, reduce_groups
from caseload.clustering.points import Points
from caseload.operators.expressions import aggregate_by, with_expressions
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.staging import MaterializedTable, stage
from caseload.session import get_shuffle_partitions, get_parallelism

# For limits of up to 1000 rows per window, Spark selects each partition's top rows before the shuffle.
STRATUM_SIZE = 999
SEED = 42
# Up to this many partitions, a single task merges their top rows without an intermediate stage.
_MAX_DIRECT_PARTITIONS = 256

# Cell width tolerances, relative to the group and per dimension; see ``summarize_into_cells``.
FINE, COARSE = 0.07, 0.14
_CELL_SCHEMA = "weight long, point_id long, point array<double>, spread double, width double, cell_no int"


def weighted_sample(
    points: Points, size: int, seed: int = SEED, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``size`` points per group, reweighted to represent the whole group.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). High-weight points are always selected and small
    groups are returned in full. The random draw depends only on the ids, so task retries are deterministic.
    In a session with many partitions, the top rows are selected in two stages. This limits each task's fan-in to
    about the square root of the partition count without changing the sample.
    """
    n_strata = math.ceil(size / STRATUM_SIZE)
    per_stratum = size // n_strata
    id_hash = f"xxhash64({seed}, point_id)"
    stratum_window = f"PARTITION BY {', '.join(points.keys)}, stratum"
    uniform = f"((shiftrightunsigned({id_hash}, 11) + 1) / pow(2, 53))"
    priority_threshold = (
        f"max(IF(place > {per_stratum}, priority, NULL)) OVER ({stratum_window})"
    )
    passthrough_columns = [*points.keys, "point_id", "point", *extra_columns]

    def select_top_rows(rows: DataFrame, window: str) -> DataFrame:
        rank = F.expr(f"row_number() OVER ({window} ORDER BY priority DESC)")
        return rows.withColumn("place", rank).filter(f"place <= {per_stratum + 1}")

    candidates = points.frame.selectExpr(
        "*",
        f"pmod({id_hash}, {n_strata}) AS stratum",
        f"weight / {uniform} AS priority",
    )
    n_partitions = max(
        get_shuffle_partitions(candidates.sparkSession),
        get_parallelism(candidates.sparkSession),
    )
    if n_partitions > _MAX_DIRECT_PARTITIONS:
        bucket = F.spark_partition_id() % math.isqrt(n_partitions)
        candidates = select_top_rows(
            candidates.withColumn("relay", bucket), f"{stratum_window}, relay"
        )
    return (
        select_top_rows(candidates, stratum_window)
        .selectExpr(
            *passthrough_columns,
            f"greatest(weight, {priority_threshold}) AS weight",
            "place",
        )
        .filter(f"place <= {per_stratum}")
        .drop("place")
    )


@dataclass(frozen=True)
class Cells:
    """Points partitioned into small cells of neighbours; ``members`` holds the assignment in its ``cell`` column."""

    members: Points

    @classmethod
    def around_landmarks(cls, points: Points, n_cells: int = STRATUM_SIZE) -> Self:
        """Assign each point to the nearest of ``n_cells`` sampled landmarks. Small groups get one cell per point."""
        return cls._around(
            points, points.model(weighted_sample(points, n_cells), n_cells)
        )

    @classmethod
    def by_distance(
        cls, points: Points, samples_per_round: int, n_rounds: int, seed: int
    ) -> Self:
        """Build cells around the candidate centres of k-means|| (Bahmani et al., 2012).

        Each round samples from all points in proportion to their squared distance from the nearest existing
        landmark, so small, distant clusters are not missed.
        """

        def weight_by_distance(rows: Arrays, centres: Arrays) -> Result:
            return {
                "weight": rows["weight"]
                * pairwise_squared_distances(rows["point"], centres["point"]).min(
                    axis=1
                )
            }

        landmarks = weighted_sample(points, samples_per_round, seed)
        for round_no in range(1, n_rounds):
            model = points.model(landmarks, round_no * samples_per_round)
            reweighted = map_groups(
                points.frame,
                model,
                points.keys,
                weight_by_distance,
                "weight double",
                ["point_id", "point"],
            )
            new_landmarks = weighted_sample(
                points.with_frame(reweighted.filter("weight > 0")),
                samples_per_round,
                seed + round_no,
            )
            landmarks = model.frame.unionByName(new_landmarks)
        return cls._around(
            points, points.model(landmarks, n_rounds * samples_per_round)
        )

    @classmethod
    def _around(cls, points: Points, landmarks: MaterializedTable) -> Self:
        def assign_nearest_landmark(rows: Arrays, centres: Arrays) -> Result:
            return {
                "cell": centres["point_id"][
                    nearest_centre_fast(rows["point"], centres["point"])
                ]
            }

        members = map_groups(
            points.frame,
            landmarks,
            points.keys,
            assign_nearest_landmark,
            "cell long",
            points.attributes,
        )
        return cls(points.with_frame(members))

    def stored(self) -> Self:
        """Return a checkpointed copy, for callers that both summarise and label the cells."""
        return type(self)(self.members.stored())

    def summary(self, **extra_aggregates: str) -> DataFrame:
        """Aggregate each cell to its ``weight``, mean ``point``, ``spread`` and minimum ``point_id``.

        ``spread`` is the mean squared distance to the mean. ``extra_aggregates`` are additional SQL aggregates.
        """
        n_dims = self.members.n_dims
        weighted_mean = "sum(weight * {}) / sum(weight)"
        squared_norm = squared_norm_sql("point", n_dims)
        aggregates = {
            "weight": "sum(weight)",
            "point_id": "min(point_id)",
            "point": vector_aggregate_sql(weighted_mean, "point", n_dims),
            "spread": weighted_mean.format(squared_norm),
        }
        cells = aggregate_by(
            self.members.frame,
            [*self.members.keys, "cell"],
            aggregates | extra_aggregates,
        )
        return with_expressions(
            cells, {"spread": f"greatest(spread - {squared_norm}, 0)"}
        )

    def clustered(
        self,
        cluster_fn: Callable[[Arrays, Sequence[int]], Sequence[np.ndarray]],
        cluster_counts: Sequence[int],
        summary: DataFrame,
    ) -> Points:
        """Cluster each group's cells and propagate the labels to their points.

        ``cluster_fn(cells, cluster_counts)`` returns the cells' labels for each count. The result has one row per
        point and ``n_clusters``, with ``cluster_no`` numbered from 1 by descending cluster size.
        """
        keys = self.members.keys
        counts = list(cluster_counts)

        def label_cells(cells: Arrays) -> Result:
            cluster_numbers = [
                _rank_clusters_by_size(labels, cells["weight"])
                for labels in cluster_fn(cells, counts)
            ]
            return {"_numbers": np.column_stack(cluster_numbers)}

        cell_labels = reduce_groups(
            summary, keys, "point_id", label_cells, "_numbers array<int>", ["cell"]
        )
        labelled = lookup_join(
            self.members.frame, cell_labels, [*keys, "cell"], "inner"
        ).select(
            "*",
            F.explode(F.map_from_arrays(F.lit(counts), "_numbers")).alias(
                "n_clusters", "cluster_no"
            ),
        )
        return self.members.with_frame(labelled.drop("cell", "_numbers"), "n_clusters")


def summarize_into_cells(
    points: Points,
    tolerance: float = FINE,
    split_by: Sequence[str] = (),
    inaccurate: Callable[[Points, MaterializedTable], DataFrame] | None = None,
    max_subgroups: float = math.inf,
) -> MaterializedTable:
    """Summarise all points into cells, separately for each subgroup defined by the ``split_by`` columns.

    Within a subgroup, the RMS distance of the rows from their cell's mean is at most ``tolerance`` times the number
    of dimensions times their RMS distance from the subgroup's mean. With ``1 / tolerance`` or more dimensions this
    always holds, so the ``inaccurate`` callback can return the keys of additional groups to refine.
    Only failing groups are recomputed, with twice as many cells. No subgroup has more than ``most_cells`` cells.
    ``max_subgroups`` bounds the subgroups per group; if that guarantees a small summary, a checkpoint is skipped.
    """
    keys, converged = list(points.keys), []
    n_cells = min(STRATUM_SIZE, math.ceil(STRATUM_SIZE * (FINE / tolerance) ** 3))
    subgroups = points.with_frame(points.frame, *split_by, n_parts=max_subgroups)
    summary_fold = Fold(
        _compute_cell_sums, 2 + points.n_dims, _compute_cell_means, _CELL_SCHEMA
    )
    while True:
        landmarks = subgroups.model(
            with_slot_ids(weighted_sample(subgroups, n_cells)), n_cells
        )
        summary = replace(
            summary_fold.over(subgroups.frame, landmarks, subgroups.keys),
            observed={"most_cells": n_cells},
        )
        # A subgroup that leaves half of its cells empty has run out of distinct points and can't be refined.
        refinable = summary.frame.filter(f"cell_no = {n_cells // 2}")
        if refinable.isEmpty():
            break
        violations = [refinable.filter(f"width > {tolerance}").select(*keys)]
        violations += (
            [inaccurate(points.with_frame(subgroups.frame), summary)]
            if inaccurate
            else []
        )
        if all(groups.isEmpty() for groups in violations):
            break
        failing_keys = stage(
            lookup_join(
                refinable.select(*keys), union_all(violations), keys, "left_semi"
            ).distinct()
        )
        if not failing_keys.n_rows:
            break
        converged.append(lookup_join(summary.frame, failing_keys, keys, "left_anti"))
        subgroups = subgroups.with_frame(
            lookup_join(subgroups.frame, failing_keys, keys, "left_semi")
        ).stored()
        n_cells = 2 * n_cells
    return (
        stage(union_all([*converged, summary.frame]), most_cells="max(cell_no) + 1")
        if converged
        else summary
    )


def assign_cluster_numbers(labelled: Points, label_column: str) -> MaterializedTable:
    """Return ``n_points`` and ``cluster_no`` per group and label, ranked from 1 by descending size, then minimum id."""
    sizes = aggregate_by(
        labelled.frame,
        [*labelled.keys, label_column],
        {"n_points": "sum(weight)", "first_id": "min(point_id)"},
    )
    size_window = Window.partitionBy(*labelled.keys).orderBy(
        F.desc("n_points"), "first_id"
    )
    return stage(
        sizes.withColumn("cluster_no", F.row_number().over(size_window)).drop(
            "first_id"
        )
    )


def _compute_cell_sums(
    rows: Arrays, landmarks: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    points, n_cells = rows["point"], len(landmarks)
    labels = nearest_centre_fast(points, landmarks["point"])
    moments = np.column_stack([np.ones(len(rows)), (points**2).sum(axis=1), points])
    return sums_by_label(moments, rows["weight"], labels, n_cells), min_id_by_label(
        rows["point_id"], labels, n_cells
    )


def _compute_cell_means(landmarks: Arrays) -> Result:
    """Return statistics for the non-empty cells, numbered from 0. ``width`` is computed across all of them."""
    non_empty = landmarks["sums"][:, 0] > 0
    n_dims = landmarks["point"].shape[1]
    sums = landmarks["sums"][non_empty, : 2 + n_dims]
    means = sums / sums[:, :1]
    overall_means = sums.sum(axis=0) / sums[:, 0].sum()
    spread = np.maximum(means[:, 1] - (means[:, 2:] ** 2).sum(axis=1), 0)
    variance = overall_means[1] - overall_means[2:] @ overall_means[2:]
    width = (
        math.sqrt(np.average(spread, weights=sums[:, 0]) / variance) / n_dims
        if variance > DISTANCE_EPSILON
        else 0.0
    )
    return {
        "weight": sums[:, 0],
        "point_id": landmarks["least"][non_empty],
        "point": means[:, 2:],
        "spread": spread,
        "width": np.full(len(sums), width),
        "cell_no": np.arange(len(sums)),
    }


def _rank_clusters_by_size(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number clusters from 1 by descending weight, breaking ties by first occurrence."""
    _, first_index, cluster_index = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return (
        np.lexsort((first_index, -np.bincount(cluster_index, weights))).argsort()[
            cluster_index
        ]
        + 1
    )
