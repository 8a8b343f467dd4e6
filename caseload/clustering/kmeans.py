"""K-means for many groups, cluster counts and starts (initialisations) in shared Spark passes.

``pyspark.ml`` fits one model per call, so a search over categories, counts and ten starts each would scan
the data thousands of times. Here the starts are seeded from all points with k-means||. They then run Lloyd's
algorithm on all points, sharing one pass per iteration, and the best is selected only after convergence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result, group_indices
from caseload.clustering.blocks import RandomBlocks
from caseload.clustering.folds import (
    NO_ID,
    Fold,
    min_id_by_label,
    update_model,
    with_slot_ids,
)
from caseload.clustering.geometry import DISTANCE_EPSILON, nearest_centre, sums_by_label
from caseload.clustering.group_map import SOURCE_ROW, map_groups, reduce_groups
from caseload.clustering.points import Points
from caseload.clustering.seeding import generate_distinct_starts
from caseload.clustering.summaries import SEED, Cells
from caseload.operators.staging import MaterializedTable, stage

CENTRES_SCHEMA = "cluster_no int, centre array<double>, n_points long"

_SEEDING_ROUNDS = 2
_CANDIDATES_PER_CENTRE = 5
_REASSIGNMENT_TOLERANCE = 0.01
# A cluster's sums vector holds its row count, cost and reassigned row count, followed by the coordinate sums.
_N_STATS = 3
# State per start and cluster after an iteration: ``centre`` was used to assign rows, and ``mean`` is the updated centre.
_STATE_SCHEMA = """slot long, n_clusters int, start int, variance double, seen double, centre array<double>,
    mean array<double>, n_points long, first_id long, cost float, at_rest boolean"""
_LABELS_SCHEMA = "n_clusters int, cluster_no int"


@dataclass(frozen=True)
class KMeans:
    """K-means estimator and its hyperparameters.

    A fit has converged once the sum of squared centre shifts is at most ``tolerance`` times the mean
    variance of the coordinates, and at most 1% of the rows changed cluster in the last iteration.

    The fit methods return a table with the points' keys, ``n_clusters``, ``cluster_no`` (from 1 by descending
    size, ties broken by minimum id), ``centre`` and ``n_points``. A group with too few distinct points gets fewer
    rows than ``n_clusters``.
    """

    n_starts: int = 10
    max_iterations: int = 500
    tolerance: float = 0.01
    batch_rows: int = 4096
    seed: int = SEED

    def fit(self, points: Points, cluster_counts: Sequence[int]) -> MaterializedTable:
        """Return the fitted centres for each group and cluster count."""
        return self._best_at_rest(points, self._starts(points, cluster_counts))

    def fit_from(self, points: Points, starts: DataFrame) -> MaterializedTable:
        """Run the given starts to convergence and keep the best one for each group and cluster count.

        ``starts`` has the keys, ``n_clusters``, ``start``, ``centre`` and the mean ``variance`` of the coordinates.
        """
        return self._best_at_rest(points, stage(_init_state(starts)))

    def fit_mini_batches(
        self, points: Points, cluster_counts: Sequence[int]
    ) -> MaterializedTable:
        """Run mini-batch k-means (Sculley, 2010) to convergence, then select the best start in a final full pass.

        Each group is partitioned once into random blocks of at most about ``batch_rows`` rows, and an iteration reads
        only its block's files. A centre is the running mean of all rows assigned to it so far, so its step size decays.
        """
        blocks = RandomBlocks.deal(
            points, self.batch_rows, self.max_iterations, self.seed
        )
        fitted_state = self._to_rest(
            blocks.batch, self._starts(points, cluster_counts), remember=True
        )
        reset_state = fitted_state.narrowed(
            lambda df: df.withColumns({"seen": F.lit(0.0), "at_rest": F.lit(False)})
        )
        return _select_best_start(
            self._step(points, reset_state, remember=False), points.keys
        )

    def _starts(
        self, points: Points, cluster_counts: Sequence[int]
    ) -> MaterializedTable:
        def init_centres(cells: Arrays) -> Result:
            means, weights = cells["point"], cells["weight"]
            starts = generate_distinct_starts(
                means, weights, cells["n_clusters"][0], self.n_starts, self.seed
            )
            squared_deviations = (
                (means - np.average(means, axis=0, weights=weights)) ** 2
            ).sum(axis=1) + cells["spread"]
            centres = np.concatenate(starts)
            return {
                "start": np.repeat(
                    np.arange(len(starts)), [len(start) for start in starts]
                ),
                "variance": np.full(
                    len(centres),
                    np.average(squared_deviations, weights=weights) / means.shape[1],
                ),
                "centre": centres,
            }

        candidates_per_round = (
            _CANDIDATES_PER_CENTRE * self.n_starts * max(cluster_counts)
        )
        candidates = Cells.by_distance(
            points, candidates_per_round, _SEEDING_ROUNDS, self.seed
        ).summary()
        candidates_per_fit = candidates.withColumn(
            "n_clusters", F.explode(F.lit(list(cluster_counts)))
        )
        schema = "start int, variance double, centre array<double>"
        starts = reduce_groups(
            candidates_per_fit,
            [*points.keys, "n_clusters"],
            "point_id",
            init_centres,
            schema,
        )
        return points.model(_init_state(starts), self.n_starts * sum(cluster_counts))

    def _best_at_rest(
        self, points: Points, clusters: MaterializedTable
    ) -> MaterializedTable:
        return _select_best_start(
            self._to_rest(lambda _: points, clusters, remember=False), points.keys
        )

    def _to_rest(
        self,
        get_batch: Callable[[int], Points],
        clusters: MaterializedTable,
        remember: bool,
    ) -> MaterializedTable:
        """Iterate up to ``max_iterations`` times and return the final state. Converged starts skip later passes."""
        for iteration in range(1, self.max_iterations + 1):
            clusters = self._step(get_batch(iteration), clusters, remember)
            if clusters.frame.filter("NOT at_rest").isEmpty():
                break
        return clusters

    def _step(
        self, points: Points, clusters: MaterializedTable, remember: bool
    ) -> MaterializedTable:
        """Run one pass over the points for all starts that have not converged."""
        fold = Fold(
            _compute_cluster_sums,
            _N_STATS + points.n_dims,
            partial(self._moved, remember),
            _STATE_SCHEMA,
        )
        return fold.over(points.frame, clusters, points.keys)

    def _moved(self, remember: bool, clusters: Arrays) -> Result:
        """Update the cluster state. Empty clusters keep their centre, and converged starts are left unchanged."""
        centres = clusters["mean"]
        n_seen = clusters["seen"]
        sums = clusters["sums"]
        (sizes, costs, n_reassigned), coordinate_sums = (
            sums[:, :_N_STATS].T,
            sums[:, _N_STATS:][:, : centres.shape[1]],
        )
        running_sums = coordinate_sums + centres * n_seen[:, None]
        means = np.divide(
            running_sums,
            (n_seen + sizes)[:, None],
            out=centres.copy(),
            where=sizes[:, None] > 0,
        )
        squared_shifts = ((means - centres) ** 2).sum(axis=1)
        _, start_ids = np.unique(
            clusters["n_clusters"].astype(np.int64) << 32 | clusters["start"],
            return_inverse=True,
        )

        def sum_by_start(values: np.ndarray) -> np.ndarray:
            return np.bincount(start_ids, values)[start_ids]

        is_stable = sum_by_start(
            n_reassigned
        ) <= _REASSIGNMENT_TOLERANCE * sum_by_start(sizes)
        updated = {
            "seen": n_seen + remember * sizes,
            "centre": centres,
            "mean": means,
            "n_points": sizes,
            "first_id": clusters["least"],
            "cost": sum_by_start(costs - sizes * squared_shifts).astype(np.float32),
            "at_rest": (sum_by_start(squared_shifts) < DISTANCE_EPSILON)
            | is_stable
            & (sum_by_start(squared_shifts) <= self.tolerance * clusters["variance"]),
        }
        unchanged = {
            name: clusters[name] for name in ("slot", "n_clusters", "start", "variance")
        }
        return unchanged | {
            name: np.where(clusters["at_rest"], clusters[name].T, new.T).T
            for name, new in updated.items()
        }


def assign_clusters(points: Points, centres: DataFrame | MaterializedTable) -> Points:
    """Return each point once per ``n_clusters`` of its group, labelled with the nearest centre's ``cluster_no``."""

    def assign_nearest_centre(rows: Arrays, model: Arrays) -> Result:
        fits = group_indices(model["n_clusters"])
        centre_indices = np.concatenate(
            [fit[nearest_centre(rows["point"], model["centre"][fit])] for fit in fits]
        )
        labels = {
            name: model[name][centre_indices] for name in ("n_clusters", "cluster_no")
        }
        return {SOURCE_ROW: np.tile(np.arange(len(rows)), len(fits)), **labels}

    centres = stage(centres)
    labelled_df = map_groups(
        points.frame,
        centres,
        points.keys,
        assign_nearest_centre,
        _LABELS_SCHEMA,
        points.attributes,
    )
    if not centres.is_small:
        return points.with_frame(labelled_df, "n_clusters")
    counts = centres.local_copy["n_clusters"].unique().to_pylist()
    return replace(
        points.with_frame(labelled_df, "n_clusters", n_parts=len(counts)),
        most_clusters=max(counts, default=0),
    )


def filter_complete_fits(
    centres: MaterializedTable, keys: Sequence[str]
) -> MaterializedTable:
    """Keep only the fits whose group had enough distinct points for the requested number of clusters."""
    is_complete = F.count("*").over(Window.partitionBy(*keys, "n_clusters")) == F.col(
        "n_clusters"
    )
    return centres.narrowed(
        lambda df: df.withColumn("complete", is_complete)
        .filter("complete")
        .drop("complete")
    )


def _init_state(starts: DataFrame) -> DataFrame:
    initial_state = (
        "array_repeat(0D, size(mean)) AS centre",
        "0D AS seen",
        "false AS at_rest",
    )
    initial_stats = ("0L AS n_points", "0L AS first_id", "float(0) AS cost")
    return with_slot_ids(
        starts.withColumnRenamed("centre", "mean").selectExpr(
            "*", *initial_state, *initial_stats
        )
    )


def _compute_cluster_sums(
    rows: Arrays, clusters: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partial sums and minimum point id of ``rows`` for each cluster, skipping converged starts."""
    points = rows["point"]
    sums = np.zeros((len(clusters), _N_STATS + points.shape[1]))
    min_ids = np.full(len(clusters), NO_ID)
    for indices in group_indices(clusters["n_clusters"], clusters["start"]):
        if clusters["at_rest"][indices[0]]:
            continue
        centres = clusters["mean"][indices]
        labels = nearest_centre(points, centres)
        costs = ((points - centres[labels]) ** 2).sum(axis=1)
        is_reassigned = labels != nearest_centre(points, clusters["centre"][indices])
        row_stats = np.column_stack([np.ones(len(rows)), costs, is_reassigned, points])
        sums[indices] = sums_by_label(row_stats, rows["weight"], labels, len(indices))
        min_ids[indices] = min_id_by_label(rows["point_id"], labels, len(indices))
    return sums, min_ids


def _select_best_start(
    clusters: MaterializedTable, keys: Sequence[str]
) -> MaterializedTable:
    def select_lowest_cost(fit: Arrays) -> Result:
        best_start = fit["start"][np.lexsort((fit["start"], fit["cost"]))[0]]
        size_order = np.lexsort((fit["first_id"], -fit["n_points"]))
        selected = size_order[
            ((fit["start"] == best_start) & (fit["n_points"] > 0))[size_order]
        ]
        return {
            "cluster_no": 1 + np.arange(len(selected)),
            **{name: fit[name][selected] for name in ("centre", "n_points")},
        }

    return update_model(
        clusters, [*keys, "n_clusters"], select_lowest_cost, CENTRES_SCHEMA
    )
