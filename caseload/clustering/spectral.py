"""Spectral clustering with a Gaussian (RBF) affinity, using the Nystrom approximation (Fowlkes et al., 2004).

The full affinity matrix is never materialised. Each row's affinities to a fixed number of landmarks are mapped to
features whose inner products approximate it. The first pass over the data sums the features, which gives each row's
degree. The second accumulates two landmark-by-landmark Gram matrices, which yield the eigenvectors of the whole graph.
The third assigns each row to a cluster from its own features. Matrix sizes within a task are bounded by the number of
landmarks and probes, regardless of the row count.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import pairwise_squared_distances
from caseload.clustering.group_map import SOURCE_ROW, map_groups, reduce_groups
from caseload.clustering.points import Points
from caseload.clustering.seeding import generate_distinct_starts
from caseload.clustering.summaries import (
    SEED,
    STRATUM_SIZE,
    Cells,
    assign_cluster_numbers,
)
from caseload.operators.joins import lookup_join
from caseload.operators.staging import MaterializedTable, stage

N_LANDMARKS = 256
_N_STARTS = 10
_BLOCK_ROWS = 1024

# Landmarks are added until no probe's self-affinity residual exceeds this tolerance.
_AFFINITY_TOLERANCE = 1e-5
# Jitter added to the affinity of identical points, so features stay linearly independent even for very close landmarks.
_NUGGET = 1e-6
# An isolated row has no edges and zero degree. Regularising the degree stops it from dominating an eigenvector.
_DEGREE_REGULARIZATION = 0.01
_LEAST_EIGENVALUE, _LEAST_VOLUME = 1e-13, 1e-30

_MODEL_SCHEMA = "probes array<array<double>>, weights array<long>, landmarks array<array<double>>, basis array<double>"


def spectral(
    points: Points,
    cluster_counts: Sequence[int],
    gamma: float = 1.0,
    n_landmarks: int = N_LANDMARKS,
) -> Points:
    """Find clusters with a low normalised cut, where rows at distance d have affinity exp(-gamma * d^2).

    Candidate clusterings come from k-means on the leading eigenvectors and are refined on all eigenvectors; the one
    with the lowest cut is selected. Both steps run on probes: sampled points, including outliers, each weighted by the
    rows it represents. Returns each point once per ``n_clusters``, with ``cluster_no`` from 1 by descending size.
    """
    points, keys, counts = points.stored(), points.keys, list(cluster_counts)
    probes = Cells.by_distance(points, STRATUM_SIZE // 2, 2, SEED).summary(
        place="min_by(point, point_id != cell)"
    )
    select_landmarks = partial(
        _landmarks, gamma=gamma, at_least=max(counts), at_most=max(n_landmarks, *counts)
    )
    model = stage(
        reduce_groups(probes, keys, "point_id", select_landmarks, _MODEL_SCHEMA)
    )
    model = _with_group_sums(
        points, model, gamma, "affinity_sums", _AffinityGraph.affinity_terms
    )
    model = _with_group_sums(
        points, model, gamma, "gram_sums", _AffinityGraph.gram_terms
    )

    def fit_rules(group: Arrays) -> Result:
        graph = _AffinityGraph(group, gamma)
        rules = [graph.best_rule(count) for count in counts]
        rule_counts = np.repeat(counts, [len(rule) for rule in rules])
        return {"rules": np.vstack(rules)[None], "rule_counts": rule_counts[None]}

    def predict_labels(rows: Arrays, group: Arrays) -> Result:
        scores = _decision_scores(
            _AffinityGraph(group, gamma).positions(rows["point"]), group["rules"][0]
        )
        labels = [
            scores[:, group["rule_counts"][0] == count].argmin(axis=1)
            for count in counts
        ]
        source_indices = np.tile(np.arange(len(rows)), len(counts))
        return {
            SOURCE_ROW: source_indices,
            "n_clusters": np.repeat(counts, len(rows)),
            "label": np.concatenate(labels),
        }

    schema = "rules array<array<double>>, rule_counts array<int>"
    passthrough_columns = ["landmarks", "basis", "affinity_sums"]
    rules = reduce_groups(
        model.frame, keys, keys[0], fit_rules, schema, passthrough_columns
    )
    predictions_df = map_groups(
        points.frame,
        rules,
        keys,
        predict_labels,
        "n_clusters int, label int",
        points.attributes,
        n_landmarks,
    )
    labelled = points.with_frame(predictions_df, "n_clusters").stored()
    numbered_df = lookup_join(
        labelled.frame,
        assign_cluster_numbers(labelled, "label"),
        [*labelled.keys, "label"],
    )
    return labelled.with_frame(numbered_df.drop("label", "n_points"))


class _AffinityGraph:
    """A group's approximate affinity graph, built from whichever columns its single model row has so far."""

    def __init__(self, group: Arrays, gamma: float):
        self._group, self._gamma = group, gamma
        self._landmarks = group["landmarks"][0]
        self._basis = group["basis"].reshape(len(self._landmarks), -1)

    def affinity_terms(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return these rows' contribution to each landmark's degree."""
        return weights @ _rbf_affinities(points, self._landmarks, self._gamma)

    def gram_terms(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return these rows' contribution to the Gram matrices scaled by 1/degree and 1/degree^2, as upper triangles."""
        features, degrees = self._features(points)
        grams = [
            (features.T * (weights / degrees**power)) @ features for power in (1, 2)
        ]
        return np.concatenate([gram[np.triu_indices_from(gram)] for gram in grams])

    def positions(self, points: np.ndarray) -> np.ndarray:
        """Return degree-normalised features. Each random-walk eigenvector of the graph is a linear function of these."""
        features, degrees = self._features(points)
        return features / degrees[:, None]

    @cached_property
    def eigenvectors(self) -> np.ndarray:
        """Eigenvector coefficients by descending eigenvalue, from Rayleigh-Ritz on the graph without self-loops."""
        gram, self_loops = np.zeros((2, *self._basis.shape))
        upper_indices = np.triu_indices_from(gram)
        for matrix, triangle in zip(
            (gram, self_loops), self._group["gram_sums"].reshape(2, -1)
        ):
            matrix[upper_indices] = matrix.T[upper_indices] = triangle
        eigenvalues, axes = np.linalg.eigh(gram)
        axes /= np.sqrt(np.maximum(eigenvalues, _LEAST_EIGENVALUE))
        self_loop_shares, rotation = np.linalg.eigh(axes.T @ self_loops @ axes)
        self_loop_shares = self_loop_shares.clip(0, 1)
        scale = (
            1 - self_loop_shares + _DEGREE_REGULARIZATION * self_loop_shares
        ) ** -0.5
        affinities = (rotation.T * np.minimum(eigenvalues, 1)) @ rotation - np.diag(
            self_loop_shares
        )
        return (
            axes
            @ (rotation * scale)
            @ np.linalg.eigh(affinities * np.outer(scale, scale))[1][:, ::-1]
        )

    def best_rule(self, count: int) -> np.ndarray:
        """Return one coefficient row per cluster. A position is assigned to the argmin of its ``_decision_scores``."""
        (positions, degrees, _), weights = self._probes, self._group["weights"][
            0
        ].astype(float)
        leading_eigenvectors = self.eigenvectors[:, :count] * np.sqrt(weights @ degrees)
        starts = generate_distinct_starts(
            positions @ leading_eigenvectors, weights, count, _N_STARTS, SEED
        )
        scored_rules = [
            self._improved(_build_nearest_centre_rule(centres, leading_eigenvectors))
            for centres in starts
        ]
        return min(
            scored_rules, key=lambda scored_rule: (-len(scored_rule[1]), scored_rule[0])
        )[1]

    def _features(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's features and degree. The self-loop keeps the degree at least 1, even far from landmarks."""
        features = _rbf_affinities(points, self._landmarks, self._gamma) @ self._basis
        return features, np.maximum(
            features @ (self._group["affinity_sums"][0] @ self._basis), 1
        )

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The probes' positions, their degrees, and the summed affinities between the rows they represent."""
        probe_points = self._group["probes"][0]
        weights = self._group["weights"][0].astype(float)
        features, degrees = self._features(probe_points)
        affinities = np.exp(
            -self._gamma * pairwise_squared_distances(probe_points, probe_points)
        ) * np.outer(weights, weights) - np.diag(weights)
        return features / degrees[:, None], degrees, affinities

    def _improved(self, rule: np.ndarray) -> tuple[float, np.ndarray]:
        """Refine a rule by weighted kernel k-means (Dhillon, Guan and Kulis, 2004) and return the cut and rule."""
        positions, degrees, affinities = self._probes
        volumes = degrees * self._group["weights"][0]
        best = (np.inf, rule)
        while (
            (
                membership := np.eye(len(rule))[
                    _decision_scores(positions, rule).argmin(axis=1)
                ]
            )
            .any(axis=0)
            .all()
        ):
            cluster_affinities = membership.T @ affinities @ membership
            cut = (
                1
                - cluster_affinities.diagonal()
                / np.maximum(cluster_affinities.sum(axis=1), _LEAST_VOLUME)
            ).sum()
            if cut >= best[0]:
                break
            best = (cut, rule)
            centres = (
                (membership.T * volumes) @ positions / (volumes @ membership)[:, None]
            )
            rule = _build_nearest_centre_rule(centres, np.eye(positions.shape[1]))
        return best


def _rbf_affinities(
    points: np.ndarray, other_points: np.ndarray, gamma: float
) -> np.ndarray:
    sq_distances = pairwise_squared_distances(points, other_points)
    return np.exp(-gamma * sq_distances) + _NUGGET * (sq_distances == 0)


def _build_nearest_centre_rule(centres: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Build the linear decision rule that selects the nearest centre, for centres expressed in the basis ``axes``."""
    return np.column_stack([(centres**2).sum(axis=1), -2 * centres @ axes.T])


def _decision_scores(positions: np.ndarray, rule: np.ndarray) -> np.ndarray:
    return rule[:, 0] + positions @ rule[:, 1:].T


def _landmarks(probes: Arrays, gamma: float, at_least: int, at_most: int) -> Result:
    """Select landmarks by pivoted Cholesky, taking the probe with the largest weighted residual at each step."""
    probe_points = probes["place"]
    weights = probes["weight"]
    factor = np.zeros((len(probe_points), at_most))
    residuals = np.full(len(probe_points), 1 + _NUGGET)
    pivots = []
    for rank in range(at_most):
        weighted_residuals = np.where(
            residuals > (_NUGGET / 2 if rank < at_least else _AFFINITY_TOLERANCE),
            residuals * weights,
            0,
        )
        if not weighted_residuals.any():
            break
        pivots.append(pivot := weighted_residuals.argmax())
        column = (
            _rbf_affinities(probe_points, probe_points[[pivot]], gamma)[:, 0]
            - factor @ factor[pivot]
        )
        factor[:, rank] = column / np.sqrt(residuals[pivot])
        residuals -= factor[:, rank] ** 2
    basis = np.linalg.inv(factor[pivots, : len(pivots)]).T
    model = {
        "probes": probe_points,
        "weights": weights,
        "landmarks": probe_points[pivots],
        "basis": basis.ravel(),
    }
    return {name: values[None] for name, values in model.items()}


def _with_group_sums(
    points: Points,
    model: MaterializedTable,
    gamma: float,
    output_col: str,
    compute_terms: Callable[..., np.ndarray],
) -> MaterializedTable:
    """Sum ``compute_terms`` over each group's points in one pass and add the result to its model row as an array."""

    def compute_partial_sums(rows: Arrays, group: Arrays) -> Result:
        graph = _AffinityGraph(group, gamma)
        blocks = (
            rows.part(start, start + _BLOCK_ROWS)
            for start in range(0, len(rows), _BLOCK_ROWS)
        )
        total = sum(
            compute_terms(graph, block["point"], block["weight"]) for block in blocks
        )
        return {"entry": np.arange(len(total)), "value": total}

    partial_sums_df = map_groups(
        points.frame,
        model,
        points.keys,
        compute_partial_sums,
        "entry int, value double",
        width=1,
    )
    totals_df = partial_sums_df.groupBy(*points.keys, "entry").agg(
        F.sum("value").alias("value")
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("entry", "value")))["value"]
    return stage(
        lookup_join(
            totals_df.groupBy(*points.keys).agg(ordered_values.alias(output_col)),
            model,
            points.keys,
            "inner",
        )
    )
