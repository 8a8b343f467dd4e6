"""Model selection for the number of components, the number of clusters and the clustering algorithm."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.algorithms import ALGORITHMS, get_algorithm
from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.folds import update_model, join_group_rows
from caseload.clustering.kmeans import CENTRES_SCHEMA, KMeans, assign_clusters
from caseload.clustering.model import ClusterModel
from caseload.clustering.pca import min_components, fit_components
from caseload.clustering.points import CATEGORY, Points, Population
from caseload.clustering.quality import compute_cluster_validity, score_clusterings
from caseload.clustering.silhouette import silhouettes
from caseload.clustering.summaries import COARSE
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_with_source, union_all
from caseload.operators.staging import checkpoint, stage
from caseload.session import run_concurrently

_FALLBACK_COMPONENTS = 2
_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class GridSearch:
    """Grid search over increasing cluster counts for each category and number of components.

    A clustering is flagged ``kept`` if the fraction of rows with a negative silhouette is at most
    ``max_misplaced``. Each search stops at the first clustering that fails this check, or when there are too
    few distinct points. A category must have more than ``cluster_counts.stop`` rows.
    """

    component_counts: range = range(2, 10)
    cluster_counts: range = range(3, 20)
    algorithm: str = "KMeans"
    metric: str = "euclidean"
    whiten: bool = False
    max_misplaced: float = 0.001

    def run(self, population: Population) -> DataFrame:
        """Return one row per evaluated clustering, with ``score_clusterings`` metrics and, for k-means, ``centres``.

        All searches run together in batches of cluster counts, and those that have stopped are excluded from
        later batches. Principal components are nested, so one projection is reused for every component count.
        """
        components = fit_components(
            population.points, min_rows=self.cluster_counts.stop + 1
        )
        points = components.projection(max(self.component_counts), self.whiten).points(
            population.points
        )
        truncated_df = points.frame.withColumn(
            "n_comps", F.explode(F.lit(list(self.component_counts)))
        )
        truncated_df = truncated_df.withColumn(
            "point", F.slice("point", 1, F.col("n_comps"))
        )
        grid_points = points.with_frame(
            truncated_df, "n_comps", n_parts=len(self.component_counts)
        )

        active_points, score_dfs = grid_points, []
        for counts in _batch_cluster_counts(self.cluster_counts):
            batch_scores = stage(
                self._try(active_points, counts),
                n_open=f"count_if(kept AND n_clusters = {counts[-1]})",
            )
            score_dfs.append(batch_scores.frame)
            if not batch_scores.observed["n_open"]:
                break
            kept_counts_df = batch_scores.unsplit.frame.groupBy(*grid_points.keys).agg(
                F.count_if("kept").alias("n_kept")
            )
            active_groups = stage(kept_counts_df.filter(F.col("n_kept") == len(counts)))
            if active_groups.n_rows == 0:
                break
            active_points = grid_points.with_frame(
                lookup_join(
                    active_points.frame, active_groups, grid_points.keys, "left_semi"
                )
            ).stored()

        preceding_window = (
            Window.partitionBy(*grid_points.keys)
            .orderBy("n_clusters")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        has_prior_failure = F.count_if(~F.col("kept")).over(preceding_window) > 0
        return (
            union_all(score_dfs)
            .withColumn("surplus", has_prior_failure)
            .filter("NOT surplus")
            .drop("surplus")
        )

    def _try(self, points: Points, counts: Sequence[int]) -> DataFrame:
        labelled, centres = get_algorithm(self.algorithm)(points, counts)
        scores_df = score_clusterings(labelled, self.metric).filter(
            F.size("cluster_sizes") >= F.col("n_clusters")
        )
        if centres is not None:
            sorted_centres = F.sort_array(
                F.collect_list(F.struct("cluster_no", "centre"))
            )["centre"]
            centre_arrays = centres.unsplit.narrowed(
                lambda df: df.groupBy(*labelled.keys).agg(
                    sorted_centres.alias("centres")
                )
            )
            scores_df = lookup_join(scores_df, centre_arrays, labelled.keys, "inner")
        return scores_df.withColumn(
            "kept", F.col("miss_classified_share") <= self.max_misplaced
        )


class ModelSelectionResult(NamedTuple):
    """The selected model, its ``n_comps`` and ``n_clusters`` per category, and the supporting scree data and scores."""

    model: ClusterModel
    choices: DataFrame
    scree: DataFrame
    scores: DataFrame


def select_model(
    population: Population, cluster_counts: Sequence[int] = range(3, 10)
) -> ModelSelectionResult:
    """Select each category's component count by scree analysis and its k-means cluster count by mean silhouette.

    A category must have more rows than features.
    """
    components = fit_components(population.points, min_rows=population.n_features + 1)
    projection = components.projection(
        F.coalesce(min_components(), F.lit(_FALLBACK_COMPONENTS)), whiten=True
    )
    points = projection.points(population.points)
    centres = KMeans().fit(points, cluster_counts)
    labelled = assign_clusters(points, centres)
    scores = labelled.model(score_clusterings(labelled), max(cluster_counts))

    scored_centres = join_group_rows(centres, scores, labelled.keys)
    model = ClusterModel(
        projection,
        update_model(
            scored_centres,
            [CATEGORY],
            _select_best_fit,
            f"n_clusters int, {CENTRES_SCHEMA}",
            "cluster_no",
        ),
    )
    choices_df = model.steps.frame.filter("cluster_no = 1").select(
        CATEGORY, "n_comps", "n_clusters"
    )
    return ModelSelectionResult(model, choices_df, components.scree(), scores.frame)


def compare_algorithms(
    points: Points, n_clusters: int, names: Sequence[str] = tuple(ALGORITHMS)
) -> DataFrame:
    """Return ``score_clusterings`` metrics per ``algorithm`` on the same points. Names are validated before any runs."""
    algorithms = {name: get_algorithm(name) for name in names}

    def score_algorithm(name: str) -> DataFrame:
        return checkpoint(
            score_clusterings(algorithms[name](points, [n_clusters]).labelled)
        )

    score_dfs = run_concurrently(
        points.frame.sparkSession,
        [partial(score_algorithm, name) for name in algorithms],
    )
    return union_with_source(dict(zip(algorithms, score_dfs)), "algorithm")


class ClusteringSelection(NamedTuple):
    """Each point's ``cluster_no`` and ``silhouette`` in every clustering, plus one row of scores per clustering."""

    scored: DataFrame
    scores: DataFrame


def select_clustering(
    points: Points, names: Sequence[str], cluster_counts: Sequence[int]
) -> ClusteringSelection:
    """Run each ``algorithm`` with each cluster count and keep the results with the requested number of clusters.

    ``is_best`` flags one clustering per group, ranking by validity first and then by highest ``silhouette_avg``.
    """
    algorithms = {name: get_algorithm(name) for name in names}

    def run_algorithm(name: str) -> DataFrame:
        return algorithms[name](points, cluster_counts).labelled.stored().frame

    labelled_dfs = run_concurrently(
        points.frame.sparkSession, [partial(run_algorithm, name) for name in algorithms]
    )
    labelled = points.with_frame(
        union_with_source(dict(zip(algorithms, labelled_dfs)), "algorithm"),
        "algorithm",
        "n_clusters",
    )
    silhouettes_df = checkpoint(silhouettes(labelled, tolerance=COARSE))
    max_cluster_no = F.max("cluster_no").over(Window.partitionBy(*labelled.keys))
    validity_df = compute_cluster_validity(silhouettes_df, labelled.keys).withColumn(
        "last", max_cluster_no
    )
    scores_df = validity_df.filter("cluster_no = 1 AND last = n_clusters").select(
        *labelled.keys, "silhouette_avg", "is_valid"
    )
    rank_order = [
        F.desc("is_valid"),
        F.desc("silhouette_avg"),
        "n_clusters",
        "algorithm",
    ]
    is_best = (
        F.row_number().over(Window.partitionBy(*points.keys).orderBy(*rank_order)) == 1
    )
    return ClusteringSelection(
        silhouettes_df, checkpoint(scores_df.withColumn("is_best", is_best))
    )


def _select_best_fit(centres: Arrays) -> Result:
    """Return the centres with the highest mean silhouette and their count. Ties go to the lowest cluster count."""
    counts = centres["n_clusters"]
    best_indices = np.flatnonzero(
        counts == counts[np.lexsort((counts, -centres["silhouette_avg"]))[0]]
    )
    best_centres = {
        name: centres[name][best_indices]
        for name in ("cluster_no", "centre", "n_points")
    }
    return {"n_clusters": np.full(len(best_indices), len(best_indices)), **best_centres}


def _batch_cluster_counts(counts: range) -> Iterator[range]:
    """Yield exponentially growing batches of counts, since most searches stop early and the few left are cheap."""
    batch_size = 1
    while counts:
        yield counts[:batch_size]
        counts = counts[batch_size:]
        batch_size = _BATCH_GROWTH_FACTOR * batch_size
