"""Registry of clustering algorithms with a common interface."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from caseload.clustering.hierarchy import average_linkage, birch, ward
from caseload.clustering.kmeans import KMeans, assign_clusters
from caseload.clustering.mean_shift import mean_shift
from caseload.clustering.points import Points
from caseload.clustering.spectral import spectral
from caseload.clustering.summaries import Cells
from caseload.operators.staging import MaterializedTable, stage


class ClusteringResult(NamedTuple):
    """Points labelled with ``cluster_no`` for each ``n_clusters``, plus the centres for centroid-based algorithms."""

    labelled: Points
    centres: MaterializedTable | None = None

    def markers(self) -> MaterializedTable:
        """Return each cluster's ``n_points`` and ``centre``, using the mean if the algorithm has no centres."""
        if self.centres is not None:
            return self.centres
        means = Cells(
            self.labelled.with_frame(
                self.labelled.frame.withColumnRenamed("cluster_no", "cell")
            )
        ).summary()
        output_exprs = ("cell AS cluster_no", "point AS centre", "weight AS n_points")
        return stage(means.selectExpr(*self.labelled.keys, *output_exprs))


Algorithm = Callable[[Points, Sequence[int]], ClusteringResult]


def get_algorithm(name: str) -> Algorithm:
    """Return the named algorithm as a function of points and cluster counts."""
    if name not in ALGORITHMS:
        raise ValueError(
            f"Unknown clustering algorithm {name!r}; choose from {', '.join(ALGORITHMS)}."
        )
    return ALGORITHMS[name]


def _centroid_algorithm(
    fit: Callable[[Points, Sequence[int]], MaterializedTable],
) -> Algorithm:
    def run(points: Points, cluster_counts: Sequence[int]) -> ClusteringResult:
        centres = fit(points, cluster_counts)
        return ClusteringResult(assign_clusters(points, centres), centres)

    return run


def _label_algorithm(
    fit_predict: Callable[[Points, Sequence[int]], Points],
) -> Algorithm:
    def run(points: Points, cluster_counts: Sequence[int]) -> ClusteringResult:
        labelled = fit_predict(points, cluster_counts)
        return ClusteringResult(
            labelled.with_frame(labelled.frame.drop("subcluster_no"))
        )

    return run


def _run_mean_shift(points: Points, cluster_counts: Sequence[int]) -> ClusteringResult:
    """Run mean shift. It determines the number of clusters itself, so every requested count gets the same labels."""
    labelled = mean_shift(points).labelled.frame.withColumn(
        "n_clusters", F.explode(F.lit(list(cluster_counts)))
    )
    return ClusteringResult(points.with_frame(labelled, "n_clusters"))


ALGORITHMS: dict[str, Algorithm] = {
    "KMeans": _centroid_algorithm(KMeans().fit),
    "MiniBatchKMeans": _centroid_algorithm(KMeans().fit_mini_batches),
    "MeanShift": _run_mean_shift,
    "Spectral": _label_algorithm(spectral),
    "Ward": _label_algorithm(ward),
    "Agglomerative": _label_algorithm(average_linkage),
    "Birch": _label_algorithm(birch),
}
