"""Silhouette-based quality metrics for clusterings and known groupings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.points import (
    CATEGORY,
    Points,
    Population,
    filter_complete_rows,
)
from caseload.clustering.silhouette import mean_silhouette, silhouettes
from caseload.clustering.summaries import COARSE
from caseload.operators.joins import join_group_stats
from caseload.operators.scaling import min_max_scale
from caseload.operators.staging import checkpoint, spread


def score_clusterings(labelled_points: Points, metric: str = "euclidean") -> DataFrame:
    """Return ``n_rows``, ``cluster_sizes`` (descending) and ``silhouette_avg`` for each clustering.

    ``miss_classified_share`` is the fraction of rows with a negative silhouette, and ``worst_assignment`` their mean.
    """
    weight = F.col("weight")
    silhouette = F.col("silhouette")
    cluster_stats = (
        silhouettes(labelled_points.stored(), metric, COARSE)
        .groupBy(*labelled_points.keys, "cluster_no")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * silhouette).alias("total"),
            F.sum(F.when(silhouette < 0, weight)).alias("misplaced"),
            F.sum(F.when(silhouette < 0, weight * silhouette)).alias("misplaced_total"),
        )
    )
    return cluster_stats.groupBy(*labelled_points.keys).agg(
        F.sum("size").alias("n_rows"),
        F.sort_array(F.collect_list("size"), asc=False).alias("cluster_sizes"),
        (F.sum("total") / F.sum("size")).alias("silhouette_avg"),
        (F.zeroifnull(F.sum("misplaced")) / F.sum("size")).alias(
            "miss_classified_share"
        ),
        (F.sum("misplaced_total") / F.sum("misplaced")).alias("worst_assignment"),
    )


def compute_cluster_validity(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each cluster's min and max ``silhouette``, with its clustering's ``silhouette_avg`` and ``is_valid``.

    A clustering is valid if no silhouette is negative and every cluster has one above the mean.
    """
    cluster_stats = scores.groupBy(*keys, "cluster_no").agg(
        F.min("silhouette").alias("silhouette_min"),
        F.max("silhouette").alias("silhouette_max"),
        mean_silhouette().alias("silhouette"),
        F.sum("weight").alias("weight"),
    )
    clustering_window = Window.partitionBy(*keys)
    weighted_mean = F.sum(F.col("weight") * F.col("silhouette")).over(
        clustering_window
    ) / F.sum("weight").over(clustering_window)
    is_cluster_valid = (F.col("silhouette_min") >= 0) & (
        F.col("silhouette_max") > F.col("silhouette_avg")
    )
    return (
        cluster_stats.withColumn("silhouette_avg", weighted_mean)
        .withColumn("is_valid", F.bool_and(is_cluster_valid).over(clustering_window))
        .drop("silhouette", "weight")
    )


def compute_group_silhouettes(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    group_column: str,
    metric: str,
) -> DataFrame:
    """Return each complete row's silhouette for its known group on min-max scaled features, plus the overall mean."""
    scaled = min_max_scale(
        filter_complete_rows(df, [group_column, *features]), features
    )
    population = Population.of(scaled, id_column, features, by=group_column)
    # After deduplicating points within each group, treat the groups as the clusters of a single clustering.
    points = spread(population.points.frame, "point_id")
    labelled_points = points.withColumns(
        {"cluster_no": F.col(CATEGORY), CATEGORY: F.lit(group_column)}
    )
    scores = checkpoint(
        silhouettes(population.points.with_frame(labelled_points).stored(), metric)
    )
    row_scores = population.rows_with(scores, "silhouette").select(
        F.col("row_id").alias(id_column),
        F.col(CATEGORY).alias(group_column),
        "silhouette",
    )
    return join_group_stats(
        row_scores, scores.agg(mean_silhouette().alias("silhouette_avg")), []
    )
