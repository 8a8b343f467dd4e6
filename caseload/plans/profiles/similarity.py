"""Patient similarity jobs: nearest centroids, nearest neighbours and silhouette scores by main product."""

from pyspark.sql import DataFrame, SparkSession

from caseload.clustering.group_centres import GroupCentres
from caseload.clustering.neighbours import (
    find_nearest_neighbours,
    build_symmetric_graph,
)
from caseload.clustering.pca import fit_components
from caseload.clustering.points import filter_complete_rows
from caseload.clustering.quality import compute_group_silhouettes
from caseload.operators.scaling import min_max_scale
from caseload.plans.profiles.definitions import (
    FEATURES,
    build_patient_population,
    read_profiles,
)

# In the 20-dimensional search, the k-th neighbour found may be up to this much further away than the true k-th.
ANN_SEARCH_TOLERANCE = 0.25


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to the nearest main product centroid, and report how close the match is."""
    profiles_df = read_profiles(spark, data_dir).select(
        "patient_id", "main_prod", *FEATURES
    )
    assignments_df = GroupCentres.fit(profiles_df, FEATURES, "main_prod").place(
        profiles_df
    )
    return assignments_df.withColumnRenamed("nearest_group", "nearest_prod")


def neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an undirected graph of each patient's exact 20 nearest neighbours on three whitened components."""
    population = build_patient_population(read_profiles(spark, data_dir))
    projection = fit_components(population.rows_as_points()).projection(3, whiten=True)
    neighbours_df = find_nearest_neighbours(
        projection.scores(population.rows, "features"),
        projection.n_dims,
        mark_mutual=True,
    )
    return build_symmetric_graph(neighbours_df).withColumnsRenamed(
        {"id_a": "patient_a", "id_b": "patient_b"}
    )


def neighbour_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's 20 approximate nearest neighbours over all scaled features, with near-perfect recall."""
    population = build_patient_population(
        min_max_scale(
            filter_complete_rows(read_profiles(spark, data_dir), FEATURES), FEATURES
        )
    )
    points_df = population.rows.withColumnRenamed("features", "point")
    return find_nearest_neighbours(
        points_df, len(FEATURES), leeway=ANN_SEARCH_TOLERANCE
    ).withColumnRenamed("row_id", "patient_id")


def silhouette_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely approximate each patient's Euclidean silhouette score, using main product as the cluster label."""
    return _compute_product_silhouettes(spark, data_dir, "euclidean")


def silhouette_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's exact Manhattan silhouette score, using main product as the cluster label."""
    return _compute_product_silhouettes(spark, data_dir, "manhattan")


def silhouette_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's exact cosine silhouette score, using main product as the cluster label."""
    return _compute_product_silhouettes(spark, data_dir, "cosine")


def _compute_product_silhouettes(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    return compute_group_silhouettes(
        read_profiles(spark, data_dir), "patient_id", FEATURES, "main_prod", metric
    )
