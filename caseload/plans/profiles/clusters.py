"""Patient clustering jobs for each supported algorithm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.clustering.hierarchy import average_linkage, birch, ward
from caseload.clustering.kmeans import KMeans
from caseload.clustering.mean_shift import mean_shift
from caseload.clustering.model import ClusterModel
from caseload.clustering.pca import Projection, fit_components
from caseload.clustering.points import Points, Population
from caseload.clustering.search import compare_algorithms
from caseload.clustering.spectral import spectral
from caseload.plans.profiles.definitions import (
    FEATURES,
    alias_category,
    vector_to_columns,
    in_modelling_years,
    patient_id,
    build_patient_population,
    read_profiles,
)
from caseload.sources.datasets import DatasetStore

N_COMPONENTS = 3
N_CLUSTERS = 5
WARD_CLUSTER_COUNTS = range(3, 7)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five k-means clusters fitted on whitened PCA scores."""
    population = build_patient_population(read_profiles(spark, data_dir))
    return (
        ClusterModel.fit(population, N_COMPONENTS, N_CLUSTERS)
        .predict(population)
        .select(patient_id(), "cluster_no")
    )


def kmeans_centres_original_units(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the five k-means centroids in original feature units; save the labelled rows as ``clustered_profiles``."""
    profiles_df = read_profiles(spark, data_dir)
    model = ClusterModel.fit(
        build_patient_population(profiles_df), N_COMPONENTS, N_CLUSTERS
    )
    clustered_df = model.predict(
        build_patient_population(profiles_df, keep=profiles_df.columns)
    ).select(*profiles_df.columns, "cluster_no")
    DatasetStore.at(spark, out_dir).save("clustered_profiles", clustered_df)
    centroids_df = model.centres_in_original_units(FEATURES)
    return centroids_df.select(
        "cluster_no", "feature", "n_points", "centre_value", "centre_scaled"
    )


def cluster_fit_and_score_new_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a ``model`` on the modelling years, then reload it to predict clusters for all years."""
    profiles_df = read_profiles(spark, data_dir).withColumn(
        "is_training", in_modelling_years()
    )
    store = DatasetStore.at(spark, out_dir).section("model")
    ClusterModel.fit(
        build_patient_population(profiles_df.filter("is_training")),
        N_COMPONENTS,
        N_CLUSTERS,
    ).save(store)
    predictions_df = ClusterModel.load(store).predict(
        build_patient_population(profiles_df, keep=["is_training"])
    )
    return predictions_df.select(
        patient_id(),
        "is_training",
        *vector_to_columns("point", "pc1", "pc2", "pc3"),
        "cluster_no"
    )


def minibatch_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five clusters using mini-batch k-means."""
    population = build_patient_population(read_profiles(spark, data_dir))
    projection = _fit_whitening_projection(population)
    centroids = KMeans().fit_mini_batches(
        projection.points(population.points), [N_CLUSTERS]
    )
    return (
        ClusterModel(projection, centroids)
        .predict(population)
        .select(patient_id(), "cluster_no")
    )


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five clusters using spectral clustering."""
    population = build_patient_population(read_profiles(spark, data_dir))
    labelled_points = spectral(_compute_whitened_points(population), [N_CLUSTERS])
    return population.rows_with(labelled_points.frame, "cluster_no").select(
        patient_id(), "cluster_no"
    )


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients with Ward linkage, and return their labels for dendrogram cuts at three to six clusters."""
    population = build_patient_population(read_profiles(spark, data_dir))
    points = _compute_whitened_points(population)
    max_clusters = points.frame.limit(max(WARD_CLUSTER_COUNTS)).count()
    labelled_df = ward(points, WARD_CLUSTER_COUNTS).frame.filter(
        F.col("n_clusters") <= max_clusters
    )
    cuts_df = labelled_df.groupBy("point_id").agg(
        F.collect_list(F.struct("n_clusters", "cluster_no")).alias("cuts")
    )
    return population.rows_with(cuts_df, "cuts").select(patient_id(), F.inline("cuts"))


def average_linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge neighbouring patients into five clusters using average linkage and Manhattan distance."""
    population = build_patient_population(read_profiles(spark, data_dir))
    labelled_points = average_linkage(
        _compute_whitened_points(population), [N_CLUSTERS]
    )
    return population.rows_with(labelled_points.frame, "cluster_no").select(
        patient_id(), "cluster_no"
    )


def birch_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to a BIRCH subcluster and to one of the five clusters merged from those subclusters."""
    population = build_patient_population(read_profiles(spark, data_dir))
    label_cols = ("subcluster_no", "cluster_no")
    labelled_points = birch(_compute_whitened_points(population), [N_CLUSTERS])
    return population.rows_with(labelled_points.frame, *label_cols).select(
        patient_id(), *label_cols
    )


def mean_shift_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean shift modes per main product, and save each patient's nearest mode as ``patient_modes``."""
    population = build_patient_population(read_profiles(spark, data_dir), "main_prod")
    projection = fit_components(
        population.points, min_rows=len(FEATURES) + 1
    ).projection(2, whiten=False)
    modes_df, labelled_points = mean_shift(projection.points(population.points))
    assignments_df = population.rows_with(labelled_points.frame, "cluster_no")
    DatasetStore.at(spark, out_dir).save(
        "patient_modes",
        assignments_df.select(patient_id(), alias_category("main_prod"), "cluster_no"),
    )
    coordinate_cols = vector_to_columns("centre", "mode_x", "mode_y")
    return modes_df.select(
        alias_category("main_prod"),
        "cluster_no",
        "bandwidth",
        *coordinate_cols,
        "n_points"
    )


def clustering_algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silhouette scores and cluster sizes across all seven algorithms, each targeting five clusters."""
    points = _compute_whitened_points(
        build_patient_population(read_profiles(spark, data_dir))
    )
    return compare_algorithms(points, N_CLUSTERS).select(
        "algorithm",
        F.size("cluster_sizes").alias("n_clusters"),
        "cluster_sizes",
        "silhouette_avg",
        "miss_classified_share",
        "worst_assignment",
    )


def _fit_whitening_projection(population: Population) -> Projection:
    return fit_components(population.points).projection(N_COMPONENTS, whiten=True)


def _compute_whitened_points(population: Population) -> Points:
    return _fit_whitening_projection(population).points(population.points)
