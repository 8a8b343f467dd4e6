"""Cluster analysis per category: model selection, validation, plot data and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.clustering.algorithms import get_algorithm
from caseload.clustering.kmeans import filter_complete_fits
from caseload.clustering.model import ClusterModel
from caseload.clustering.pca import fit_components
from caseload.clustering.points import CATEGORY, Points, Population
from caseload.clustering.quality import compute_cluster_validity
from caseload.clustering.report import build_cluster_report, pivot_cluster_report
from caseload.clustering.search import GridSearch, select_clustering, select_model
from caseload.clustering.silhouette import silhouettes
from caseload.clustering.summaries import COARSE
from caseload.operators.distributions import box_plot_stats
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.reshape import union_with_source
from caseload.operators.staging import checkpoint, stage
from caseload.plans.profiles.definitions import (
    REPORT_METRICS,
    alias_category,
    vector_to_columns,
    patient_id,
    build_patient_population,
    read_profiles,
)
from caseload.sources.datasets import DatasetStore

CLUSTER_COUNTS_2D = range(3, 7)
N_MAP_CLUSTERS = 3
CANDIDATE_ALGORITHMS = ("KMeans", "Ward", "Spectral")
_MIN_ROWS_2D = 7
_MIN_ROWS_3D = 10


def cluster_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full cluster analysis for each programme type, and return each patient's cluster assignment.

    Saves the following under ``study``: ``scree``, ``silhouettes`` (for all candidate counts), ``model``,
    ``labelled_patients`` and ``report`` (one column per cluster).
    """
    profiles_df = read_profiles(spark, data_dir)
    store = DatasetStore.at(spark, out_dir).section("study")
    selection = select_model(build_patient_population(profiles_df, "program_type"))
    selection.model.save(store.section("model"))

    predictions_df = selection.model.predict(
        build_patient_population(profiles_df, "program_type", keep=profiles_df.columns),
        "n_comps",
        "n_clusters",
    )
    prediction_cols = ("n_comps", "n_clusters", "cluster_no")
    labelled_df = predictions_df.select(*profiles_df.columns, *prediction_cols)
    saved_dfs = store.save_all(
        {
            "scree": selection.scree,
            "silhouettes": selection.scores,
            "labelled_patients": labelled_df,
        }
    )

    report_df = build_cluster_report(
        saved_dfs["labelled_patients"],
        "cluster_no",
        REPORT_METRICS,
        by=["program_type"],
    )
    store.save("report", pivot_cluster_report(report_df, by=["program_type"]))
    return saved_dfs["labelled_patients"].select(
        "patient_id", "program_type", *prediction_cols
    )


def cluster_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algorithms: Sequence[str] = ("KMeans",),
) -> DataFrame:
    """Grid search component and cluster counts per programme type; save accepted candidates as ``cluster_scores``.

    The result includes an ``algorithm`` column only when multiple algorithms are given.
    """
    category_col = "program_type"
    population = build_patient_population(read_profiles(spark, data_dir), category_col)
    candidates_df = union_with_source(
        {name: GridSearch(algorithm=name).run(population) for name in algorithms},
        "algorithm",
    )
    score_cols = ("silhouette_avg", "miss_classified_share", "worst_assignment")
    metadata_cols = {"topic": F.lit(category_col), "metric": F.lit(GridSearch.metric)}
    accepted_df = (
        candidates_df.filter("kept")
        .select(CATEGORY, "n_comps", "n_clusters", *score_cols, "algorithm")
        .withColumns(metadata_cols)
    )
    DatasetStore.at(spark, out_dir).save("cluster_scores", accepted_df)
    algorithm_cols = ["algorithm"] if len(algorithms) > 1 else []
    centroid_cols = ["centres"] if "centres" in candidates_df.columns else []
    return candidates_df.select(
        alias_category(category_col),
        *algorithm_cols,
        "n_comps",
        "n_clusters",
        "n_rows",
        *centroid_cols,
        *score_cols,
        "kept",
    )


def cluster_algorithm_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algorithms: Sequence[str] = CANDIDATE_ALGORITHMS,
) -> DataFrame:
    """Fit three to six clusters with each algorithm on each programme type's 2D projection, and flag the best fit.

    Saves the scores of all clusterings as ``selection_scores``, and the points of the best ones as ``selection_map``.
    """
    population = build_patient_population(
        read_profiles(spark, data_dir), "program_type"
    )
    scored_points_df, scores_df = select_clustering(
        _add_coordinate_columns(_project_to_2d(population), "x", "y"),
        algorithms,
        CLUSTER_COUNTS_2D,
    )
    candidate_keys = ("algorithm", "n_clusters")
    result_cols = ("cluster_no", "silhouette", "silhouette_avg", "is_valid", "is_best")
    per_point = lookup_join(
        scored_points_df, scores_df, [CATEGORY, *candidate_keys], "inner"
    ).groupBy("point_id", "x", "y")
    per_point = per_point.agg(
        F.collect_list(F.struct(*candidate_keys, *result_cols)).alias("clusterings")
    )
    assignments_df = population.rows_with(per_point, "x", "y", "clusterings")
    assignments_df = assignments_df.select(
        patient_id(), alias_category("program_type"), "x", "y", F.inline("clusterings")
    )
    scores_df = scores_df.withColumnRenamed(CATEGORY, "program_type")
    DatasetStore.at(spark, out_dir).save_all(
        {
            "selection_scores": scores_df,
            "selection_map": assignments_df.filter("is_best"),
        }
    )
    return assignments_df.select(
        "patient_id", *candidate_keys, "program_type", *result_cols
    )


def cluster_count_validity(
    spark: SparkSession, data_dir: str, algorithm: str = "KMeans"
) -> DataFrame:
    """Fit three to six clusters on each programme type's 2D projection, and validate each fit by silhouette score."""
    points = _project_to_2d(
        build_patient_population(read_profiles(spark, data_dir), "program_type")
    )
    clustering = get_algorithm(algorithm)(points, CLUSTER_COUNTS_2D)
    centroids_df = filter_complete_fits(clustering.markers(), points.keys)
    validity_df = compute_cluster_validity(
        silhouettes(clustering.labelled.stored(), tolerance=COARSE),
        clustering.labelled.keys,
    )
    return lookup_join(
        validity_df, centroids_df, [CATEGORY, "n_clusters", "cluster_no"], "inner"
    ).select(
        alias_category("program_type"),
        "n_clusters",
        "cluster_no",
        "n_points",
        *vector_to_columns("centre", "centre_x", "centre_y"),
        "silhouette_min",
        "silhouette_max",
        "silhouette_avg",
        "is_valid",
    )


def cluster_map_2d(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algorithm: str = "KMeans",
) -> DataFrame:
    """Build scatter and silhouette plot data for three clusters per programme type, and save ``map_centres``."""
    population = build_patient_population(
        read_profiles(spark, data_dir), "program_type"
    )
    clustering = get_algorithm(algorithm)(
        _add_coordinate_columns(_project_to_2d(population), "x", "y"), [N_MAP_CLUSTERS]
    )
    coordinate_cols = vector_to_columns("centre", "x", "y")
    centroids_df = clustering.markers().frame.select(
        alias_category("program_type"), "cluster_no", *coordinate_cols, "n_points"
    )
    DatasetStore.at(spark, out_dir).save("map_centres", centroids_df)

    plot_cols = ("x", "y", "cluster_no", "silhouette")
    plot_df = population.rows_with(
        silhouettes(clustering.labelled.stored(), tolerance=COARSE), *plot_cols
    )
    numbered_df = number_rows(
        stage(plot_df), [CATEGORY, "cluster_no"], ["silhouette", "row_id"], "bar_no"
    )
    return numbered_df.select(
        patient_id(), alias_category("program_type"), *plot_cols, "bar_no"
    )


def cluster_map_3d(
    spark: SparkSession, data_dir: str, algorithm: str = "KMeans"
) -> DataFrame:
    """Project patients onto three principal components fitted per main product, and assign them to three clusters."""
    population = build_patient_population(read_profiles(spark, data_dir), "main_prod")
    projection = fit_components(population.points, _MIN_ROWS_3D).projection(
        3, whiten=False
    )
    points = _add_coordinate_columns(
        projection.points(population.points), "x", "y", "z"
    )
    plot_cols = ("x", "y", "z", "cluster_no")
    plot_df = population.rows_with(
        get_algorithm(algorithm)(points, [N_MAP_CLUSTERS]).labelled.frame, *plot_cols
    )
    return plot_df.select(patient_id(), alias_category("main_prod"), *plot_cols)


def cluster_age_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age box plot statistics for the three clusters in each programme type's 2D projection."""
    population = build_patient_population(
        read_profiles(spark, data_dir), "program_type", keep=["program_type", "age_num"]
    )
    model = ClusterModel.fit(
        population, 2, N_MAP_CLUSTERS, whiten=False, min_rows=_MIN_ROWS_2D
    )
    return box_plot_stats(
        model.predict(population), "age_num", ["program_type", "cluster_no"]
    )


def cluster_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the French report by main product, and save it as ``product_report`` with one column per product."""
    report_df = checkpoint(
        build_cluster_report(
            read_profiles(spark, data_dir), "main_prod", REPORT_METRICS
        )
    )
    DatasetStore.at(spark, out_dir).save(
        "product_report", pivot_cluster_report(report_df)
    )
    return report_df.select(
        "cluster_no", "line_no", "main_prod", "section", "label", "figure"
    )


def _add_coordinate_columns(points: Points, *names: str) -> Points:
    return points.with_frame(
        points.frame.select("*", *vector_to_columns("point", *names))
    )


def _project_to_2d(population: Population) -> Points:
    """Project each category's points onto its first two principal components, without whitening."""
    components = fit_components(population.points, _MIN_ROWS_2D)
    return components.projection(2, whiten=False).points(population.points)
