"""Principal component analysis (PCA) of the patient profiles."""

from pyspark.sql import DataFrame, SparkSession

from caseload.clustering.pca import min_components, fit_components, max_components
from caseload.clustering.points import CATEGORY
from caseload.operators.reshape import union_with_source
from caseload.plans.profiles.definitions import (
    FEATURES,
    vector_to_columns,
    patient_id,
    build_patient_population,
    read_profiles,
)
from caseload.sources.datasets import DatasetStore

CATEGORY_COLUMNS = ("program_type", "main_prod")


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component, and flag steep drops."""
    population = build_patient_population(read_profiles(spark, data_dir))
    return (
        fit_components(population.rows_as_points(), min_rows=2).scree().drop(CATEGORY)
    )


def pca_scree_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eigenvalues and candidate range of component counts for each programme type and main product."""
    profiles_df = read_profiles(spark, data_dir)
    scree_dfs = {
        category_col: fit_components(
            build_patient_population(profiles_df, category_col).rows_as_points(),
            len(FEATURES) + 1,
        ).table.frame.select(
            CATEGORY,
            "n_rows",
            "eigenvalues",
            min_components().alias("min_ncomps"),
            max_components().alias("max_ncomps"),
        )
        for category_col in CATEGORY_COLUMNS
    }
    return union_with_source(scree_dfs, "topic")


def pca_whitened_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project each patient onto three whitened principal components, and save the projection for reuse."""
    population = build_patient_population(read_profiles(spark, data_dir))
    projection = fit_components(population.rows_as_points()).projection(3, whiten=True)
    projection.save(DatasetStore.at(spark, out_dir))
    return projection.scores(population.rows, "features").select(
        patient_id(), *vector_to_columns("point", "pc1", "pc2", "pc3")
    )
