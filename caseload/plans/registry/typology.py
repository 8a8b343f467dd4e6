"""Cluster patients into types based on their raw intake records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.clustering.model import ClusterModel
from caseload.clustering.points import Population
from caseload.clustering.report import ReportLine, build_cluster_report
from caseload.functions.basics import all_not_null, null_as_false
from caseload.functions.numbers import is_finite
from caseload.operators.cleaning import sanitize_values
from caseload.operators.columns import find_columns
from caseload.operators.joins import lookup_join
from caseload.operators.keyed import first_per_key
from caseload.operators.model_input import FeatureLayout
from caseload.operators.outliers import remove_outliers
from caseload.operators.scaling import impute_sentinel_values
from caseload.operators.staging import checkpoint, create_small_df, stage
from caseload.plans.registry.activity import VISIT_ORDER_COLUMNS
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table

N_COMPONENTS = 3
N_PATIENT_TYPES = 5
ORDINAL_COLUMNS = ("ord_education", "ord_freq_use")
SOCIAL_STATUS_COLUMNS = (
    "cat_lvn_stat_with_whom",
    "cat_lvn_stat_where",
    "cat_income_stat",
    "cat_labour_stat",
)

_REPORT_METRICS = (
    ReportLine("patients", "number", "size"),
    ReportLine("patients", "share", "share"),
    *(
        ReportLine("age", stat, stat, "num_age")
        for stat in ("min", "q1", "q2", "q3", "max", "mean", "deviation")
    ),
)


def registry_patient_typology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster patients with a valid first visit into five types, using k-means on features from that visit.

    Saves ``cleaning_steps``, ``labelled_patients``, ``feature_names``, the ``model``, and the per-cluster
    ``cluster_figures`` and ``feature_means`` under the ``typology`` section.
    """
    store = DatasetStore.at(spark, out_dir).section("typology")
    patients, cleaning_steps = _clean_first_visits(
        read_table(spark, data_dir, "treatments")
    )
    numeric_features = {
        "num_age": F.col("num_age"),
        "is_male": null_as_false(F.col("cat_sex") == "Masculin"),
        **{name: F.zeroifnull(F.col(f"{name}_median")) for name in ORDINAL_COLUMNS},
        "n_products": F.col("n_products"),
    }
    layout = FeatureLayout.fit(patients, numeric_features, SOCIAL_STATUS_COLUMNS)
    vectors = layout.dense(
        impute_sentinel_values(patients, dict.fromkeys(ORDINAL_COLUMNS, [-1]))
    )
    vectors = checkpoint(
        vectors.selectExpr(
            "patient_id", "treatment_id", "num_age", "features AS vector"
        )
    )

    population = Population.of_vectors(
        vectors, "patient_id", "vector", layout.names.n_rows
    )
    model = ClusterModel.fit(population, N_COMPONENTS, N_PATIENT_TYPES)
    model.save(store.section("model"))
    predictions = model.predict(population).select(*vectors.columns, "cluster_no")
    labelled = store.save(
        "labelled_patients", predictions.withColumnRenamed("vector", "features")
    )

    exploded = labelled.select("cluster_no", F.posexplode("features")).withColumn(
        "feature_no", F.col("pos") + 1
    )
    means = exploded.groupBy("cluster_no", "feature_no").agg(F.avg("col").alias("mean"))
    reports = {
        "cleaning_steps": cleaning_steps,
        "feature_names": layout.names.frame,
        "cluster_figures": build_cluster_report(
            labelled.selectExpr("cluster_no AS type", "num_age"),
            "type",
            _REPORT_METRICS,
        ),
        "feature_means": lookup_join(means, layout.names, ["feature_no"]),
    }
    store.save_all(reports)
    return labelled.drop("num_age")


def _clean_first_visits(treatments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid first visits, one row per patient, and the number of patients dropped at each step."""
    product_flags = [
        null_as_false(F.col(name) == 1).cast("int")
        for name in find_columns(treatments, prefix="bin_prod_")
    ]
    feature_cols = ("num_age", "cat_sex", *ORDINAL_COLUMNS, *SOCIAL_STATUS_COLUMNS)
    visits = treatments.select(
        "patient_id",
        *VISIT_ORDER_COLUMNS,
        *feature_cols,
        sum(product_flags, F.lit(0)).alias("n_products"),
    )
    is_valid = null_as_false(
        all_not_null(["dt_start_treat", *ORDINAL_COLUMNS]) & is_finite(F.col("num_age"))
    )
    first_visits = first_per_key(
        visits.filter("patient_id IS NOT NULL"), ["patient_id"], VISIT_ORDER_COLUMNS
    )
    first_visits = stage(
        first_visits.withColumn("usable", is_valid),
        dated="count(dt_start_treat)",
        usable="count_if(usable)",
    )
    cleaned = stage(
        sanitize_values(
            remove_outliers(first_visits.frame.filter("usable"), "num_age").kept,
            SOCIAL_STATUS_COLUMNS,
        )
    )

    row_counts = [
        first_visits.n_rows,
        first_visits.observed["dated"],
        first_visits.observed["usable"],
        cleaned.n_rows,
    ]
    reasons = ("no dated visit", "age or a level missing", "age outside the fences")
    steps = [
        (i, reason, row_counts[i - 1] - row_counts[i], row_counts[i])
        for i, reason in enumerate(reasons, 1)
    ]
    schema = "step_no int, reason string, n_dropped bigint, n_remaining bigint"
    return cleaned.frame, create_small_df(treatments.sparkSession, steps, schema)
