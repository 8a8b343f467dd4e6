"""Reshape the registry and combine it with the interview profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import columns
from caseload.operators.joins import outer_join_with_indicator
from caseload.operators.keyed import last_per_key
from caseload.operators.reshape import union_with_source, unpivot_columns
from caseload.sources.tables import read_table

MEASURE_COLUMNS = ("num_age", "num_age_first_use", "ord_education", "ord_freq_use")


def with_profile_names(treatments: DataFrame) -> DataFrame:
    """Rename measure columns to the profiles' type-suffix convention: ``num_age`` becomes ``age_num``."""
    return columns.prefix_to_suffix(
        columns.prefix_to_suffix(treatments, "num_", "_num"), "ord_", "_ord"
    )


def registry_columns_rearrange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and reorder the registry's measure and sociodemographic columns for analysis."""
    treatments = read_table(spark, data_dir, "treatments")
    selected_cols = [
        "treatment_id",
        *columns.find_columns(treatments, prefix=("num_", "ord_", "cat_lvn_")),
        *columns.find_columns(treatments, suffix="_stat"),
        *columns.find_columns(treatments, contains="SEX"),
    ]
    return (
        treatments.transform(columns.keep_columns, selected_cols)
        .transform(columns.drop_matching, suffix="_children")
        .transform(with_profile_names)
        .transform(columns.replace_in_names, "_stat", "")
        .transform(columns.rename_column, "cat_sex", "sex")
        .transform(columns.add_suffix, "_fr", where_prefix="cat_")
        .transform(columns.add_prefix, "socio_", where_prefix="cat_lvn_")
        .transform(columns.sort_columns)
        .transform(columns.move_first, "treatment_id")
        .transform(columns.move_last, "sex")
        .transform(columns.move_after, "age_first_use_num", "age_num")
    )


def schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry and profile schemas by column name and type before combining the tables."""
    treatments = with_profile_names(read_table(spark, data_dir, "treatments"))
    return columns.compare_schemas(
        treatments, read_table(spark, data_dir, "patient_profiles")
    )


def extracts_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union extracts of the registry and the profiles by column name, filling missing columns with null."""
    common_cols = ("patient_id", "yr_treatment", "age_num", "freq_use_ord", "main_prod")
    treatments = with_profile_names(read_table(spark, data_dir, "treatments"))
    treatments = treatments.withColumnsRenamed(
        {"treatment_id": "row_id", "cat_main_prod": "main_prod"}
    )
    profiles = read_table(spark, data_dir, "patient_profiles").withColumn(
        "row_id", F.col("patient_id")
    )
    return union_with_source(
        {
            "treatments": treatments.select("row_id", *common_cols, "cat_sex"),
            "patient_profiles": profiles.select("row_id", *common_cols, "sex_bin"),
        }
    )


def profiles_side_by_side_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each patient's latest treatment with their interview profile."""
    treatments = read_table(spark, data_dir, "treatments").select(
        "patient_id", "treatment_id", "center_id", "cat_main_prod"
    )
    latest_treatments = last_per_key(
        treatments.filter(F.col("patient_id").isNotNull()),
        ["patient_id"],
        ["treatment_id"],
    )
    profiles = read_table(spark, data_dir, "patient_profiles")
    interviews = profiles.select(
        "patient_id", "main_prod", "age_num", "count_prods_num"
    )
    return outer_join_with_indicator(latest_treatments, interviews, ["patient_id"])


def measures_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric measures to long format, with one row per non-missing value."""
    return unpivot_columns(
        read_table(spark, data_dir, "treatments"), ["treatment_id"], MEASURE_COLUMNS
    )
