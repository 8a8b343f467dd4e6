"""Feature engineering for the patient profiles: scaling, interaction terms and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.columns import drop_columns, get_columns_except
from caseload.operators.correlation import prune_correlated_features
from caseload.operators.encoding import active_flags
from caseload.operators.features import (
    add_named_polynomial_features,
    add_numbered_polynomial_features,
    add_pairwise_interactions,
)
from caseload.operators.reshape import unpivot_columns
from caseload.operators.scaling import min_max_scale, min_max_scale_by_prefix
from caseload.operators.staging import checkpoint
from caseload.plans.profiles.definitions import (
    FEATURES,
    SOCIAL_FLAGS,
    SOCIAL_QUESTIONS,
    read_profiles,
)
from caseload.sources.datasets import DatasetStore

_SOCIAL_PREFIXES = (
    *(prefix for prefix, _, _ in SOCIAL_QUESTIONS),
    "count_prods_",
    "freq_use_",
    "education_",
)


def features_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the 20 features to [0, 1] and return one vector per patient, preserving nulls."""
    scaled_df = min_max_scale(read_profiles(spark, data_dir), FEATURES)
    return scaled_df.select("patient_id", F.array(*FEATURES).alias("scaled"))


def socio_columns_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the features per main product, then min-max scale all but age and sex across products."""
    grouped = (
        read_profiles(spark, data_dir).dropna(subset=["main_prod"]).groupBy("main_prod")
    )
    means_df = checkpoint(grouped.agg(*[F.avg(name).alias(name) for name in FEATURES]))
    scaled_df = min_max_scale_by_prefix(means_df, _SOCIAL_PREFIXES)
    feature_cols = get_columns_except(scaled_df, ["main_prod"])
    return unpivot_columns(
        scaled_df, ["main_prod"], feature_cols, keep_nulls=True
    ).select(
        "main_prod",
        F.col("column_name").alias("feature"),
        F.array_position(F.lit(feature_cols), F.col("column_name"))
        .cast("int")
        .alias("column_no"),
        F.col("col_value").alias("figure"),
    )


def polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace age, number of products and frequency of use with their ten polynomial terms up to degree two."""
    input_cols = ["age_num", "count_prods_num", "freq_use_ord"]
    return add_numbered_polynomial_features(
        read_profiles(spark, data_dir).select("patient_id", "main_prod", *input_cols),
        input_cols,
    )


def named_polynomial_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the informative squares and products of four features, and return the new terms in long format.

    Saves the wide table as ``profiles_polynomial``.
    """
    profiles_df = read_profiles(spark, data_dir)
    expanded_df = add_named_polynomial_features(
        profiles_df, ["age_num", "sex_bin", "income_wage", "income_none"]
    )
    wide_df = DatasetStore.at(spark, out_dir).save("profiles_polynomial", expanded_df)
    terms_df = unpivot_columns(
        wide_df,
        ["patient_id"],
        get_columns_except(wide_df, profiles_df.columns),
        keep_nulls=True,
    )
    return terms_df.selectExpr(
        "patient_id", "column_name AS term", "double(col_value) AS term_value"
    )


def flag_pair_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the non-constant pairwise interactions of the social flags, and return each patient's active flags.

    Saves the flags and their interactions as ``flag_pairs``.
    """
    flags_df = read_profiles(spark, data_dir).select("patient_id", *SOCIAL_FLAGS)
    wide_df = DatasetStore.at(spark, out_dir).save(
        "flag_pairs", add_pairwise_interactions(flags_df, SOCIAL_FLAGS)
    )
    flag_cols = get_columns_except(wide_df, ["patient_id"])
    return wide_df.select(
        "patient_id",
        F.lit(len(flag_cols)).alias("n_columns"),
        active_flags(flag_cols).alias("active"),
    )


def correlated_features_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag features highly correlated with an earlier one; save profiles without them as ``profiles_uncorrelated``."""
    profiles_df = read_profiles(spark, data_dir)
    selection_df = prune_correlated_features(profiles_df, FEATURES)
    dropped_cols = [row.feature for row in selection_df.collect() if not row.kept]
    DatasetStore.at(spark, out_dir).save(
        "profiles_uncorrelated", drop_columns(profiles_df, dropped_cols)
    )
    return selection_df
