"""Feature engineering for the treatment intake records."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import age_in_years, parse_iso_date
from caseload.functions.numbers import finite_or_null, round_to_multiple
from caseload.operators.binning import Bins, add_bins
from caseload.operators.columns import (
    columns_by_prefixes,
    find_columns,
    get_columns_except,
)
from caseload.operators.encoding import active_flags, label_encode, one_hot
from caseload.operators.factors import rank_factors, remove_invalid_outcomes
from caseload.operators.features import (
    add_logarithms,
    add_powers,
    merge_flags,
    merge_inverse_pair,
)
from caseload.operators.model_input import FeatureLayout, build_model_input
from caseload.operators.profile import profile_completeness
from caseload.operators.staging import spread
from caseload.plans.profiles.definitions import in_modelling_years
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table

REPORT_DATE = date(2019, 2, 28)
AGE_GROUPS = Bins(start=0, stop=100, width=5)
FIRST_USE_AGE_GROUPS = Bins(start=15, stop=65, width=5, open_below=True)
INVALID_TARGET_VALUES = ("Inconnu", "Refus")

CANNABIS_FLAGS = ("bin_prod_marijuana", "bin_prod_hash")
OPIATE_FLAGS = (
    "bin_prod_heroin",
    "bin_prod_methadone",
    "bin_prod_buprenorphine",
    "bin_prod_fentanyl",
)
COCAINE_FLAGS = ("bin_prod_powder_cocaine", "bin_prod_crack")


def age_from_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age at treatment start and on the report date from the birth date, and round the stated age."""
    treatments = read_table(spark, data_dir, "treatments").withColumn(
        "born", parse_iso_date(F.col("dt_birth"))
    )
    return treatments.select(
        "treatment_id",
        age_in_years(F.col("born"), F.col("dt_start_treat")).alias("age_at_start"),
        age_in_years(F.col("born"), F.lit(REPORT_DATE)).alias("age_at_report"),
        round_to_multiple(F.col("num_age"), 5).alias("stated_age_rounded"),
    )


def age_group_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin age and age at first use into five-year groups, each with a label and an ordinal."""
    ages = read_table(spark, data_dir, "treatments").select(
        "treatment_id", "num_age", "num_age_first_use"
    )
    ages = add_bins(ages, "num_age", AGE_GROUPS, "age_group", "ord_age_group")
    ages = add_bins(
        ages,
        "num_age_first_use",
        FIRST_USE_AGE_GROUPS,
        "first_use_age_group",
        "ord_first_use_age_group",
    )
    return ages.drop("num_age", "num_age_first_use")


def power_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the square and three log transforms of age and frequency of use."""
    input_cols = ["num_age", "ord_freq_use"]
    measures = read_table(spark, data_dir, "treatments").select(
        "treatment_id", *input_cols
    )
    derived = add_logarithms(add_powers(measures, input_cols, 2), input_cols).drop(
        *input_cols
    )
    return derived.select("treatment_id", *columns_by_prefixes(derived, input_cols))


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode sex, nationality and referral into ``treatments_one_hot``; return each row's active indicators."""
    treatments = read_table(spark, data_dir, "treatments")
    encoded = one_hot(
        spread(treatments, "treatment_id"),
        ["cat_sex", "cat_nationality", "cat_referral"],
    )
    saved = DatasetStore.at(spark, out_dir).save("treatments_one_hot", encoded)
    indicator_cols = get_columns_except(saved, treatments.columns)
    return saved.select(
        "treatment_id",
        active_flags(indicator_cols).alias("active"),
        F.lit(len(indicator_cols)).alias("n_indicators"),
    )


def program_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the high-cardinality program code as consecutive integers in sort order."""
    codes = read_table(spark, data_dir, "treatments").select(
        "treatment_id", "program_code"
    )
    return label_encode(codes, "program_code", into="program_no")


def related_flags_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product flags by product family, and collapse the complementary ambulatory/residential flags into one."""
    return (
        read_table(spark, data_dir, "treatments")
        .transform(merge_flags, CANNABIS_FLAGS, "bin_use_cannabis")
        .transform(merge_flags, OPIATE_FLAGS, "bin_use_opiates")
        .transform(merge_flags, COCAINE_FLAGS, "bin_prod_crack", keep_inputs=True)
        .transform(
            merge_inverse_pair,
            "bin_is_ambulatory",
            "bin_is_residential",
            "bin_outpatient",
        )
        .select(
            "treatment_id",
            "bin_use_cannabis",
            "bin_use_opiates",
            *COCAINE_FLAGS,
            "new_bin_prod_crack",
            "bin_outpatient",
        )
    )


def registry_model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the model matrix for predicting prior treatment: the target ``y`` and a feature vector per treatment.

    Saves ``model_matrix``, its ``feature_names``, and the reports ``missing_values`` and ``removed_targets``.
    """
    treatments = read_table(spark, data_dir, "treatments")
    store = DatasetStore.at(spark, out_dir)
    model_input = build_model_input(
        treatments,
        "treatment_id",
        target="cat_prev_treat",
        numbers=_build_numeric_features(),
        categorical=["cat_sex", "cat_main_prod"],
        unwanted_targets=INVALID_TARGET_VALUES,
    )
    return store.save_all(model_input._asdict())["model_matrix"]


def registry_new_rows_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode treatments from all years, without a target, using the feature layout fitted on the modelling years.

    Saves the layout as ``feature_slots`` and reloads it for encoding. Also saves the input's ``missing_values`` report.
    """
    treatments = read_table(spark, data_dir, "treatments")
    flagged = treatments.withColumn("is_training", in_modelling_years())
    categorical_cols = ["cat_sex", "cat_main_prod", "program_code"]
    store = DatasetStore.at(spark, out_dir)
    fitted_layout = FeatureLayout.fit(
        flagged.filter("is_training"), _build_numeric_features(), categorical_cols
    )
    store.save_all(
        {
            "feature_slots": fitted_layout.names.frame,
            "missing_values": profile_completeness(treatments),
        }
    )

    layout = FeatureLayout.load(
        store.load("feature_slots"), _build_numeric_features(), categorical_cols
    )
    encoded = layout.sparse(flagged).select(
        "treatment_id", "is_training", "numbers", "active_slots", "unseen_columns"
    )
    return encoded.withColumn("n_slots", F.lit(layout.names.n_rows).cast("bigint"))


def registry_outcome_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcome: str = "bin_prod_heroin",
) -> DataFrame:
    """Rank categorical values, flags and their pairwise interactions by strength of association with a binary outcome.

    Saves the ranking as ``outcome_factors``, and the reports ``missing_values`` and ``removed_outcomes``.
    """
    treatments = read_table(spark, data_dir, "treatments")
    flag_cols = [
        name for name in find_columns(treatments, prefix="bin_") if name != outcome
    ]
    categorical_cols = find_columns(treatments, prefix="cat_")
    outputs = {
        "outcome_factors": rank_factors(
            spread(treatments, "treatment_id"), outcome, flag_cols, categorical_cols
        ),
        "missing_values": profile_completeness(treatments),
        "removed_outcomes": remove_invalid_outcomes(treatments, outcome).report(),
    }
    return DatasetStore.at(spark, out_dir).save_all(outputs)["outcome_factors"]


def _build_numeric_features() -> dict[str, Column]:
    measures = {
        name: finite_or_null(F.col(name))
        for name in ("num_age", "ord_education", "ord_freq_use")
    }
    age_group = {"ord_age_group": AGE_GROUPS.ordinal(measures["num_age"])}
    return (
        measures
        | age_group
        | {
            f"{a}_&_{b}": measures[a] * measures[b]
            for a, b in combinations(measures, 2)
        }
    )
