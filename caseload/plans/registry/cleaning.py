"""Filter invalid rows and normalize text and coded values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.numbers import is_finite, to_number
from caseload.functions.text import left, mid, right
from caseload.operators.cleaning import replace_text, sanitize_values
from caseload.operators.columns import find_columns
from caseload.operators.filters import remove_values, filter_all_equal
from caseload.operators.frequency import frequency_tables, with_totals
from caseload.operators.joins import translate
from caseload.operators.outliers import (
    approximate_fences,
    find_outliers,
    remove_outliers,
)
from caseload.operators.scaling import impute_sentinel_values
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table

INVALID_REFERRALS = ("Inconnu", "N/A")
NUMERIC_SENTINEL_VALUES = {"num_age_first_use": (-1, 99), "ord_education": (-1,)}
_SLASH_SEPARATED_COLUMNS = (
    "cat_referral",
    "cat_lvn_stat_where",
    "cat_income_stat",
    "cat_labour_stat",
)


def unwanted_values_remove(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop treatments without a valid referral and save the removal report as ``removed_referrals``."""
    removal = remove_values(
        read_table(spark, data_dir, "treatments"), "cat_referral", INVALID_REFERRALS
    )
    DatasetStore.at(spark, out_dir).save("removed_referrals", removal.report())
    return removal.kept.select("treatment_id", "patient_id", "cat_referral")


def tukey_outliers_remove(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop treatments whose stated age is an outlier and save the removal report as ``removed_ages``."""
    removal = remove_outliers(read_table(spark, data_dir, "treatments"), "num_age")
    DatasetStore.at(spark, out_dir).save("removed_ages", removal.report())
    return removal.kept.select("treatment_id", "num_age")


def tukey_outliers_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers in age at first use within each centre, for that centre to review."""
    ages = read_table(spark, data_dir, "treatments").select(
        "treatment_id", "center_id", "num_age_first_use"
    )
    return find_outliers(
        ages.filter(is_finite(F.col("num_age_first_use"))),
        "num_age_first_use",
        ["center_id"],
    )


def tukey_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, Tukey fences and outlier counts for both age columns per year."""
    treatments = read_table(spark, data_dir, "treatments")
    return approximate_fences(
        treatments, ["num_age", "num_age_first_use"], ["yr_treatment"]
    )


def rows_without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatments where every product flag is 0."""
    treatments = read_table(spark, data_dir, "treatments")
    without_products = filter_all_equal(
        treatments, find_columns(treatments, prefix="bin_prod_"), 0
    )
    return without_products.select("treatment_id", "center_id", "cat_main_prod")


def category_text_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize slash spacing in four categorical columns, collapse whitespace in remarks, and trim the values."""
    text_df = read_table(spark, data_dir, "treatments").select(
        "treatment_id", *_SLASH_SEPARATED_COLUMNS, "remark"
    )
    text_df = replace_text(
        text_df, _SLASH_SEPARATED_COLUMNS, [(" / ", "/"), ("/ ", "/")]
    )
    return replace_text(text_df, ["remark"], [(r"[ \t\r\n]+", " ")], regex=True)


def sanitized_answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency table with totals for each categorical column after normalizing spelling variants."""
    treatments = read_table(spark, data_dir, "treatments")
    raw_counts = frequency_tables(treatments, find_columns(treatments, prefix="cat_"))
    grouped = sanitize_values(raw_counts, ["col_value"]).groupBy(
        "column_name", "col_value"
    )
    return with_totals(
        grouped.agg(F.sum("n_rows").alias("n_rows")), ["col_value"], per=["column_name"]
    )


def product_codes_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the French label of each treatment's main product; unmatched codes pass through unchanged."""
    products = read_table(spark, data_dir, "treatments").select(
        "treatment_id", "cat_main_prod"
    )
    label_lookup = read_table(spark, data_dir, "label_dictionary").select(
        "code", "label_fr"
    )
    return translate(
        products, "cat_main_prod", label_lookup, into="main_prod_fr", found="translated"
    )


def coded_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the program code into kind, centre and unit, and parse free-text numbers (null if invalid)."""
    program_code = F.col("program_code")
    children = to_number(F.col("num_children"))
    return read_table(spark, data_dir, "treatments").select(
        "treatment_id",
        left(program_code, 2).alias("program_kind"),
        mid(program_code, 3, 7).alias("program_center"),
        right(program_code, 2).alias("program_unit"),
        children.alias("children"),
        to_number(F.col("idn_arrond_cent")).alias("district"),
        children.isNotNull().alias("children_is_number"),
    )


def unknown_codes_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute "unknown" sentinels in age at first use and education with both the mean and median of known values."""
    measures = read_table(spark, data_dir, "treatments").select(
        "treatment_id", *NUMERIC_SENTINEL_VALUES
    )
    return impute_sentinel_values(measures, NUMERIC_SENTINEL_VALUES).drop(
        *NUMERIC_SENTINEL_VALUES
    )
