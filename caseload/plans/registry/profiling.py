"""Profile the registry: missing values, column types, cardinality and frequencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.operators import frequency, profile
from caseload.operators.cleaning import header_translations
from caseload.operators.columns import (
    drop_columns,
    find_columns,
    get_columns_except,
    text_columns,
)
from caseload.operators.staging import checkpoint
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table

UNKNOWN_CODES = ("Inconnu", "N/A", -1, 99)
YES_NO_ANSWERS = ("Oui", "Non", "Inconnu")
_NON_DISCRETE_COLUMNS = ("treatment_id", "entered_at", "num_age", "num_age_first_use")


def column_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column and flag columns that are empty or contain negative codes."""
    return profile.profile_completeness(read_table(spark, data_dir, "treatments"))


def numeric_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify columns as numeric, date or text, and detect string columns that contain only numbers."""
    return profile.infer_column_kinds(read_table(spark, data_dir, "treatments"))


def columns_holding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns that contain "unknown" sentinel values and count the occurrences."""
    return profile.count_value_occurrences(
        read_table(spark, data_dir, "treatments"), UNKNOWN_CODES
    )


def constant_flag_columns_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which flag columns are constant and save the registry without them as ``treatments_varying_flags``."""
    treatments = read_table(spark, data_dir, "treatments")
    flag_report = checkpoint(
        profile.classify_flags(treatments, find_columns(treatments, prefix="bin_"))
    )
    constant_cols = [
        row.column_name for row in flag_report.collect() if row.verdict != "kept"
    ]
    DatasetStore.at(spark, out_dir).save(
        "treatments_varying_flags", drop_columns(treatments, constant_cols)
    )
    return flag_report


def distinct_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of the string columns to find those with low enough cardinality for modelling."""
    treatments = read_table(spark, data_dir, "treatments")
    return frequency.distinct_counts(treatments, text_columns(treatments))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's approximate distinct count, per year and overall, in a single scan."""
    return profile.approx_distinct_counts(
        read_table(spark, data_dir, "treatments"), "yr_treatment"
    )


def distinct_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook: the sorted, numbered distinct values of the program code and each categorical column."""
    treatments = read_table(spark, data_dir, "treatments")
    return frequency.distinct_values(
        treatments, ["program_code", *find_columns(treatments, prefix="cat_")]
    )


def frequency_table_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments by region and main product, with null and total rows, shares and cumulative shares."""
    frequencies = frequency.frequency_table(
        read_table(spark, data_dir, "treatments"), ["cat_reg", "cat_main_prod"]
    )
    return frequencies.withColumn("line_no", F.col("line_no").cast("int"))


def frequency_tables_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every discrete column, with each value's share of the non-missing rows."""
    treatments = read_table(spark, data_dir, "treatments")
    return frequency.frequency_tables_with_shares(
        treatments, get_columns_except(treatments, _NON_DISCRETE_COLUMNS)
    )


def frequency_tables_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly value counts for every categorical column to expose drift in values and spelling."""
    treatments = read_table(spark, data_dir, "treatments")
    return frequency.frequency_tables(
        treatments, find_columns(treatments, prefix="cat_"), ["yr_treatment"]
    )


def answer_counts_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect yes/no columns and count the yes, no and unknown answers in each, including spelling variants."""
    treatments = read_table(spark, data_dir, "treatments")
    return frequency.answer_counts(treatments, text_columns(treatments), YES_NO_ANSWERS)


def column_labels_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with their French report headers, flagging duplicate headers."""
    label_lookup = read_table(spark, data_dir, "label_dictionary").select(
        "code", "label_fr"
    )
    return header_translations(
        read_table(spark, data_dir, "treatments"), label_lookup
    ).select(
        "column_no",
        "column_name",
        F.col("header").alias("header_fr"),
        (F.count("*").over(Window.partitionBy("header")) > 1).alias("header_shared"),
    )
