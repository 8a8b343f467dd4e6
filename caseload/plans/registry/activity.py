"""Activity metrics for centres and programmes, and patient histories, flows and cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null
from caseload.functions.display import (
    format_ratio_percent,
    round_ratio_two_digits,
    threshold_colour,
)
from caseload.functions.numbers import divide_half_up
from caseload.functions.text import sanitize
from caseload.operators.cleaning import (
    format_as_percent,
    header_translations,
    sanitize_names,
    translate_headers,
)
from caseload.operators.columns import find_columns
from caseload.operators.flows import aggregate_flows, build_transitions
from caseload.operators.frequency import group_sizes, most_frequent
from caseload.operators.joins import lookup_join
from caseload.operators.keyed import first_per_each_key
from caseload.operators.ordered import (
    WindowScan,
    nulls_last,
    number_rows_by_each,
    rank_rows,
    scan_groups,
)
from caseload.operators.profile import compute_group_statistics
from caseload.operators.reshape import union_with_source, unpivot_columns
from caseload.operators.sets import compute_period_overlap
from caseload.operators.staging import checkpoint
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table

N_TOP_PROGRAMS = 20
VISIT_ORDER_COLUMNS = ("dt_start_treat", "treatment_id")

# Persisted first-visit datasets, mapped to the key columns each one is deduplicated on.
FIRST_VISIT_DATASETS = {
    "first_visit": ["patient_id"],
    "year_first_visit": ["patient_id", "yr_treatment"],
    "center_new": ["patient_id", "center_id"],
    "program_new": ["patient_id", "program_code"],
}


def top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 programmes by treatment count."""
    top_df = most_frequent(
        read_table(spark, data_dir, "treatments"), "program_code", N_TOP_PROGRAMS
    )
    return top_df.withColumn("place", F.col("place").cast("int"))


def center_year_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment count and the count, range and mean of non-null ages per centre and year."""
    treatments = read_table(spark, data_dir, "treatments")
    return compute_group_statistics(
        treatments, ["center_id", "yr_treatment"], "num_age", prefix="age"
    )


def center_size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centres by treatment count in ascending and descending order; ties share a rank."""
    counts_df = group_sizes(read_table(spark, data_dir, "treatments"), ["center_id"])
    ranked_df = rank_rows(
        counts_df, "n_rows", rising="rank_rising", falling="rank_falling"
    )
    return ranked_df.select("center_id", "n_rows", "rank_falling", "rank_rising")


def yearly_trend_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each centre's yearly count with its first and previous year, as percentages with red highlighting."""
    counts_df = group_sizes(
        read_table(spark, data_dir, "treatments"), ["center_id", "yr_treatment"]
    )
    # Skew is not a concern for this window: after aggregation, each centre has only one row per year.
    year_window = Window.partitionBy("center_id").orderBy(
        F.col("yr_treatment").cast("bigint")
    )
    current_count = F.col("n_rows")
    baseline_count = F.col("first_year")
    previous_count = F.col("last_year")
    return counts_df.withColumns(
        {
            "first_year": F.first(current_count).over(year_window),
            "last_year": F.max(current_count).over(year_window.rangeBetween(-1, -1)),
        }
    ).select(
        "center_id",
        "yr_treatment",
        current_count,
        format_ratio_percent(current_count, baseline_count).alias("ratio_text"),
        format_ratio_percent(current_count - previous_count, previous_count).alias(
            "change_text"
        ),
        round_ratio_two_digits(current_count, baseline_count).alias("ratio_short"),
        threshold_colour(current_count, baseline_count).alias("ratio_style"),
        threshold_colour(current_count, previous_count).alias("change_style"),
    )


def center_share_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each flag's share per centre and year as a formatted percentage, with the flag's French header.

    Saves the wide table as ``center_shares_fr`` with French headers, and as ``center_shares`` with sanitized ones.
    """
    treatments = read_table(spark, data_dir, "treatments")
    group_keys = ["center_id", "yr_treatment"]
    dictionary_df = read_table(spark, data_dir, "label_dictionary").select(
        "code", "label_fr"
    )
    flag_cols = find_columns(treatments, prefix="bin_")
    # Round the exact quotient first so that percent formatting does no further rounding.
    share_exprs = [
        (
            divide_half_up(
                10_000 * F.count_if(F.col(flag) == 1), F.nullifzero(F.count(flag))
            )
            / 10_000
        ).alias(flag)
        for flag in flag_cols
    ]
    wide_df = checkpoint(
        format_as_percent(
            treatments.filter(all_not_null(group_keys))
            .groupBy(group_keys)
            .agg(*share_exprs),
            flag_cols,
        )
    )
    translated_df = translate_headers(wide_df, dictionary_df, number_repeats=True)
    sanitized_df = sanitize_names(translated_df, number_repeats=True)
    DatasetStore.at(spark, out_dir).save_all(
        {"center_shares_fr": translated_df, "center_shares": sanitized_df}
    )

    headers_df = header_translations(wide_df, dictionary_df).withColumn(
        "header_code", sanitize(F.col("header"))
    )
    long_df = lookup_join(
        unpivot_columns(wide_df, group_keys, flag_cols, keep_nulls=True),
        headers_df,
        ["column_name"],
    )
    return long_df.selectExpr(
        *group_keys,
        "column_name",
        "header AS header_fr",
        "header_code",
        "col_value AS percent_text",
    )


def treatment_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to treatments in date order per patient, per patient and year, and per centre."""
    partition_keys = {
        "patient_count": ["patient_id"],
        "patient_year_count": ["patient_id", "yr_treatment"],
        "center_count": ["center_id"],
    }
    visits_df = read_table(spark, data_dir, "treatments").select(
        "patient_id", "yr_treatment", "center_id", *VISIT_ORDER_COLUMNS
    )
    numbered_df = number_rows_by_each(
        visits_df, partition_keys, [*nulls_last("dt_start_treat"), "treatment_id"]
    )
    return numbered_df.select("treatment_id", *partition_keys)


def patient_treatment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each patient's first and last dated visits, and compute visit counts and days since the previous visit."""
    visits_df = _filter_dated_visits(read_table(spark, data_dir, "treatments"))
    start_date = F.col("dt_start_treat")
    one = F.lit(1)
    history_df = scan_groups(
        visits_df.select(
            "patient_id", "center_id", "program_code", *VISIT_ORDER_COLUMNS
        ),
        WindowScan(
            ["patient_id"],
            VISIT_ORDER_COLUMNS,
            running={"visit_no": one},
            totals={"count_treatments": one},
            previous={"dt_prev_start_treat": start_date},
        ),
        WindowScan(
            ["patient_id", "center_id"],
            VISIT_ORDER_COLUMNS,
            previous={"last_in_center": start_date},
        ),
        WindowScan(
            ["patient_id", "program_code"],
            VISIT_ORDER_COLUMNS,
            previous={"last_in_program": start_date},
        ),
    )
    return history_df.select(
        "treatment_id",
        "patient_id",
        "count_treatments",
        (F.col("visit_no") == 1).cast("int").alias("bin_first_visit"),
        (F.col("visit_no") == F.col("count_treatments"))
        .cast("int")
        .alias("bin_last_visit"),
        "dt_prev_start_treat",
        F.datediff(start_date, "dt_prev_start_treat").alias("gap_days"),
        F.when(
            all_not_null(["center_id"]), F.datediff(start_date, "last_in_center")
        ).alias("center_gap_days"),
        F.when(
            all_not_null(["program_code"]), F.datediff(start_date, "last_in_program")
        ).alias("program_gap_days"),
    )


def patient_care_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patient transitions between centres by region and programme type, with counts and gaps in days."""
    attribute_cols = {"region": "cat_reg", "type": "cat_type_of_program"}
    transitions_df = build_transitions(
        read_table(spark, data_dir, "treatments"),
        "patient_id",
        "center_id",
        *VISIT_ORDER_COLUMNS,
        attribute_cols,
    )
    return aggregate_flows(transitions_df).withColumnRenamed("n_subjects", "n_patients")


def patients_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained and lost patients for each year relative to the previous year."""
    return compute_period_overlap(
        read_table(spark, data_dir, "treatments"), "patient_id", "yr_treatment"
    )


def registry_cohort_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the anonymous forms and first visits (overall and per year, centre and programme); return their union."""
    treatments = read_table(spark, data_dir, "treatments")
    store = DatasetStore.at(spark, out_dir)
    first_visits = first_per_each_key(
        _filter_dated_visits(treatments),
        "treatment_id",
        FIRST_VISIT_DATASETS,
        VISIT_ORDER_COLUMNS,
        few_valued=["yr_treatment"],
    )
    saved_dfs = store.save_all(
        {"no_id": treatments.filter(F.col("patient_id").isNull()), **first_visits}
    )
    other_cohorts = {
        name: cohort_df
        for name, cohort_df in saved_dfs.items()
        if name not in first_visits
    }
    cohorts_df = union_with_source(other_cohorts, "dataset_name").unionByName(
        first_visits.appended("dataset_name")
    )
    return cohorts_df.select(
        "dataset_name", "treatment_id", "patient_id", "dt_start_treat"
    )


def _filter_dated_visits(treatments: DataFrame) -> DataFrame:
    return treatments.filter(all_not_null(["patient_id", "dt_start_treat"]))
