"""Chart data for the registry's correlation heat map, histograms and box plots."""

from pyspark.sql import DataFrame, SparkSession

from caseload.functions import sql
from caseload.operators.columns import find_columns
from caseload.operators.correlation import find_correlated_pairs
from caseload.operators.distributions import box_plot_stats, histogram
from caseload.plans.registry.layout import MEASURE_COLUMNS
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table


def strong_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find strongly correlated pairs of measure and flag columns, and save them as ``strong_correlations``."""
    treatments = read_table(spark, data_dir, "treatments")
    pairs_df = find_correlated_pairs(
        treatments, sorted([*MEASURE_COLUMNS, *find_columns(treatments, prefix="bin_")])
    )
    return DatasetStore.at(spark, out_dir).save("strong_correlations", pairs_df)


def age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin age histograms for all treatments, and separately for residential (0) and outpatient (1) care."""
    outcome_conditions = {
        f"outcome_{value}": f"bin_is_ambulatory = {value}" for value in (0, 1)
    }
    series_expr = sql.names_where({"all": "true", **outcome_conditions})
    ages_df = read_table(spark, data_dir, "treatments").selectExpr(
        f"explode({series_expr}) AS series", "num_age"
    )
    return histogram(ages_df, "num_age", ["series"])


def age_box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quartiles, whiskers and outlier counts per programme type and main product."""
    return box_plot_stats(
        read_table(spark, data_dir, "treatments"),
        "num_age",
        ["cat_type_of_program", "cat_main_prod"],
    )
