"""Outlier detection with Tukey's fences: outliers lie more than 1.5 interquartile ranges below Q1 or above Q3."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.functions.numbers import finite_or_null
from caseload.operators.filters import RemovalRule
from caseload.operators.joins import join_group_stats
from caseload.operators.quantiles import QUARTILES, compute_quantiles
from caseload.operators.reshape import unpivot_columns

FENCE_FACTOR = 1.5
_RANK_ACCURACY = 2000


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``fence_low`` and ``fence_high`` to a DataFrame with ``q1`` and ``q3`` columns."""
    margin = FENCE_FACTOR * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    )


def is_outside_fences(value: Column, low: Column, high: Column) -> Column:
    """Return whether a value is strictly outside the fences. NaN, which Spark sorts above all numbers, is excluded."""
    return ~F.isnan(value) & ((value < low) | (value > high))


def tukey_fences(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group fences from the exact quartiles of a column's finite values."""
    return with_fences(compute_quantiles(df, column, QUARTILES, by)).select(
        *map(named, by), "fence_low", "fence_high"
    )


def find_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside their group's fences, with the fence columns added."""
    joined_df = join_group_stats(df, tukey_fences(df, column, by), by)
    return joined_df.filter(
        is_outside_fences(named(column), F.col("fence_low"), F.col("fence_high"))
    )


def remove_outliers(df: DataFrame, column: str) -> RemovalRule:
    """Return a rule that removes rows outside the table-wide fences. Null and NaN values are kept."""
    low, high = (
        F.lit(fence).cast("double") for fence in tukey_fences(df, column).first()
    )
    return RemovalRule(df, column, is_outside_fences(named(column), low, high))


def approximate_fences(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate quartiles, their fences and the exact count of values outside them, per group and column.

    This takes two scans and shuffles only sketches, regardless of cardinality.
    """
    keys = [*by, "column_name"]
    finite_df = df.filter(all_not_null(by)).withColumns(
        {name: finite_or_null(named(name)) for name in columns}
    )
    long_df = unpivot_columns(finite_df, by, columns)
    approx_quartiles = long_df.groupBy(*keys).agg(
        F.percentile_approx("col_value", [0.25, 0.75], _RANK_ACCURACY).alias("q")
    )
    fences = with_fences(
        approx_quartiles.select(
            *keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
        )
    )
    return (
        join_group_stats(long_df, fences, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            *[
                F.first(name).alias(name)
                for name in ("q1", "q3", "fence_low", "fence_high")
            ],
            F.count_if(
                is_outside_fences(
                    F.col("col_value"), F.col("fence_low"), F.col("fence_high")
                )
            ).alias("n_outliers"),
        )
    )
