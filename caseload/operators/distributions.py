"""Summary tables for histograms and box plots."""

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.functions.numbers import is_finite
from caseload.operators.joins import join_group_stats
from caseload.operators.outliers import is_outside_fences, with_fences
from caseload.operators.quantiles import (
    QUARTILES,
    compute_quantiles_from_counts,
    value_counts,
)
from caseload.operators.staging import stage


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Count rows in equal-width bins over each group's range of finite values, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A group with a single
    distinct value gets a range of width 1 centered on that value.
    """
    keys = [named(name) for name in by]
    values_df = df.where(all_not_null(by) & is_finite(named(column))).select(
        *keys, named(column).cast("double").alias("x")
    )
    ranges_df = (
        values_df.groupBy(*keys)
        .agg(F.min("x").alias("low"), F.max("x").alias("high"))
        .dropna(subset=["low"])
    )
    edges = stage(
        ranges_df.select(
            *keys, _bin_edges(F.col("low"), F.col("high"), n_bins).alias("edges")
        )
    )

    bin_no = sum((F.col("x") >= F.col("edges")[i]).cast("int") for i in range(n_bins))
    counts_df = (
        join_group_stats(values_df, edges, by)
        .groupBy(*keys, bin_no.alias("bin_no"))
        .count()
    )
    bins_df = edges.frame.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(n_bins)))
    )
    return bins_df.join(counts_df, [*by, "bin_no"], "left").select(
        *keys,
        "bin_no",
        F.get("edges", F.col("bin_no") - 1).alias("bin_low"),
        F.get("edges", F.col("bin_no")).alias("bin_high"),
        F.zeroifnull("count").alias("n_rows"),
    )


def box_plot_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each group's finite values.

    A whisker extends to the most extreme value on or inside its fence, and never ends inside the box.
    """
    counts = value_counts(df, column, by)
    fences_df = with_fences(compute_quantiles_from_counts(counts, QUARTILES, by))
    is_outlier = is_outside_fences(
        F.col("value"), F.col("fence_low"), F.col("fence_high")
    )
    inlier = F.when(~is_outlier, F.col("value"))
    return (
        join_group_stats(counts.frame, fences_df, by)
        .groupBy(*map(named, by))
        .agg(
            F.sum("n_equal").alias("n_rows"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(F.least(inlier, "q1")).alias("whisker_low"),
            F.max(F.greatest(inlier, "q3")).alias("whisker_high"),
            F.sum(F.when(is_outlier, F.col("n_equal")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )


def _bin_edges(low: Column, high: Column, n_bins: int) -> Column:
    """Compute the bin edges once per group, rounding each exact edge up to the nearest double.

    Comparing against these edges matches exact arithmetic; floating-point division can put a value that
    lies on an edge in the wrong bin.
    """

    def compute_edges(min_value: float, max_value: float) -> list[float]:
        margin = Fraction(1, 2) if min_value == max_value else 0
        start = Fraction(min_value) - margin
        end = Fraction(max_value) + margin
        exact_edges = [start + (end - start) * i / n_bins for i in range(n_bins + 1)]
        return [
            (
                float(edge)
                if float(edge) >= edge
                else math.nextafter(float(edge), math.inf)
            )
            for edge in exact_edges
        ]

    @F.pandas_udf("array<double>")
    def bin_edges(lows: pd.Series, highs: pd.Series) -> pd.Series:
        return pd.Series(map(compute_edges, lows, highs), dtype=object)

    return bin_edges(low, high)
