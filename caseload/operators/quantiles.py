"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This module instead counts
each distinct value, derives its rank range from a sliced running sum, and selects the values at the required ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.functions.numbers import is_finite
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.staging import MaterializedTable, stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> MaterializedTable:
    """Count the occurrences (``n_equal``) of each finite ``value`` of a column per group, excluding null group keys."""
    return stage(
        df.filter(all_not_null(by) & is_finite(named(column)))
        .groupBy(*map(named, by), named(column).cast("double").alias("value"))
        .agg(F.count("*").alias("n_equal"))
    )


def compute_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and the named quantiles of a column's finite values per group.

    Quantile p is at index p * (n - 1) of the sorted values, with linear interpolation.
    """
    return compute_quantiles_from_counts(
        value_counts(df, column, by), probabilities, by
    )


def compute_quantiles_from_counts(
    counts: MaterializedTable,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``compute_quantiles``, but from precomputed ``value_counts``."""
    n_equal = F.col("n_equal")
    n_values = F.col("_n_values")
    value = F.col("value")
    ranked_df = scan_groups(
        counts,
        WindowScan(
            by, ["value"], running={"_through": n_equal}, totals={"_n_values": n_equal}
        ),
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_through") > index, value))

    def quantile(probability: float) -> Column:
        index = (n_values - 1) * float(probability)
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return ranked_df.groupBy(*map(named, by)).agg(
        F.zeroifnull(F.sum(n_equal)).alias("n_values"),
        (F.sum(value * n_equal) / F.sum(n_equal)).alias("mean"),
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )
