"""Set operations on column values, between two DataFrames or between consecutive periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.operators.joins import lookup_join


def except_distinct_values(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column that are in ``left`` but not in ``right``."""
    return (
        left.select(named(column))
        .distinct()
        .subtract(right.select(named(column)).distinct())
    )


def intersect_distinct_values(
    left: DataFrame, right: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values of a column that are in both DataFrames."""
    return (
        left.select(named(column))
        .distinct()
        .intersect(right.select(named(column)).distinct())
    )


def compute_period_overlap(
    df: DataFrame, member_col: str, period_col: str
) -> DataFrame:
    """Compare the members of each integer period with those of the previous period.

    Returns one row per member of either period, with ``status`` set to ``came``, ``stayed`` or ``left``.
    A period is reported only if both it and its predecessor are in the data. Each row is emitted for its
    own period and the next, so a single aggregation replaces a self-join per pair of periods.
    """
    valid_df = df.filter(all_not_null([member_col, period_col])).select(
        named(member_col), named(period_col).cast("bigint")
    )
    exploded_df = valid_df.withColumn(
        "_age", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn(period_col, named(period_col) + F.col("_age"))
    status = (
        F.when(F.max("_age") == 0, "came")
        .when(F.min("_age") == 1, "left")
        .otherwise("stayed")
        .alias("status")
    )
    member_statuses = exploded_df.groupBy(named(period_col), named(member_col)).agg(
        status
    )
    comparable_periods = (
        exploded_df.groupBy(named(period_col))
        .agg(status)
        .filter(F.col("status") == "stayed")
        .drop("status")
    )
    result_df = lookup_join(
        member_statuses, comparable_periods, [period_col], "left_semi"
    )
    return result_df.withColumn(
        period_col, named(period_col).cast(df.schema[period_col].dataType)
    )
