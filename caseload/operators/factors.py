"""Correlation of flags, categorical answers and their pairwise interactions with a binary outcome.

Factors are never materialized as columns, so there can be millions of them. Each row lists its few active base
factors, and a single aggregation counts those and their pairs. An interaction that is never 1 costs nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import null_as_false, named
from caseload.operators.encoding import indicator_name
from caseload.operators.filters import RemovalRule
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows, rank_rows
from caseload.operators.staging import MaterializedTable, create_small_df, stage

_DECIMALS = 9
# Sentinel factor added to every row, so its counts are the totals for the whole table.
_ALL_ROWS_FACTOR = 0


def remove_invalid_outcomes(df: DataFrame, outcome: str) -> RemovalRule:
    """Return a rule that removes rows whose outcome is neither 0 nor 1."""
    return RemovalRule(df, outcome, ~null_as_false(named(outcome).isin(0, 1)))


def rank_factors(
    df: DataFrame, outcome: str, flags: Sequence[str], answers: Sequence[str]
) -> DataFrame:
    """Rank the non-constant factors by correlation with the outcome, using rows whose outcome is 0 or 1.

    Each flag is a base factor under its upper-cased name, active only where it equals 1. Each answer column expands
    to the same indicators as in ``one_hot``.

    Returns one row per factor. ``factor_a`` and ``factor_b`` name an interaction's components in code-point order,
    and are equal for a base factor. ``n_rows`` counts the rows where the factor is 1, and ``n_outcome`` those of them
    with an outcome of 1. ``r`` is the Pearson correlation with the outcome, or 0 if undefined or negligible.
    ``strength_rank`` is the number of factors with a higher absolute correlation, rounded to nine decimals.
    """
    valid_df = remove_invalid_outcomes(df, outcome).kept.selectExpr(
        f"int({sql.quoted(outcome)}) AS outcome",
        *[
            f"IF({sql.quoted(name)} = 1, {-i}L, NULL) AS factor_{i}"
            for i, name in enumerate(flags, 1)
        ],
        *[
            f"string({sql.quoted(name)}) AS answer_{i}"
            for i, name in enumerate(answers)
        ],
    )
    indicators = _build_indicators(valid_df, answers)
    counts = stage(
        _count_factor_pairs(valid_df, indicators, len(flags), len(answers)),
        n_used=f"max(IF(b = {_ALL_ROWS_FACTOR}, n_rows, 0))",
        n_with=f"max(IF(b = {_ALL_ROWS_FACTOR}, n_outcome, 0))",
    )
    n_total, n_positive = (counts.observed[name] or 0 for name in ("n_used", "n_with"))
    covariance = f"double(CAST(n_outcome AS decimal(19)) * {n_total} - CAST(n_rows AS decimal(19)) * {n_positive})"
    r = f"try_divide({covariance}, sqrt({sql.number(n_positive * (n_total - n_positive))} * n_rows * ({n_total} - n_rows)))"
    scored = counts.narrowed(
        lambda pairs_df: pairs_df.filter(f"n_rows < {n_total}")
        .selectExpr("*", f"IF(abs({r}) >= 1e-{_DECIMALS}, {r}, 0D) AS r")
        .selectExpr("*", f"round(abs(r), {_DECIMALS}) AS strength")
    )
    ranked_df = rank_rows(
        scored, "strength", rising="n_weaker", falling="strength_rank"
    )

    flag_rows = [(-i, name.upper()) for i, name in enumerate(flags, 1)]
    flag_names_df = create_small_df(
        df.sparkSession, flag_rows, "factor bigint, name string"
    )
    factor_names = stage(
        indicators.frame.select("factor", "name").distinct().union(flag_names_df)
    )
    for side in "ab":
        ranked_df = lookup_join(
            ranked_df,
            factor_names.narrowed(lambda names_df: names_df.toDF(side, f"name_{side}")),
            [side],
        )
    name_exprs = (
        "least(name_a, name_b) AS factor_a",
        "greatest(name_a, name_b) AS factor_b",
    )
    return ranked_df.selectExpr(
        *name_exprs, "n_rows", "n_outcome", "r", "strength_rank"
    )


def _build_indicators(df: DataFrame, answers: Sequence[str]) -> MaterializedTable:
    """Map each answer index (``place``) and raw value (``spelling``) to an indicator ``name`` and positive ``factor`` ID."""
    answers_sql = sql.array((f"answer_{i}" for i in range(len(answers))), "string")
    raw_values = (
        df.selectExpr(f"posexplode({answers_sql}) AS (place, spelling)")
        .dropna()
        .distinct()
    )
    column_name = F.expr(f"{sql.string_array(answers)}[place]")
    raw_values = stage(
        raw_values.withColumn("name", indicator_name(column_name, F.col("spelling")))
    )
    factor_ids_df = number_rows(
        stage(raw_values.frame.select("name").distinct()), [], ["name"], "factor"
    )
    return stage(lookup_join(raw_values.frame, factor_ids_df, ["name"]))


def _count_factor_pairs(
    df: DataFrame, indicators: MaterializedTable, n_flags: int, n_answers: int
) -> DataFrame:
    """Compute ``n_rows`` and ``n_outcome`` for each pair of factor IDs ``a <= b`` that co-occur in a row."""
    # Join every answer column to the same lookup table so that a single broadcast is reused.
    for i in range(n_answers):
        lookup_exprs = (
            "concat(place, ':', spelling) AS given",
            f"factor AS factor_{n_flags + 1 + i}",
        )
        df = df.withColumn("given", F.concat(F.lit(f"{i}:"), f"answer_{i}"))
        df = lookup_join(
            df,
            indicators.narrowed(lambda lookup_df: lookup_df.selectExpr(*lookup_exprs)),
            ["given"],
        )
    factors_sql = sql.array(
        (f"factor_{i}" for i in range(1, n_flags + n_answers + 1)), "bigint"
    )
    return (
        df.selectExpr(
            "outcome",
            f"sort_array(array_distinct(array_compact({factors_sql}))) AS active",
        )
        .selectExpr(
            "*", f"posexplode(array_append(active, {_ALL_ROWS_FACTOR}L)) AS (first, a)"
        )
        .selectExpr(
            "*",
            "explode(IF(first < size(active), slice(active, first + 1, size(active)), array(a))) AS b",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_rows"), F.sum("outcome").alias("n_outcome"))
    )
