"""Projections and aggregations from named SQL expressions, as built with ``caseload.functions.sql``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``DataFrame.withColumns``, using SQL expression strings."""
    return df.selectExpr(
        *sql.alias_expressions(
            {name: sql.quoted(name) for name in df.columns} | dict(expressions)
        )
    )


def aggregate_by(
    df: DataFrame, by: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Compute named SQL aggregates per group, or a single global row if ``by`` is empty."""
    keys = [sql.quoted(name) for name in by]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"{sql.named_struct(aggregations)} AS _figures"))
        .selectExpr(*keys, "_figures.*")
    )
