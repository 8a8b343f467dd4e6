"""Reshape DataFrames: unpivot, pivot, explode arrays and union by name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_of, named
from caseload.functions.sql import quoted
from caseload.operators.columns import get_columns_except
from caseload.operators.staging import collect_at_most

MAX_GENERATED_COLUMNS = 10_000


class ExplodeResult(NamedTuple):
    """The exploded rows, and the input rows rejected because their arrays differ in length."""

    rows: DataFrame
    uneven: DataFrame


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot columns of a common type to long format, with one ``column_name``/``col_value`` row per cell."""
    if not columns:
        null_columns = {
            "column_name": F.lit(None).cast("string"),
            "col_value": F.lit(None),
        }
        return df.select(*map(named, id_cols)).withColumns(null_columns).limit(0)
    long_df = df.unpivot(
        list(map(quoted, id_cols)),
        list(map(quoted, columns)),
        "column_name",
        "col_value",
    )
    return long_df if keep_nulls else long_df.dropna(subset=["col_value"])


def pivot(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    agg_expr: Column,
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot to wide format, with one ``agg_expr`` column per value of ``pivot_col``. Missing combinations are null.

    Pass ``values`` to skip the scan for distinct pivot values.
    """
    if values is None:
        distinct_df = df.select(named(pivot_col)).dropna().distinct()
        values = sorted(
            row[0]
            for row in collect_at_most(
                distinct_df, MAX_GENERATED_COLUMNS, f"values of {pivot_col}"
            )
        )
    return df.groupBy(*map(named, by)).pivot(pivot_col, list(values)).agg(agg_expr)


def explode_parallel_arrays(
    df: DataFrame,
    array_cols: Sequence[str],
    fill_value: object = "",
    position_col: str = "element_no",
) -> ExplodeResult:
    """Zip and explode parallel arrays into one row per 1-based position, repeating the other columns.

    A row whose arrays are all empty or null is kept as one row with position 0. ``fill_value`` replaces its
    missing elements, and any null elements, in every array whose element type it can be cast to.
    """
    lengths = [F.coalesce(F.array_size(named(name)), F.lit(0)) for name in array_cols]
    lengths_match = all_of(length == lengths[0] for length in lengths[1:])
    other_cols = [named(name) for name in get_columns_except(df, array_cols)]
    exploded_df = df.filter(lengths_match).select(
        *other_cols,
        F.posexplode_outer(F.arrays_zip(*map(named, array_cols))).alias(
            "_place", "_elements"
        ),
    )
    filled_cols = [
        F.coalesce(
            F.col("_elements")[name],
            F.lit(fill_value).try_cast(df.schema[name].dataType.elementType),
        ).alias(name)
        for name in array_cols
    ]
    result_df = exploded_df.select(
        *other_cols,
        F.coalesce(F.col("_place") + 1, F.lit(0)).alias(position_col),
        *filled_cols,
    )
    return ExplodeResult(result_df, df.filter(~lengths_match))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Like ``union_all``, but prepend a column with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
