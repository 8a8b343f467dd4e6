"""Min-max scaling, and imputation of sentinel values from column statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import null_as_false, named
from caseload.functions.numbers import nan_to_null
from caseload.operators.columns import columns_by_prefixes, keep_columns
from caseload.operators.expressions import aggregate_by, with_expressions
from caseload.operators.joins import lookup_join
from caseload.operators.quantiles import compute_quantiles
from caseload.operators.reshape import unpivot_columns


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's finite min (``NAME_least``) and max (``NAME_greatest``), globally or per group."""
    aggregates = {}
    for name in columns:
        x = f"double({sql.quoted(name)})"
        finite_sql = f"IF(abs({x}) < double('inf'), {x}, NULL)"
        aggregates |= {
            f"{name}_least": f"min({finite_sql})",
            f"{name}_greatest": f"max({finite_sql})",
        }
    return aggregate_by(df, by, aggregates)


def scale_by_ranges(df: DataFrame, columns: Sequence[str], ranges: Row) -> DataFrame:
    """Min-max scale columns using a row from ``compute_column_ranges``. Results outside [0, 1] are not clipped."""
    return _apply_min_max_scaling(
        df, columns, lambda bound_name: sql.number(ranges[bound_name])
    )


def min_max_scale(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Scale columns to [0, 1], globally or per group. Constant columns become 0 and nulls are preserved."""
    if not columns:
        return df
    ranges = compute_column_ranges(df, columns, by)
    if not by:
        return scale_by_ranges(df, columns, ranges.first())
    return keep_columns(
        _apply_min_max_scaling(lookup_join(df, ranges, by), columns, sql.quoted),
        df.columns,
    )


def min_max_scale_by_prefix(
    df: DataFrame, prefixes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Min-max scale the columns matching ``prefixes`` and move them to the front, in prefix order."""
    matching_cols = columns_by_prefixes(df, prefixes)
    return keep_columns(
        min_max_scale(df, matching_cols, by), matching_cols + df.columns
    )


def impute_sentinel_values(
    df: DataFrame, sentinels: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add ``NAME_mean`` and ``NAME_median``: copies of each column with its "unknown" sentinel values imputed.

    The mean and exact median are computed from the column's finite, non-sentinel values. Nulls are not imputed.
    """

    def is_sentinel(name: str) -> Column:
        return null_as_false(named(name).isin(list(sentinels[name])))

    masked_df = df.select(
        *[
            F.when(~is_sentinel(name), named(name).cast("double")).alias(name)
            for name in sentinels
        ]
    )
    stats_df = compute_quantiles(
        unpivot_columns(masked_df, [], list(sentinels)),
        "col_value",
        {"median": 0.5},
        ["column_name"],
    )
    stats_by_column = {row.column_name: row.asDict() for row in stats_df.collect()}

    def impute(name: str, strategy: str) -> Column:
        original_value = nan_to_null(named(name).cast("double"))
        return F.when(
            is_sentinel(name), stats_by_column.get(name, {}).get(strategy)
        ).otherwise(original_value)

    return df.withColumns(
        {
            f"{name}_{strategy}": impute(name, strategy)
            for name in sentinels
            for strategy in ("mean", "median")
        }
    )


def _apply_min_max_scaling(
    df: DataFrame, columns: Sequence[str], get_bound_sql: Callable[[str], str]
) -> DataFrame:
    def build_scaling_sql(name: str) -> str:
        x = sql.quoted(name)
        x_min = get_bound_sql(f"{name}_least")
        x_max = get_bound_sql(f"{name}_greatest")
        return f"IF({x_max} > {x_min}, try_divide({x} - {x_min}, {x_max} - {x_min}), IF({x} IS NULL, NULL, 0D))"

    return with_expressions(df, {name: build_scaling_sql(name) for name in columns})
