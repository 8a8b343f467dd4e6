"""One-hot and label encoding of categorical columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import named
from caseload.functions.text import sanitize
from caseload.operators.columns import (
    keep_columns,
    get_numeric_columns,
    require_distinct_names,
)
from caseload.operators.expressions import with_expressions
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.reshape import MAX_GENERATED_COLUMNS, unpivot_columns
from caseload.operators.staging import MaterializedTable, collect_at_most, stage

_NULL_LABEL = "nan"
_DEFAULT_PREFIX = "DUM"


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    prefix: str = _DEFAULT_PREFIX,
    with_null: bool = False,
    max_columns: int = MAX_GENERATED_COLUMNS,
) -> DataFrame:
    """Add a 0/1 indicator column per value, named ``PREFIX_COLUMN_VALUE`` in sanitized form.

    Raw values that sanitize to the same name share a column, with no limit on their number. Null sets no
    indicator unless ``with_null`` adds one for it. Numeric columns need no encoding and are only copied.
    Exceeding ``max_columns`` indicators raises an error; ``FeatureLayout`` supports any number in a single array.
    """
    numeric_columns = [name for name in columns if name in get_numeric_columns(df)]
    categorical_columns = [name for name in columns if name not in numeric_columns]
    indicator = indicator_name(F.col("column_name"), F.col("col_value"), prefix)
    indicator_lookup = stage(
        _distinct_raw_values(df, categorical_columns, with_null).withColumn(
            "indicator", indicator
        )
    )

    conditions = defaultdict(list)
    for column, name in _collect_sorted_pairs(
        indicator_lookup.frame.select("column_name", "indicator").distinct(),
        categorical_columns,
        max_columns,
    ):
        conditions[name].append(
            f"_indicator_{categorical_columns.index(column)} = {sql.text(name)}"
        )
    new_columns = {
        f"{prefix}_{name}".lstrip("_").upper(): sql.quoted(name)
        for name in numeric_columns
    }
    require_distinct_names([*df.columns, *new_columns, *conditions])
    new_columns |= {
        name: f"IF({' OR '.join(predicates)}, 1, 0)"
        for name, predicates in conditions.items()
    }

    # Looking up each raw value's indicator is cheaper than sanitizing every cell.
    joined_df = df
    for i, column in enumerate(categorical_columns):
        joined_df = _with_indicator_name(
            joined_df, column, indicator_lookup, with_null, into=f"_indicator_{i}"
        )
    return keep_columns(
        with_expressions(joined_df, new_columns), [*df.columns, *new_columns]
    )


def indicator_name(
    column: Column, value: Column, prefix: str = _DEFAULT_PREFIX
) -> Column:
    """Build the sanitized indicator name for a column name and value."""
    return sanitize(F.concat_ws("_", F.lit(prefix), column, value))


def active_flags(columns: Sequence[str]) -> Column:
    """Return a row's flags in sparse form: the names of those that are neither 0 nor null, in column order."""
    return F.expr(
        sql.names_where({name: f"{sql.quoted(name)} <> 0" for name in columns})
    )


def label_encode(df: DataFrame, column: str, into: str) -> DataFrame:
    """Add each value's zero-based index among the column's sorted distinct values. Nulls stay null."""
    distinct_values = stage(
        df.select(named(column)).filter(named(column).isNotNull()).distinct()
    )
    codes_df = number_rows(distinct_values, [], [column], into).withColumn(
        into, named(into) - 1
    )
    return lookup_join(df, codes_df, [column])


def _cast_to_string_sql(column: str, with_null: bool) -> str:
    return f"coalesce(string({sql.quoted(column)}), {sql.text(_NULL_LABEL if with_null else None)})"


def _distinct_raw_values(
    df: DataFrame, columns: Sequence[str], with_null: bool
) -> DataFrame:
    return unpivot_columns(
        with_expressions(
            df, {name: _cast_to_string_sql(name, with_null) for name in columns}
        ),
        [],
        columns,
    ).distinct()


def _collect_sorted_pairs(
    pairs_df: DataFrame, columns: Sequence[str], limit: int
) -> list[tuple[str, str]]:
    pairs = collect_at_most(pairs_df, limit, "categories to encode")
    return sorted(pairs, key=lambda pair: (columns.index(pair[0]), pair[1]))


def _with_indicator_name(
    df: DataFrame,
    column: str,
    indicator_lookup: MaterializedTable,
    with_null: bool,
    into: str,
) -> DataFrame:
    column_lookup = indicator_lookup.narrowed(
        lambda lookup_df: lookup_df.filter(F.col("column_name") == column).selectExpr(
            "col_value AS _text", f"indicator AS {into}"
        )
    )
    return lookup_join(
        with_expressions(df, {"_text": _cast_to_string_sql(column, with_null)}),
        column_lookup,
        ["_text"],
    )
