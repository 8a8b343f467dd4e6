"""Column profiling. Each profile scans the table once for all columns and returns one row per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import all_not_null, named
from caseload.functions.numbers import NUMBER_PATTERN, finite_or_null, nan_to_null
from caseload.operators.columns import (
    get_date_columns,
    get_float_columns,
    get_numeric_columns,
    text_columns,
)
from caseload.operators.expressions import aggregate_by
from caseload.operators.reshape import unpivot_columns, union_all
from caseload.operators.staging import create_small_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.withColumns(
        {name: nan_to_null(named(name)) for name in get_float_columns(df)}
    )


def non_null_counts(df: DataFrame, *by: Column) -> DataFrame:
    """Compute, per group, ``_n_rows`` and the per-column partial aggregates that ``profile_completeness`` merges."""
    float_cols = get_float_columns(df)
    numeric_cols = get_numeric_columns(df)
    aggregates = {"_n_rows": "count(1)"}
    for i, name in enumerate(df.columns):
        col_sql = sql.quoted(name)
        aggregates[f"_filled_{i}"] = (
            f"count(nanvl({col_sql}, NULL))"
            if name in float_cols
            else f"count({col_sql})"
        )
        if name in numeric_cols:
            aggregates[f"_negative_{i}"] = f"bool_or({col_sql} < 0)"
    counts = df.groupBy(*by).agg(F.expr(f"{sql.named_struct(aggregates)} AS _figures"))
    return counts.select("*", "_figures.*").drop("_figures")


def profile_completeness(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Report each column's missing (null or NaN) and non-missing counts, negative-value flag and rank by missing count.

    Pass the table's ``non_null_counts``, with any grouping, as ``counts`` to avoid scanning the table.
    """
    numeric_cols = get_numeric_columns(df)
    structs = []
    for i, name in enumerate(df.columns):
        non_null_count = f"zeroifnull(sum(_filled_{i}))"
        has_negative = (
            f"bool_or(_negative_{i}) IS TRUE" if name in numeric_cols else "NULL"
        )
        structs.append(
            sql.named_struct(
                {
                    "filled": non_null_count,
                    "name": sql.text(name),
                    "negative": has_negative,
                }
            )
        )
    totals = (non_null_counts(df) if counts is None else counts).selectExpr(
        "zeroifnull(sum(_n_rows)) AS n_rows",
        f"sort_array(array({', '.join(structs)})) AS by_filled",
    )
    return totals.selectExpr("n_rows", "posexplode(by_filled)").selectExpr(
        "col.name AS column_name",
        "n_rows - col.filled AS n_missing",
        "col.filled AS n_filled",
        "col.filled < n_rows AS any_missing",
        "col.filled = 0 AS all_missing",
        "boolean(col.negative) AS has_negative",
        "pos + 1 AS missing_rank",
    )


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Classify each column as ``number``, ``date``, ``numeric_text``, ``text`` or ``other``.

    A string column is ``numeric_text`` if all its values are numeric; ``n_not_numeric`` counts those that aren't.
    """
    schema_kinds = dict.fromkeys(get_numeric_columns(df), "number") | dict.fromkeys(
        get_date_columns(df), "date"
    )
    aggregates = {
        c: {
            "kind": sql.text(schema_kinds.get(c, "other")),
            "n_not_numeric": "bigint(NULL)",
        }
        for c in df.columns
    }
    for name in text_columns(df):
        non_numeric_count = f"count(IF({sql.quoted(name)} NOT RLIKE {sql.text(NUMBER_PATTERN)}, 1, NULL))"
        aggregates[name] = {
            "kind": f"IF({non_numeric_count} = 0, 'numeric_text', 'text')",
            "n_not_numeric": non_numeric_count,
        }
    return _aggregate_per_column(df, aggregates)


def classify_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's zeros and ones and assign a ``verdict``: ``all_0``, ``all_1`` or ``kept``.

    Null counts as neither zero nor one.
    """

    def build_aggregates(name: str) -> dict[str, str]:
        zero_count, one_count = (
            f"count_if({sql.quoted(name)} = {value})" for value in (0, 1)
        )
        verdict = f"CASE count(1) WHEN {zero_count} THEN 'all_0' WHEN {one_count} THEN 'all_1' ELSE 'kept' END"
        return {"n_zero": zero_count, "n_one": one_count, "verdict": verdict}

    return _aggregate_per_column(df, {name: build_aggregates(name) for name in columns})


def count_value_occurrences(df: DataFrame, values: Sequence[str | float]) -> DataFrame:
    """Count the occurrences of each value in each column that contains it.

    Strings are matched against string columns and numbers against numeric columns.
    """

    def find_matches(columns: list[str], search_values: list) -> DataFrame:
        match_exprs = [
            F.when(F.col("col_value") == value, str(value)) for value in search_values
        ]
        matched_value = F.coalesce(*match_exprs, F.lit(None).cast("string")).alias(
            "searched"
        )
        return (
            unpivot_columns(df, [], columns, keep_nulls=True)
            .select("column_name", matched_value)
            .dropna()
        )

    string_values = [v for v in values if isinstance(v, str)]
    numeric_values = [v for v in values if not isinstance(v, str)]
    matches_df = union_all(
        [
            find_matches(text_columns(df), string_values),
            find_matches(get_numeric_columns(df), numeric_values),
        ]
    )
    return aggregate_by(matches_df, ["column_name", "searched"], {"n_rows": "count(1)"})


def approx_distinct_counts(
    df: DataFrame, period_col: str, overall_label: str = "all"
) -> DataFrame:
    """Estimate each column's distinct count per period and overall; null counts as one value.

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate is the union of the per-period sketches.
    Values are hashed first so that the sketches support any data type, as well as nulls and empty strings.
    """
    aggregates = {
        name: {
            "n_rows": "count(1)",
            "sketch": f"hll_sketch_agg({sql.quoted(name)}, {_SKETCH_BITS})",
        }
        for name in df.columns
    }
    hash_exprs = {name: f"xxhash64({sql.quoted(name)})" for name in df.columns}
    hashed_df = df.selectExpr(
        f"string({sql.quoted(period_col)}) AS _period",
        *sql.alias_expressions(hash_exprs),
    )
    periods_sql = (
        f"explode(array_compact(array(_period, {sql.text(overall_label)}))) AS period"
    )
    # Placeholders ensure that each column has an overall row even if the table is empty.
    placeholder_rows = [(name, overall_label, 0) for name in df.columns]
    sketches = [
        _aggregate_per_column(hashed_df, aggregates, ["_period"]).selectExpr(
            "*", periods_sql
        ),
        create_small_df(
            df.sparkSession,
            placeholder_rows,
            "column_name string, period string, n_rows long",
        ),
    ]
    return aggregate_by(
        union_all(sketches),
        ["column_name", "period"],
        {
            "n_rows": "sum(n_rows)",
            "n_distinct": "hll_sketch_estimate(hll_union_agg(sketch))",
        },
    )


def compute_group_statistics(
    df: DataFrame, by: Sequence[str], column: str, prefix: str
) -> DataFrame:
    """Compute each group's row count and the count, min, max and mean of a column's finite values.

    Rows with a null group key are excluded.
    """
    value = finite_or_null(named(column))
    agg_funcs = {"count": F.count, "min": F.min, "max": F.max, "mean": F.avg}
    return (
        df.filter(all_not_null(by))
        .groupBy(*map(named, by))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                func(value).alias(f"{prefix}_{name}")
                for name, func in agg_funcs.items()
            ],
        )
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every column's named SQL aggregates in one pass and unpivot the result to one row per column."""
    structs = [
        sql.named_struct({"column_name": sql.text(name), **column_aggs})
        for name, column_aggs in aggregates.items()
    ]
    return aggregate_by(df, by, {"records": f"array({', '.join(structs)})"}).selectExpr(
        *by, "inline(records)"
    )
