"""Frequency tables, distinct values and answer counts."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.functions.numbers import divide_half_even
from caseload.functions.text import sanitize
from caseload.operators.cleaning import sanitize_texts
from caseload.operators.expressions import aggregate_by
from caseload.operators.joins import join_group_stats
from caseload.operators.ordered import WindowScan, number_rows, scan_groups
from caseload.operators.profile import without_nan
from caseload.operators.reshape import unpivot_columns, union_all
from caseload.operators.staging import create_small_df, stage

NOT_AVAILABLE = "N/A"


def group_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per key combination, excluding rows with a null or NaN key."""
    return (
        without_nan(df)
        .filter(all_not_null(by))
        .groupBy(*map(named, by))
        .agg(F.count("*").alias("n_rows"))
    )


def nullify_incomplete_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set all keys to null if any key is null, so that those rows fall into a single group."""
    return df.withColumns(
        {name: F.when(all_not_null(keys), named(name)) for name in keys}
    )


def most_frequent(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Rank a column's values as ``place`` by descending count, then by value, optionally keeping the top ``limit``."""
    counts_df = group_sizes(df, [column])
    order_by = [-F.col("n_rows"), named(column)]
    top_df = counts_df if limit is None else counts_df.orderBy(*order_by).limit(limit)
    return number_rows(stage(top_df), [], order_by, "place").select(
        "place", named(column), "n_rows"
    )


def frequency_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key combination, in the report format described in ``with_totals``."""
    counts_df = (
        nullify_incomplete_keys(without_nan(df), keys)
        .groupBy(*map(named, keys))
        .agg(F.count("*").alias("n_rows"))
    )
    return with_totals(counts_df, keys)


def frequency_tables(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of many columns in one job: ``column_name``, ``col_value`` as a string, ``by`` and ``n_rows``.

    For each column, rows with a missing value or ``by`` key are counted in a single row of nulls. Columns
    are unpivoted per data type, so only distinct values are cast to string.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    keys = ["col_value", *by]
    clean_df = without_nan(df)
    return union_all(
        nullify_incomplete_keys(
            unpivot_columns(clean_df, by, names, keep_nulls=True), keys
        )
        .groupBy("column_name", *map(named, keys))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("col_value", F.col("col_value").cast("string"))
        for names in columns_by_type.values()
    )


def frequency_tables_with_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend ``frequency_tables`` with each column's non-null count ``n_filled`` and each row's ``share`` of it.

    Shares are rounded to two decimals.
    """
    counts_df = frequency_tables(df, columns)
    column_totals_df = aggregate_by(
        counts_df,
        ["column_name"],
        {"n_filled": "sum(IF(col_value IS NULL, 0, n_rows))"},
    )
    joined_df = counts_df.join(F.broadcast(column_totals_df), "column_name")
    return joined_df.withColumn(
        "share", _share_in_hundredths(F.col("n_rows"), F.col("n_filled")) / 100
    )


def with_totals(
    counts_df: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Format counts as a report with numbered lines, or as one report per ``per`` group, such as ``column_name``.

    ``row_kind`` is ``value`` for the counts in key order, then ``null`` for rows with a missing key, then
    ``total`` for the sum of the value rows. ``share`` is each line's fraction of that total, rounded half to
    even to two decimals. ``running_share`` is the cumulative sum of the rounded shares, so it can exceed 1
    when there is a null line.
    """
    staged_counts = stage(counts_df)
    has_all_keys = all_not_null(keys)
    total = F.zeroifnull(F.sum(F.when(has_all_keys, F.col("n_rows"))))
    totals = stage(
        staged_counts.frame.groupBy(*per).agg(
            total.alias("_total"), F.count("*").alias("_lines")
        )
    )
    share = _share_in_hundredths(F.col("n_rows"), F.col("_total"))
    detail_df = scan_groups(
        join_group_stats(staged_counts.frame, totals, per),
        WindowScan(
            per,
            [~has_all_keys, *keys],
            running={"line_no": F.lit(1), "_running": share},
        ),
    ).withColumns(
        {
            "row_kind": F.when(has_all_keys, "value").otherwise("null"),
            "running_share": F.when(share.isNotNull(), F.col("_running") / 100),
        }
    )
    total_rows_df = totals.frame.withColumns(
        {
            "line_no": F.col("_lines") + 1,
            "row_kind": F.lit("total"),
            "n_rows": F.col("_total"),
        }
    )
    return union_all([detail_df, total_rows_df]).select(
        *per,
        "line_no",
        "row_kind",
        *map(named, keys),
        "n_rows",
        (share / 100).alias("share"),
        "running_share",
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per column, counting null as a value."""
    # Union in the column names so that every column gets a row even if the input is empty.
    names_df = create_small_df(df.sparkSession, zip(columns), "column_name string")
    values_df = union_all([frequency_tables(df, columns), names_df])
    return aggregate_by(values_df, ["column_name"], {"n_categories": "count(n_rows)"})


def distinct_values(
    df: DataFrame, columns: Sequence[str], null_as: str | None = NOT_AVAILABLE
) -> DataFrame:
    """Return the distinct values of columns that share a type, numbered per column in ascending order.

    Values are cast to string and nulls are replaced with ``null_as``. If it is None, values keep their type
    and nulls are dropped.
    """
    values_df = unpivot_columns(df, [], columns, keep_nulls=null_as is not None)
    if null_as is not None:
        values_df = values_df.withColumn(
            "col_value", F.coalesce(F.col("col_value").cast("string"), F.lit(null_as))
        )
    return number_rows(
        stage(values_df.distinct()), ["column_name"], ["col_value"], "value_no"
    )


def answer_counts(
    df: DataFrame, columns: Sequence[str], answers: Sequence[str]
) -> DataFrame:
    """Find the string columns that contain any of the answers and count each answer as ``n_ANSWER``.

    A column qualifies on an exact match, but the counts include all raw values that sanitize to the same
    code. The count is null for an answer that never occurs. Only distinct values are sanitized, not every cell.
    """
    codes = dict.fromkeys(sanitize_texts(df.sparkSession, answers))
    count_exprs = [
        F.sum(F.when(F.col("code") == code, F.col("n_rows"))).alias(f"n_{code.lower()}")
        for code in codes
    ]
    return (
        frequency_tables(df, columns)
        .withColumn("code", sanitize(F.col("col_value")))
        .groupBy("column_name")
        .agg(
            F.bool_or(F.col("col_value").isin(*answers)).alias("_qualifies"),
            *count_exprs,
        )
        .filter("_qualifies")
        .drop("_qualifies")
    )


def _share_in_hundredths(count: Column, total: Column) -> Column:
    return divide_half_even(100 * count, total)
