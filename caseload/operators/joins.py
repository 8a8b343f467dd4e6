"""Lookup and one-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import named
from caseload.operators.columns import keep_columns
from caseload.operators.staging import MaterializedTable, stage
from caseload.session import BROADCAST_BYTES, get_size_limit

# Approximate per-row overhead of a broadcast join's hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 64
_JOINS_PER_ROUND = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with one row per key; ``how`` is left, inner, left_semi or left_anti.

    The lookup is materialized to measure its size, and broadcast if small. Otherwise both sides are shuffled
    once, and adaptive query execution splits skewed partitions. Either way ``df`` is scanned once.
    """
    lookup = stage(lookup)
    return _join_lookup(df, lookup.frame, on, how, lookup.is_small)


def node_join(
    df: DataFrame,
    nodes: DataFrame | MaterializedTable,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like ``lookup_join``, for a graph's node table that an iterative algorithm joins repeatedly.

    The driver builds a hash table for each broadcast join, several times the size of these narrow rows, and holds
    all of an iteration's hash tables at once. The nodes are therefore broadcast only if the combined size fits the
    broadcast limit. Otherwise they are shuffled and never pass through the driver.
    """
    nodes = stage(nodes)
    bytes_per_iteration = _JOINS_PER_ROUND * (
        nodes.n_bytes + nodes.n_rows * _HASH_ENTRY_BYTES
    )
    return _join_lookup(
        df,
        nodes.frame,
        on,
        how,
        bytes_per_iteration <= get_size_limit(df.sparkSession, BROADCAST_BYTES),
    )


def join_group_stats(
    df: DataFrame, stats: DataFrame | MaterializedTable, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics. If ``by`` is empty, ``stats`` must have at most one global row."""
    if by:
        return lookup_join(df, stats, by)
    global_stats = stage(stats).frame.selectExpr("struct(*)").scalar()
    return df.withColumn("_figures", global_stats).selectExpr(
        "* EXCEPT (_figures)", "_figures.*"
    )


def translate(
    df: DataFrame,
    column: str,
    mapping_df: DataFrame,
    into: str,
    found: str | None = None,
) -> DataFrame:
    """Add each code's label from a ``(code, label)`` lookup table, falling back to the code if unmatched.

    ``found`` names an optional boolean column that indicates whether the code matched.
    """
    lookup_df = mapping_df.toDF("_code", "_label").withColumn("_found", F.lit(True))
    is_matched = F.col("_found").isNotNull()
    new_columns = {into: F.when(is_matched, F.col("_label")).otherwise(named(column))}
    if found:
        new_columns[found] = is_matched
    joined_df = lookup_join(df.withColumn("_code", named(column)), lookup_df, ["_code"])
    return joined_df.withColumns(new_columns).drop("_code", "_label", "_found")


def translate_code_list(
    df: DataFrame,
    key: str,
    codes_column: str,
    mapping_df: DataFrame,
    into: str,
    unmatched_count_column: str,
) -> DataFrame:
    """Replace an array of codes with an array of their labels from a ``(code, label)`` lookup table.

    Order and duplicates are preserved. An unmatched code yields a null element and is counted in
    ``unmatched_count_column``. ``key`` must be unique per row, so that each array has its original length
    after being exploded and regrouped.
    """
    other_columns = [name for name in df.columns if name not in (key, codes_column)]
    lookup_df = mapping_df.toDF("_code", "_label").withColumn("_found", F.lit(True))
    exploded_df = df.select(
        named(key),
        F.struct(
            *map(named, other_columns),
            F.array_size(named(codes_column)).alias("_length"),
        ).alias("_row"),
        F.posexplode_outer(named(codes_column)).alias("_place", "_code"),
    )
    is_element = F.col("_place").isNotNull()
    grouped_df = (
        lookup_join(exploded_df, lookup_df, ["_code"])
        .groupBy(named(key))
        .agg(
            F.first("_row").alias("_row"),
            F.sort_array(
                F.collect_list(F.when(is_element, F.struct("_place", "_label")))
            ).alias("_labels"),
            F.count_if(is_element & F.col("_found").isNull())
            .cast("int")
            .alias(unmatched_count_column),
        )
    )
    return grouped_df.select(
        named(key),
        *[F.col("_row")[name].alias(name) for name in other_columns],
        F.when(F.col("_row._length").isNotNull(), F.col("_labels._label")).alias(into),
        named(unmatched_count_column),
    )


def outer_join_with_indicator(
    left: DataFrame, right: DataFrame, on: Sequence[str], indicator: str = "presence"
) -> DataFrame:
    """Full outer join two tables that each have one row per key.

    ``indicator`` names the column that records where the key was found: ``left``, ``right`` or ``both``.
    """
    overlapping_columns = sorted(set(left.columns) & set(right.columns) - set(on))
    if overlapping_columns:
        raise ValueError(f"Columns on both sides: {overlapping_columns}")
    marked_left = left.withColumn("_left", F.lit(True))
    marked_right = right.withColumn("_right", F.lit(True))
    side = (
        F.when(F.col("_left").isNull(), "right")
        .when(F.col("_right").isNull(), "left")
        .otherwise("both")
    )
    value_columns = [name for name in left.columns + right.columns if name not in on]
    return marked_left.join(marked_right, list(on), "full").select(
        *map(named, on), side.alias(indicator), *map(named, value_columns)
    )


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    joined_df = df.join(
        lookup_df.hint("broadcast" if broadcast else "merge"), list(on), how
    )
    return keep_columns(joined_df, df.columns + joined_df.columns)
