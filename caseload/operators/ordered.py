"""Skew-tolerant window functions: row numbers, running sums, ranks and lags over groups of any size.

A plain window sends a whole group to one task. This module samples the data to find oversized groups and
range-partitions each into slices along its sort order. The window runs per slice, and a small table of
per-slice aggregates carries values across slices. Sampling only picks the boundaries, so results are exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.operators.columns import keep_columns
from caseload.operators.joins import join_group_stats, lookup_join
from caseload.operators.staging import MaterializedTable, checkpoint, stage
from caseload.session import (
    SLICE_ROWS,
    run_concurrently,
    get_shuffle_partitions,
    get_size_limit,
)

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 50
_SAMPLE_SEED = 7

SortKey = str | Column


@dataclass(frozen=True, eq=False)
class WindowScan:
    """Window columns to compute over ordered groups. Each mapping goes from output name to input expression.

    ``running`` is the cumulative sum including the current row and ``totals`` is the group sum; both treat
    null as 0. ``previous`` is the preceding row's value (lag). ``order_by`` lists plain ascending sort keys,
    nulls first, that must uniquely identify a row within its group. Null is a valid group key, and an empty
    ``by`` treats the table as one group.
    """

    by: Sequence[str]
    order_by: Sequence[SortKey]
    running: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)


class _SlicePlan(NamedTuple):
    """The slice boundaries of each oversized group, and the values carried into each slice from the others."""

    cuts: MaterializedTable
    carried: DataFrame


def nulls_last(name: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [named(name).isNull(), named(name)]


def scan_groups(table: DataFrame | MaterializedTable, *scans: WindowScan) -> DataFrame:
    """Add the window columns of one or more scans. The input is read several times, so stage it if it is expensive."""
    df, n_rows = (
        (table.frame, table.n_rows)
        if isinstance(table, MaterializedTable)
        else (table, table.count())
    )
    for scan, slice_plan in zip(scans, _plan_slices(df, n_rows, scans)):
        df = _apply_scan(df, scan, slice_plan)
    return df


def number_rows(
    table: DataFrame | MaterializedTable,
    by: Sequence[str],
    order_by: Sequence[SortKey],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each group, or null where any group key is null."""
    return number_rows_by_each(table, {name: by}, order_by)


def number_rows_by_each(
    table: DataFrame | MaterializedTable,
    groupings: Mapping[str, Sequence[str]],
    order_by: Sequence[SortKey],
) -> DataFrame:
    """Apply ``number_rows`` for several groupings, given as a mapping from output name to group keys."""
    numbered_df = scan_groups(
        table,
        *[
            WindowScan(by, order_by, running={name: F.lit(1)})
            for name, by in groupings.items()
        ],
    )
    return numbered_df.withColumns(
        {name: F.when(all_not_null(by), named(name)) for name, by in groupings.items()}
    )


def rank_rows(
    table: DataFrame | MaterializedTable, column: str, rising: str, falling: str
) -> DataFrame:
    """Add ascending (``rising``) and descending (``falling``) ranks: the counts of rows with smaller and greater values.

    Ranks are 0-based and ties share the lowest rank. Null values get a null rank.
    """
    df = stage(table).frame
    counts = stage(
        df.filter(all_not_null([column]))
        .groupBy(named(column))
        .agg(F.count("*").alias("_ties"))
    )
    tie_count = F.col("_ties")
    ranks = scan_groups(
        counts,
        WindowScan(
            [], [column], running={"_through": tie_count}, totals={"_all": tie_count}
        ),
    ).select(
        named(column),
        (F.col("_through") - tie_count).alias(rising),
        (F.col("_all") - F.col("_through")).alias(falling),
    )
    return lookup_join(df, ranks, [column])


def _plan_slices(
    df: DataFrame, n_rows: int, scans: Sequence[WindowScan]
) -> list[_SlicePlan | None]:
    """Build a slice plan for each scan from one shared sample, or None where every group fits in one slice.

    Slice size grows with the table, so both tables in a plan have at most about ``_MAX_SLICES`` entries.
    """
    spark = df.sparkSession
    n_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    rows_per_slice = max(get_size_limit(spark, SLICE_ROWS), n_rows // n_slices)
    if n_rows <= rows_per_slice:
        return [None] * len(scans)

    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_structs = [
        F.struct(
            _composite_key(scan.by).alias("_keys"),
            _composite_key(scan.order_by).alias("_place"),
        )
        for scan in scans
    ]
    sample = df.sample(samples_per_slice / rows_per_slice, _SAMPLE_SEED).select(
        key_structs
    )
    sample = sample.toDF(*[f"scan_{i}" for i in range(len(scans))])
    sample = checkpoint(sample) if len(scans) > 1 else sample
    samples = [sample.select(f"{name}.*") for name in sample.columns]
    return run_concurrently(
        spark,
        [
            partial(_build_slice_plan, df, *pair, samples_per_slice)
            for pair in zip(scans, samples)
        ],
    )


def _build_slice_plan(
    df: DataFrame, scan: WindowScan, sample: DataFrame, samples_per_slice: int
) -> _SlicePlan | None:
    boundaries = stage(
        sample.selectExpr(
            "*", "row_number() OVER (PARTITION BY _keys ORDER BY _place) AS _nth"
        )
        .filter(f"_nth % {samples_per_slice} = 0")
        .groupBy("_keys")
        .agg(F.expr("sort_array(collect_list(_place)) AS _cuts"))
        .withColumn("_large_group", F.monotonically_increasing_id()),
        most="max(size(_cuts))",
    )
    return (
        _SlicePlan(
            boundaries,
            checkpoint(
                _compute_slice_carries(_assign_slices(df, scan, boundaries), scan)
            ),
        )
        if boundaries.n_rows
        else None
    )


def _assign_slices(
    df: DataFrame, scan: WindowScan, boundaries: MaterializedTable
) -> DataFrame:
    """Add each row's ``_large_group`` ID (null unless its group is oversized) and ``_slice`` index in that group."""
    if scan.by:
        sliced_df = df.join(
            F.broadcast(boundaries.frame),
            _composite_key(scan.by) == F.col("_keys"),
            "left",
        )
    else:
        sliced_df = join_group_stats(df, boundaries, [])
    sliced_df = sliced_df.withColumns(
        {"_place": _composite_key(scan.order_by), "_slice": F.lit(0)}
    )
    # Binary search for the number of boundaries before the row, resolving one bit per iteration.
    for bit in reversed(range(boundaries.observed["most"].bit_length())):
        candidate = f"_slice + {2**bit}"
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.expr(f"IF(get(_cuts, {candidate} - 1) < _place, {candidate}, _slice)"),
        )
    return sliced_df


def _compute_slice_carries(sliced_df: DataFrame, scan: WindowScan) -> DataFrame:
    slice_aggregates = (
        sliced_df.filter("_large_group IS NOT NULL")
        .groupBy("_large_group", "_slice")
        .agg(
            *[
                F.sum(value).alias(name)
                for name, value in {**scan.running, **scan.totals}.items()
            ],
            *[
                F.max_by(value, "_place").alias(name)
                for name, value in scan.previous.items()
            ],
        )
    )
    window = Window.partitionBy("_large_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carries = F.struct(
        *[
            F.sum(named(name)).over(preceding_window).alias(name)
            for name in scan.running
        ],
        *[F.sum(named(name)).over(full_window).alias(name) for name in scan.totals],
        *[F.lag(named(name)).over(window).alias(name) for name in scan.previous],
    )
    return slice_aggregates.select("_large_group", "_slice", carries.alias("_carried"))


def _apply_scan(
    df: DataFrame, scan: WindowScan, slice_plan: _SlicePlan | None
) -> DataFrame:
    input_df, partition_keys = df, list(scan.by)
    if slice_plan:
        input_df = _assign_slices(df, scan, slice_plan.cuts).join(
            F.broadcast(slice_plan.carried), ["_large_group", "_slice"], "left"
        )
        partition_keys.append("_slice")

    def get_carry(name: str) -> Column:
        return F.col("_carried")[name] if slice_plan else F.lit(None)

    window = Window.partitionBy(*_columns(partition_keys)).orderBy(
        *_columns(scan.order_by)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name, value in scan.running.items():
        new_columns[name] = F.zeroifnull(
            F.sum(value).over(running_window)
        ) + F.zeroifnull(get_carry(name))
    for name, value in scan.totals.items():
        new_columns[name] = F.coalesce(
            get_carry(name), F.sum(value).over(full_window), F.lit(0)
        )
    for name, value in scan.previous.items():
        is_first_in_slice = F.row_number().over(window) == 1
        new_columns[name] = F.when(is_first_in_slice, get_carry(name)).otherwise(
            F.lag(value).over(window)
        )
    return keep_columns(input_df.withColumns(new_columns), [*df.columns, *new_columns])


def _columns(keys: Sequence[SortKey]) -> list[Column]:
    return [named(key) if isinstance(key, str) else key for key in keys]


def _composite_key(keys: Sequence[SortKey]) -> Column:
    """Combine keys into one struct, which compares field by field and treats nulls as equal."""
    return F.struct(
        *[
            column.alias(f"key_{i}")
            for i, column in enumerate(_columns(keys) or [F.lit(0)])
        ]
    )
