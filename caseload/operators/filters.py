"""Row and column filters, with reporting on what was removed."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import all_of, null_as_false, named
from caseload.operators.columns import drop_columns, keep_columns
from caseload.operators.reshape import union_all
from caseload.operators.staging import checkpoint, create_small_df

_PROBE_ROWS = 1000


@dataclass(frozen=True, eq=False)
class RemovalRule:
    """A rule that removes rows based on one column's value. Rows where the condition is null are kept."""

    df: DataFrame
    column: str
    condition: Column

    @property
    def kept(self) -> DataFrame:
        """The remaining rows."""
        return self.df.filter(~null_as_false(self.condition))

    @property
    def removed(self) -> DataFrame:
        """The removed rows."""
        return self.df.filter(self.condition)

    def report(self, weight: str | None = None) -> DataFrame:
        """Report ``n_rows`` and ``share`` of the input per removed ``value``, plus ``removed`` and ``remaining`` totals.

        For pre-aggregated input, ``weight`` names the column that holds each group's row count.
        """
        is_removed = null_as_false(self.condition)
        removed_value = F.when(is_removed, named(self.column))
        n_rows = (F.sum(named(weight)) if weight else F.count("*")).alias("n_rows")
        counts_df = checkpoint(
            self.df.groupBy(
                is_removed.alias("removed"), removed_value.alias("col_value")
            ).agg(n_rows)
        )
        totals = dict(counts_df.groupBy("removed").sum("n_rows").collect())
        summary_rows = [
            ("removed", totals.get(True, 0)),
            ("remaining", totals.get(False, 0)),
        ]
        report_dfs = [
            counts_df.filter("removed").select(
                F.lit("value").alias("row_kind"), "col_value", "n_rows"
            ),
            create_small_df(
                self.df.sparkSession, summary_rows, "row_kind string, n_rows bigint"
            ),
        ]
        return union_all(report_dfs).withColumn(
            "share", F.try_divide("n_rows", F.lit(sum(totals.values())))
        )


def remove_values(df: DataFrame, column: str, values: Sequence) -> RemovalRule:
    """Return a rule that removes rows matching any of the values. Unlike ``NOT IN``, it keeps nulls."""
    return RemovalRule(df, column, named(column).isin(list(values)))


def filter_all_equal(
    df: DataFrame, columns: Sequence[str], value: object = 0
) -> DataFrame:
    """Return the rows where all the given columns equal ``value``. Nulls never match."""
    return df.filter(all_of(named(name) == value for name in columns))


def find_constant_columns(
    df: DataFrame, columns: Sequence[str], values: Sequence[float] = (0, 1)
) -> list[str]:
    """Return the numeric columns that are constant and equal to one of ``values``. Nulls never match.

    A single mismatch rules a column out, so checking the first rows eliminates most columns and the full
    scan reads only the remaining candidates.
    """
    sample_rows = keep_columns(df, columns).take(_PROBE_ROWS)
    candidates = [
        (name, x)
        for i, name in enumerate(columns)
        for x in values
        if all(row[i] == x for row in sample_rows)
    ]
    if candidates:
        checks = [
            f"bool_and({sql.quoted(name)} <=> {sql.number(x)}) IS NOT FALSE"
            for name, x in candidates
        ]
        candidates = compress(candidates, df.selectExpr(*checks).first())
    return list(dict.fromkeys(name for name, _ in candidates))


def drop_constant_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop any of the given columns that are all 0 or all 1."""
    return drop_columns(df, find_constant_columns(df, columns))
