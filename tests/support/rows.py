"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb

from caseload.operators.staging import create_small_df


def table(spark, schema, *rows):
    """Create a DataFrame from the given rows, treating each non-tuple value as a single-column row."""
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def values(df, expression):
    """Evaluate an expression on a small DataFrame and collect the results in row order."""
    return [row[0] for row in df.select(expression).collect()]


def assert_rows(df, expected):
    actual = df.toArrow()
    _assert_rows_equal(
        list(zip(*(column.to_pylist() for column in actual.columns))), expected
    )


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_rows_equal(actual, expected):
    expected = [tuple(row) for row in expected]
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    fractional_mask = [isinstance(value, float | Decimal) for value in row]
    return [
        f"{float(value) + 0.0:.6g}" if is_fractional else repr(value)
        for value, is_fractional in zip(row, fractional_mask)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def count_size_estimate_digits(df) -> int:
    """Return the number of digits in the optimized plan's `sizeInBytes` estimate."""
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
