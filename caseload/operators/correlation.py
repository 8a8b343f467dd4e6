"""Pairwise Pearson correlations, computed over the rows where both columns have finite values."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.operators.expressions import aggregate_by
from caseload.operators.staging import create_small_df

_PERFECT_CORRELATION = 1 - 1e-9
_ROUNDING_TOLERANCE = 1e-13
_PARTIAL_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, aa double, bb double, ab double"


class _PairMoments(NamedTuple):
    """Square moment matrices. Entry (a, b) describes column a over the rows where both a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        # Center each column on its median so that squaring does not lose precision to a large offset.
        medians = np.array(
            [
                np.median(x[mask]) if mask.any() else 0.0
                for x, mask in zip(values.T, is_finite.T)
            ]
        )
        centered = np.where(is_finite, values - medians, 0.0)
        weights = is_finite.astype(float)
        n = weights.T @ weights
        sums = centered.T @ weights
        raw_squares = (centered**2).T @ weights
        offset = sums / np.maximum(n, 1)
        squares = raw_squares - sums * offset
        squares[squares <= _ROUNDING_TOLERANCE * raw_squares] = 0.0
        return cls(
            n,
            medians[:, None] + offset,
            squares,
            centered.T @ centered - sums * offset.T,
        )

    def merged(self, other: Self) -> Self:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return type(self)(
            n,
            np.where(self.n > 0, self.mean + delta * weight, other.mean),
            self.squares + other.squares + self.n * weight * delta**2,
            self.products + other.products + self.n * weight * delta * delta.T,
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair: ``column_a`` (the earlier in ``columns``), ``column_b``, ``n_rows`` and ``r``.

    ``r`` is null if either column is constant over the rows where both are finite. Each partition is
    reduced to its moments with matrix products, which is much cheaper than one ``corr`` per pair.
    """
    numeric_df = df.selectExpr(*[f"double({sql.quoted(name)})" for name in columns])
    partials_df = numeric_df.mapInArrow(_compute_partial_moments, _PARTIAL_SCHEMA)
    # Center the partition means on the largest partition's mean to avoid losing precision to a large offset.
    mean_deltas = [
        f"mean_{x} - max_by(mean_{x}, n) OVER (PARTITION BY a, b) AS step_{x}"
        for x in "ab"
    ]

    def co_moment_sql(x: str, y: str) -> str:
        return f"(sum({x}{y} + n * step_{x} * step_{y}) - try_divide(sum(n * step_{x}) * sum(n * step_{y}), sum(n)))"

    def centered_norm_sql(x: str) -> str:
        return f"IF({co_moment_sql(x, x)} > sum(n * pow({_ROUNDING_TOLERANCE} * mean_{x}, 2)), sqrt({co_moment_sql(x, x)}), NULL)"

    aggregations = {
        "n_rows": "sum(n)",
        "r": f"{co_moment_sql('a', 'b')} / {centered_norm_sql('a')} / {centered_norm_sql('b')}",
    }
    pairs_df = aggregate_by(
        partials_df.selectExpr("*", *mean_deltas), ["a", "b"], aggregations
    )
    names_sql = sql.string_array(columns)
    return pairs_df.selectExpr(
        f"{names_sql}[a] AS column_a", f"{names_sql}[b] AS column_b", "n_rows", "r"
    )


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.3
) -> DataFrame:
    """Return the pairs whose absolute correlation exceeds the threshold, excluding perfect correlations."""
    abs_r = F.abs("r")
    return pairwise_correlations(df, columns).filter(
        (abs_r > threshold + _ROUNDING_TOLERANCE) & (abs_r < _PERFECT_CORRELATION)
    )


def prune_correlated_features(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Greedily select columns in order so that no selected pair has an absolute correlation above the threshold.

    Returns one row per ``feature`` with a ``kept`` flag. For a dropped feature, ``dropped_for`` is the first
    selected column it correlates with, and ``r`` is their correlation.
    """
    correlated_df = pairwise_correlations(df, columns).filter(
        F.abs("r") > threshold + _ROUNDING_TOLERANCE
    )
    r_by_pair = {
        (pair.column_a, pair.column_b): pair.r for pair in correlated_df.collect()
    }
    selected, results = [], []
    for name in columns:
        correlated_with = next(
            (feature for feature in selected if (feature, name) in r_by_pair), None
        )
        if correlated_with is None:
            selected.append(name)
        results.append(
            (
                name,
                correlated_with is None,
                correlated_with,
                r_by_pair.get((correlated_with, name)),
            )
        )
    return create_small_df(
        df.sparkSession,
        results,
        "feature string, kept boolean, dropped_for string, r double",
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = map(_PairMoments.of, batches)
    first = next(moments, None)
    if first is not None:
        n, mean, squares, products = reduce(_PairMoments.merged, moments, first)
        a, b = np.triu_indices(len(n), 1)
        arrays = [
            a,
            b,
            n[a, b].astype(np.int64),
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            arrays, names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        )
