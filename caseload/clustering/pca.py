"""Principal components of min-max scaled features, fitted for all categories in one pass."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import (
    Arrays,
    Result,
    concat_results,
    coalesce_batches,
    split_by_key,
    to_arrow,
)
from caseload.clustering.folds import update_model
from caseload.clustering.group_map import map_groups, reduce_groups
from caseload.clustering.points import CATEGORY, Points
from caseload.operators.staging import MaterializedTable, spread, stage
from caseload.sources.datasets import DatasetStore

SCREE_DROP_THRESHOLD = 0.01
_ZERO_VARIANCE_TOLERANCE = 1e-10
_LOADING_TIE_TOLERANCE = 1e-9
_MAX_BUFFERED_CATEGORIES = 10_000
_MOMENTS_SCHEMA = (
    "n_rows long, least array<double>, greatest array<double>, mean array<double>"
)
_SCATTER_SCHEMA = f"{_MOMENTS_SCHEMA}, scatter array<array<double>>"


@dataclass(frozen=True)
class Projection:
    """The transform from features to PCA scores and its inverse, with one row per category in ``table``."""

    table: MaterializedTable
    n_dims: int

    @classmethod
    def of(cls, table: MaterializedTable) -> Self:
        """Create a projection from a components table with ``n_comps`` and ``whiten`` columns."""
        if table.is_small:
            return cls(table, max(table.local_copy["n_comps"].to_pylist(), default=1))
        return cls(table, table.frame.agg(F.max("n_comps")).first()[0] or 1)

    @classmethod
    def load(cls, store: DatasetStore) -> Self:
        """Load a projection written by ``save``."""
        return cls.of(stage(store.load("components")))

    def save(self, store: DatasetStore) -> None:
        """Save the scaling and components as the plain table ``components``."""
        store.save("components", self.table.frame)

    def scores(self, df: DataFrame, vector_column: str) -> DataFrame:
        """Replace a column of feature vectors with their scores in ``point``. Unfitted categories are dropped."""
        return self._mapped(df, vector_column, project, "point")

    def features(self, df: DataFrame, vector_column: str) -> DataFrame:
        """Replace a column of scores with ``features``, their inverse transform in the original feature units."""
        return self._mapped(df, vector_column, _inverse_transform, "features")

    def points(self, feature_points: Points) -> Points:
        """Project weighted points into score space and checkpoint them for later passes."""
        scored = self.scores(spread(feature_points.frame, "point_id"), "point")
        points = Points(scored, feature_points.keys, self.n_dims).stored()
        if points.keys != (CATEGORY,) or not self.table.is_small:
            return points
        category_names = self.table.local_copy[CATEGORY].cast("binary").to_pylist()
        return replace(
            points,
            n_groups=len(category_names),
            name_bytes=max(map(len, category_names), default=0),
        )

    def _mapped(
        self, df: DataFrame, input_column: str, transform: Callable, output_column: str
    ) -> DataFrame:
        passthrough_columns = [
            name for name in df.columns if name not in (CATEGORY, input_column)
        ]
        return map_groups(
            df,
            self.table,
            [CATEGORY],
            lambda rows, model: {output_column: transform(rows[input_column], model)},
            f"{output_column} array<double>",
            passthrough_columns,
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Fitted PCA per category: ``n_rows``, each feature's range and mean, and all ``eigenvalues`` with their ``axes``."""

    table: MaterializedTable
    n_features: int

    def projection(self, n_comps: int | Column, whiten: bool) -> Projection:
        """Return a projection onto the first ``n_comps`` components, given as an int or an expression on ``table``.

        Whitened scores have sample variance 1. A zero-variance component always scores 0.
        """
        configured_table = self.table.with_numbers(
            n_comps=F.lit(n_comps), whiten=F.lit(whiten)
        )
        return (
            Projection(configured_table, n_comps)
            if isinstance(n_comps, int)
            else Projection.of(configured_table)
        )

    def scree(self) -> DataFrame:
        """Return one row per component with the drop to the next eigenvalue; the last wraps around to the first."""
        next_eigenvalue = F.get("eigenvalues", (F.col("pos") + 1) % self.n_features)
        drop = F.col("col") - next_eigenvalue
        return self.table.frame.select(
            CATEGORY, "eigenvalues", F.posexplode("eigenvalues")
        ).select(
            CATEGORY,
            (F.col("pos") + 1).alias("component_no"),
            F.col("col").alias("eigenvalue"),
            drop.alias("drop_to_next"),
            (drop > SCREE_DROP_THRESHOLD).alias("is_steep"),
        )


def fit_components(points: Points, min_rows: int = 1) -> PrincipalComponents:
    """Fit PCA for each category that has at least ``min_rows`` rows.

    Every partition is pre-aggregated to one set of moments per category, and only these are shuffled. Scaling is
    linear, so it is applied to the merged covariance matrix and needs no separate pass.
    """
    weighted = points.frame.select(CATEGORY, "point", "weight")
    partials = stage(
        weighted.mapInArrow(
            _moments_per_partition, f"{CATEGORY} string, {_SCATTER_SCHEMA}"
        )
    )
    if not partials.is_small:
        # With this many partitions, one task per category would be a bottleneck, so salt and aggregate in two stages.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.lit(math.isqrt(partials.n_rows)),
        )
        partials = partials.narrowed(
            lambda df: reduce_groups(
                df.withColumn("salt", salt),
                [CATEGORY, "salt"],
                "n_rows",
                _merged,
                _SCATTER_SCHEMA,
            )
        )
    schema = f"{_MOMENTS_SCHEMA}, eigenvalues array<double>, axes array<array<double>>"
    return PrincipalComponents(
        update_model(
            partials, [CATEGORY], partial(_eigendecompose, min_rows), schema, "n_rows"
        ),
        points.n_dims,
    )


def min_components() -> Column:
    """Return an expression on ``eigenvalues`` for the first component number followed by a steep scree drop, plus one."""
    return F.array_min(_find_scree_drops()) + 1


def max_components() -> Column:
    """Return an expression on ``eigenvalues`` for the last component number followed by a steep scree drop."""
    return F.array_max(_find_scree_drops())


def project(features: np.ndarray, model: Arrays) -> np.ndarray:
    """Compute the scores of feature vectors from their category's row of ``Projection.table``. Runs inside a task."""
    mean, feature_range, axes, score_scales = _get_projection_params(model)
    loadings = axes.T * np.outer(
        _safe_reciprocal(feature_range), _safe_reciprocal(score_scales)
    )
    # Avoid matmul: its rounding can depend on a row's position in the batch, and equal rows must get equal scores.
    return sum(
        np.outer(column, loading)
        for column, loading in zip((features - mean).T, loadings)
    )


def _find_scree_drops() -> Column:
    return F.transform(
        "eigenvalues",
        lambda value, i: F.when(
            value - F.get("eigenvalues", i + 1) > SCREE_DROP_THRESHOLD, i + 1
        ),
    )


def _merge_moments(
    weights: np.ndarray,
    means: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    scatter: np.ndarray | float,
) -> Result:
    """Merge partial moments into one row. Sums of squares stay centred, so large offsets don't lose precision."""
    mean = weights @ means / weights.sum()
    between_scatter = (means - mean).T * weights @ (means - mean)
    row = {
        "n_rows": weights.sum(),
        "least": mins.min(axis=0),
        "greatest": maxs.max(axis=0),
        "mean": mean,
        "scatter": scatter + between_scatter,
    }
    return {name: np.asarray(value)[None] for name, value in row.items()}


def _merged(parts: Arrays | Result) -> Result:
    return _merge_moments(
        parts["n_rows"],
        parts["mean"],
        parts["least"],
        parts["greatest"],
        parts["scatter"].sum(axis=0),
    )


def _moments_per_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments: dict[str, Result] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        if moments:
            columns = {
                name: to_arrow([values])
                for name, values in concat_results(list(moments.values())).items()
            }
            yield pa.record_batch({CATEGORY: list(moments), **columns})
            moments.clear()

    for table in coalesce_batches(batches):
        for (category,), rows in split_by_key(table, [CATEGORY])[1].items():
            batch_moments = _merge_moments(
                rows["weight"], rows["point"], rows["point"], rows["point"], 0.0
            )
            moments[category] = (
                _merged(concat_results([moments[category], batch_moments]))
                if category in moments
                else batch_moments
            )
        if len(moments) > _MAX_BUFFERED_CATEGORIES:
            yield from flush()
    yield from flush()


def _eigendecompose(min_rows: int, partials: Arrays) -> Result:
    """Return a category's components as one row, or no rows if it has fewer than ``min_rows`` input rows."""
    moments = _merged(partials)
    scale = _safe_reciprocal(moments["greatest"][0] - moments["least"][0])
    covariance = (
        moments["scatter"][0]
        * np.outer(scale, scale)
        / max(moments["n_rows"][0] - 1, 1)
    )
    ascending_eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = np.where(
        ascending_eigenvalues < _ZERO_VARIANCE_TOLERANCE, 0.0, ascending_eigenvalues
    )[::-1]
    axes = eigenvectors.T[::-1]

    # Eigenvector signs are arbitrary, so make the largest-magnitude loading positive (the first one on ties).
    magnitudes = np.abs(axes)
    largest_idx = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _LOADING_TIE_TOLERANCE
    ).argmax(axis=1)
    signs = np.sign(np.take_along_axis(axes, largest_idx[:, None], axis=1))
    row = {**moments, "eigenvalues": eigenvalues[None], "axes": (axes * signs)[None]}
    return {name: values[moments["n_rows"] >= min_rows] for name, values in row.items()}


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values > 0)


def _get_projection_params(
    model: Arrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature means and ranges, the retained axes, and the scale factor of each score."""
    retained = slice(model["n_comps"][0])
    variances = model["eigenvalues"][0][retained]
    score_scales = np.sqrt(variances) if model["whiten"][0] else np.sign(variances)
    return (
        model["mean"][0],
        model["greatest"][0] - model["least"][0],
        model["axes"][0][retained],
        score_scales,
    )


def _inverse_transform(scores: np.ndarray, model: Arrays) -> np.ndarray:
    mean, feature_range, axes, score_scales = _get_projection_params(model)
    return np.where(
        feature_range > 0,
        (scores * score_scales) @ axes * feature_range + mean,
        model["least"][0],
    )
