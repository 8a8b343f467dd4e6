"""Input rows for clustering and their deduplicated representation as weighted points."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.geometry import vector_sql
from caseload.functions import sql
from caseload.functions.basics import named
from caseload.operators.joins import lookup_join
from caseload.operators.staging import (
    MaterializedTable,
    checkpoint,
    materialize_on_driver,
    stage,
)
from caseload.session import BROADCAST_BYTES, get_size_limit

CATEGORY = "category"
_DEFAULT_CATEGORY = "all"
# Maximum number of numeric values in a model row, in addition to its category and two vectors.
_MODEL_VALUE_COUNT = 12


@dataclass(frozen=True)
class Points:
    """Distinct points in groups that are analysed independently.

    ``frame`` has the ``keys``, the coordinates ``point``, the ``weight`` (number of rows at the point) and
    ``point_id`` (smallest id among those rows). Within a group all points have the same length, at most
    ``n_dims``. When known, ``n_groups``, ``name_bytes`` and ``most_clusters`` are upper bounds on the number of
    groups, the size of a group name and, for labelled points, the number of clusters per group.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    n_dims: int
    n_groups: float = math.inf
    name_bytes: int = 0
    most_clusters: float = math.inf

    def with_frame(
        self, frame: DataFrame, *extra_keys: str, n_parts: float = math.inf
    ) -> Self:
        """Return a copy with a new frame; ``extra_keys`` split each group into at most ``n_parts`` subgroups."""
        n_groups = max(self.n_groups, 1) * n_parts if extra_keys else self.n_groups
        return replace(
            self, frame=frame, keys=(*self.keys, *extra_keys), n_groups=n_groups
        )

    def model(self, df: DataFrame, rows_per_group: float) -> MaterializedTable:
        """Materialize a table with a bounded row count per group, skipping the checkpoint if it is provably small."""
        spark = df.sparkSession
        row_bytes = self.name_bytes + 8 * (2 * self.n_dims + _MODEL_VALUE_COUNT)
        if self.n_groups * rows_per_group * row_bytes < get_size_limit(
            spark, BROADCAST_BYTES
        ):
            return materialize_on_driver(spark, df.toArrow(), df.schema)
        return stage(df)

    def stored(self) -> Self:
        """Return the same points, checkpointed for reuse across passes."""
        return self.with_frame(checkpoint(self.frame))

    @property
    def attributes(self) -> list[str]:
        """The names of all non-key columns."""
        return [name for name in self.frame.columns if name not in self.keys]


@dataclass(frozen=True)
class Population:
    """Rows with no missing features, as ``category``, ``row_id`` and a ``features`` vector."""

    rows: DataFrame
    n_features: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        by: str | None = None,
        keep: Sequence[str] = (),
    ) -> Self:
        """Create a population with a single category, or with one per non-null value of ``by``.

        ``id_column`` must hold unique integers. The ``keep`` columns are passed through to avoid joining them back.
        """
        rows = filter_complete_rows(df, features).selectExpr(
            f"string({sql.quoted(by) if by else sql.text(_DEFAULT_CATEGORY)}) AS {CATEGORY}",
            f"bigint({sql.quoted(id_column)}) AS row_id",
            f"{vector_sql(features)} AS features",
            *map(sql.quoted, keep),
        )
        return cls(rows.filter(f"{CATEGORY} IS NOT NULL"), len(features))

    @classmethod
    def of_vectors(
        cls, df: DataFrame, id_column: str, vector_column: str, n_features: int
    ) -> Self:
        """Create a single-category population from an array column without nulls, keeping all input columns."""
        new_columns = {
            CATEGORY: F.lit(_DEFAULT_CATEGORY),
            "row_id": named(id_column).cast("long"),
            "features": named(vector_column),
        }
        return cls(df.withColumns(new_columns), n_features)

    @cached_property
    def points(self) -> Points:
        """One point per distinct feature vector in each category, weighted by its row count."""
        distinct = self.rows.groupBy(CATEGORY, F.col("features").alias("point")).agg(
            F.count("*").alias("weight"), F.min("row_id").alias("point_id")
        )
        return Points(checkpoint(distinct), (CATEGORY,), self.n_features)

    def rows_as_points(self) -> Points:
        """Return every row as a point of weight 1, for single-scan work where deduplication isn't worth a shuffle."""
        renamed = self.rows.withColumnsRenamed(
            {"row_id": "point_id", "features": "point"}
        )
        return Points(
            renamed.withColumn("weight", F.lit(1).cast("bigint")),
            (CATEGORY,),
            self.n_features,
        )

    def rows_with(self, results: DataFrame, *columns: str) -> DataFrame:
        """Join ``columns`` from ``results``, which has one row per ``point_id``, back onto the original rows."""
        point_keys = self.points.frame.select(
            "point_id", CATEGORY, F.col("point").alias("features")
        )
        point_results = point_keys.join(
            results.select("point_id", *columns).hint("merge"), "point_id"
        ).drop("point_id")
        return lookup_join(
            self.rows, point_results, [CATEGORY, "features"], "inner"
        ).drop("features")


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows in which any feature is null or NaN."""
    return df.dropna(subset=[sql.quoted(name) for name in features])
