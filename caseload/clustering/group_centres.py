"""Nearest-centroid classification: assign each row to the known group with the nearest mean."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import vector_sql
from caseload.clustering.group_map import map_groups
from caseload.clustering.points import Points, filter_complete_rows
from caseload.clustering.spatial_search import find_nearest_targets
from caseload.functions.sql import quoted
from caseload.operators.expressions import aggregate_by
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.reshape import union_all
from caseload.operators.scaling import compute_column_ranges, scale_by_ranges
from caseload.operators.staging import MaterializedTable, checkpoint, stage
from caseload.sources.datasets import DatasetStore

_DISTANCE_TIE_TOLERANCE = 1e-9
_ZERO_DISTANCE_TOLERANCE = 1e-6
_MAX_BRUTE_FORCE_CENTRES = 2000
_INITIAL_CANDIDATES = 3


@dataclass(frozen=True)
class GroupCentres:
    """Nearest-centroid classifier that holds the mean of each known group in min-max scaled feature space."""

    features: Sequence[str]
    ranges: DataFrame
    centres: MaterializedTable

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], group_col: str) -> Self:
        """Fit the scaling on all complete rows and compute a centre for each non-null value of ``group_col``."""
        rows = filter_complete_rows(df, features)
        ranges = checkpoint(compute_column_ranges(rows, features))
        means = aggregate_by(
            filter_complete_rows(rows, [group_col]),
            [group_col],
            {name: f"avg({quoted(name)})" for name in features},
        )
        scaled = scale_by_ranges(means, features, ranges.first())
        centres = scaled.selectExpr(
            f"string({quoted(group_col)}) AS name", f"{vector_sql(features)} AS point"
        )
        return cls(features, ranges, stage(centres))

    @classmethod
    def load(cls, store: DatasetStore, features: Sequence[str]) -> Self:
        """Load a model written by ``save``."""
        return cls(features, store.load("ranges"), stage(store.load("centres")))

    def save(self, store: DatasetStore) -> None:
        """Save the model as the plain tables ``ranges`` and ``centres``."""
        store.save_all({"ranges": self.ranges, "centres": self.centres.frame})

    def place(self, df: DataFrame) -> DataFrame:
        """Replace the features of each complete row with its ``nearest_group`` and the ``distance`` to that centre.

        Ties go to the group name that sorts first. Both columns are null if the model has no centres.
        """
        passthrough_cols = [name for name in df.columns if name not in self.features]
        scaled = scale_by_ranges(
            filter_complete_rows(df, self.features), self.features, self.ranges.first()
        )
        rows = scaled.selectExpr(
            *map(quoted, passthrough_cols),
            f"{vector_sql(self.features)} AS point",
            "0 AS _all",
        )
        centres = self.centres.narrowed(
            lambda centres_df: centres_df.withColumn("_all", F.lit(0))
        )
        if centres.n_rows == 0:
            assigned = rows.selectExpr(
                "*", "string(NULL) AS nearest_group", "double(NULL) AS distance"
            )
        elif centres.n_rows <= _MAX_BRUTE_FORCE_CENTRES:
            assigned = map_groups(
                rows,
                centres,
                ["_all"],
                _find_nearest_group,
                "nearest_group string, distance double",
                passthrough_cols,
            )
        else:
            assigned = self._place_by_search(rows, centres)
        distance = F.when(F.col("distance") < _ZERO_DISTANCE_TOLERANCE, 0.0).otherwise(
            F.col("distance")
        )
        return assigned.select(
            *passthrough_cols, "nearest_group", distance.alias("distance")
        )

    def _place_by_search(
        self, rows: DataFrame, centres: MaterializedTable
    ) -> DataFrame:
        """Assign groups with a nearest-neighbour search per distinct point, when brute force would be too expensive.

        A point whose furthest candidate may still be tied with its nearest is retried with more candidates.
        """
        indexed_centres = checkpoint(number_rows(centres, [], ["name"], "point_id"))
        queries = Points(
            rows.select("_all", "point").distinct(), ("_all",), len(self.features)
        )
        targets = queries.with_frame(indexed_centres)
        n_candidates = _INITIAL_CANDIDATES
        resolved = []
        needs_retry_sql = f"size(ids) < {centres.n_rows} AND array_max(distances) <= distance + {3 * _DISTANCE_TIE_TOLERANCE}"
        min_tied_id_sql = f"array_min(filter(ids, (id, i) -> distances[i] <= distance + {_DISTANCE_TIE_TOLERANCE}))"
        while True:
            neighbours = find_nearest_targets(
                queries, targets, n_candidates
            ).withColumn("distance", F.array_min("distances"))
            neighbours = stage(
                neighbours.selectExpr("*", f"{needs_retry_sql} AS open"),
                n_open="count_if(open)",
            )
            resolved.append(
                neighbours.frame.filter("NOT open").selectExpr(
                    "point", "distance", f"{min_tied_id_sql} AS point_id"
                )
            )
            if not neighbours.observed["n_open"]:
                break
            queries = queries.with_frame(
                neighbours.frame.filter("open").select("_all", "point")
            )
            n_candidates = 4 * n_candidates
        group_names = indexed_centres.select(
            "point_id", F.col("name").alias("nearest_group")
        )
        return lookup_join(
            rows, lookup_join(union_all(resolved), group_names, ["point_id"]), ["point"]
        )


def _find_nearest_group(rows: Arrays, centres: Arrays) -> Result:
    name_order = np.argsort(centres["name"])
    axes = zip(rows["point"].T, centres["point"][name_order].T)
    distances = np.sqrt(
        sum(
            np.subtract.outer(row_coords, centre_coords) ** 2
            for row_coords, centre_coords in axes
        )
    )
    nearest = (
        distances <= distances.min(axis=1, keepdims=True) + _DISTANCE_TIE_TOLERANCE
    ).argmax(axis=1)
    return {
        "nearest_group": centres["name"][name_order[nearest]],
        "distance": distances.min(axis=1),
    }
