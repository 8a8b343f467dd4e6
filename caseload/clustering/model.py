"""A fitted clustering model that can be saved, loaded and applied to new rows without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.folds import join_group_rows
from caseload.clustering.geometry import nearest_centre
from caseload.clustering.group_map import map_groups
from caseload.clustering.kmeans import KMeans
from caseload.clustering.pca import Projection, fit_components, project
from caseload.clustering.points import CATEGORY, Population
from caseload.operators.columns import get_columns_except
from caseload.operators.scaling import min_max_scale
from caseload.operators.staging import MaterializedTable, checkpoint, stage
from caseload.sources.datasets import DatasetStore


@dataclass(frozen=True)
class ClusterModel:
    """Scaling, principal components and one set of k-means centres per category."""

    projection: Projection
    centres: MaterializedTable

    @classmethod
    def fit(
        cls,
        population: Population,
        n_comps: int,
        n_clusters: int,
        whiten: bool = True,
        min_rows: int = 1,
    ) -> Self:
        """Fit scaling, PCA and k-means on a population, skipping categories with fewer than ``min_rows`` rows."""
        projection = fit_components(population.points, min_rows).projection(
            n_comps, whiten
        )
        return cls(
            projection, KMeans().fit(projection.points(population.points), [n_clusters])
        )

    @classmethod
    def load(cls, store: DatasetStore) -> Self:
        """Load a model written by ``save``."""
        return cls(Projection.load(store), stage(store.load("centres")))

    def save(self, store: DatasetStore) -> None:
        """Save the model as the plain tables ``components`` (including the scaling) and ``centres``."""
        self.projection.save(store)
        store.save("centres", self.centres.frame)

    @cached_property
    def steps(self) -> MaterializedTable:
        """The centres joined to their category's projection, so that rows are serialized to Python only once."""
        return join_group_rows(self.centres, self.projection.table, [CATEGORY])

    def predict(self, population: Population, *detail_columns: str) -> DataFrame:
        """Return each row's PCA scores as ``point``, its ``cluster_no``, and that cluster's ``detail_columns`` from ``steps``."""
        cluster_columns = ["cluster_no", *detail_columns]

        def assign_clusters(rows: Arrays, model: Arrays) -> Result:
            points = project(rows["features"], model)
            nearest = nearest_centre(points, model["centre"])
            return {
                "point": points,
                **{name: model[name][nearest] for name in cluster_columns},
            }

        schema = f"point array<double>, {self.steps.frame.select(cluster_columns).schema.toDDL()}"
        passthrough_columns = get_columns_except(
            population.rows, [CATEGORY, "features"]
        )
        return map_groups(
            population.rows,
            self.steps,
            [CATEGORY],
            assign_clusters,
            schema,
            passthrough_columns,
        )

    def centres_in_original_units(self, features: Sequence[str]) -> DataFrame:
        """Return ``centre_value`` per cluster and ``feature``, and ``centre_scaled``, min-max scaled across the centres."""
        original_centres = self.projection.features(self.centres.frame, "centre")
        feature_values = F.explode(
            F.map_from_arrays(F.lit(list(features)), "features")
        ).alias("feature", "centre_value")
        long_df = checkpoint(
            original_centres.select(CATEGORY, "cluster_no", "n_points", feature_values)
        )
        unscaled_df = long_df.withColumn("centre_scaled", F.col("centre_value"))
        return min_max_scale(unscaled_df, ["centre_scaled"], by=[CATEGORY, "feature"])
