"""Assign streaming rows to groups using a pretrained model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseload.clustering.group_centres import GroupCentres
from caseload.sources.datasets import DatasetStore
from caseload.streaming.batches import start_batches

_ASSIGNMENTS_DATASET = "placements"
_MODEL_DATASET = "placement_model"


@dataclass(frozen=True)
class NearestCentroidScorer:
    """Scores a stream with a persisted ``GroupCentres`` model and stores the group assignments."""

    store: DatasetStore
    id_column: str
    features: Sequence[str]

    def freeze_model(self, training_df: DataFrame, group_column: str) -> None:
        """Fit and save the model. The stream never refits it, so a restart cannot change an assignment."""
        GroupCentres.fit(training_df, self.features, group_column).save(
            self.store.section(_MODEL_DATASET)
        )

    def start(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Append each incoming row with no missing features exactly once, with its ``nearest_group`` and ``distance``."""
        model = GroupCentres.load(self.store.section(_MODEL_DATASET), self.features)

        def score_batch(batch_df: DataFrame, store: DatasetStore, tag: str) -> None:
            assignments = store.dataset(_ASSIGNMENTS_DATASET)
            assignments.append(model.place(batch_df), tag)
            assignments.tidy(
                lambda snapshot_df, parts_df: snapshot_df.unionByName(parts_df)
            )

        return start_batches(
            arrivals.select(self.id_column, *self.features),
            score_batch,
            self.store,
            _ASSIGNMENTS_DATASET,
            every,
        )

    def read(self) -> DataFrame:
        """Return all rows scored so far."""
        return self.store.load(_ASSIGNMENTS_DATASET)
