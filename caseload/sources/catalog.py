"""Persistent catalog that tracks the source dataset of each column and the current dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.staging import create_small_df
from caseload.sources.datasets import Dataset, DatasetStore

CURRENT_DATA = "CURRENT_DATA"
_CATALOG_SCHEMA = "col_name string, dataset_name string, dataset_rows bigint"


@dataclass(frozen=True)
class ColumnCatalog:
    """Saves datasets to a store and maintains a column catalog alongside them."""

    store: DatasetStore

    def reset(self) -> None:
        """Clear the catalog entries without deleting the datasets."""
        self._entries.replace(
            create_small_df(
                self.store.spark, [(CURRENT_DATA, None, None)], _CATALOG_SCHEMA
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per registered column, plus ``CURRENT_DATA``, with its dataset's name and row count."""
        if not self._entries.exists():
            self.reset()
        return self._entries.read()

    def save(self, name: str, df: DataFrame) -> None:
        """Save a dataset, mark it as current, and register its columns unless another dataset already owns them."""
        n_rows = self._datasets.save(name, df).count()
        other_entries = self.entries().filter(
            (F.col("dataset_name") != name) & (F.col("col_name") != CURRENT_DATA)
        )
        candidates = [
            (column, name, n_rows)
            for column in dict.fromkeys([CURRENT_DATA, *df.columns])
        ]
        new_entries = create_small_df(
            self.store.spark, candidates, _CATALOG_SCHEMA
        ).join(other_entries, "col_name", "left_anti")
        self._entries.replace(other_entries.unionByName(new_entries).coalesce(1))

    def load(self, name: str | None = None) -> DataFrame:
        """Load a saved dataset, defaulting to the current one."""
        name = (
            name
            or self.entries()
            .filter(F.col("col_name") == CURRENT_DATA)
            .first()
            .dataset_name
        )
        if name is None:
            raise FileNotFoundError(
                "No dataset has been saved since the catalog was reset."
            )
        return self._datasets.load(name)

    @property
    def _entries(self) -> Dataset:
        return self.store.dataset("column_catalog")

    @property
    def _datasets(self) -> DatasetStore:
        return self.store.section("datasets")
