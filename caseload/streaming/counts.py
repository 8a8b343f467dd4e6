"""A frequency table maintained by a streaming aggregation.

Totals are kept in Spark's state store, and each micro-batch upserts the changed totals into the stored table. There
is no watermark and state never expires, so late data is always counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.operators.frequency import nullify_incomplete_keys
from caseload.sources.datasets import DatasetStore
from caseload.sources.keyed_table import KeyedTable
from caseload.streaming.batches import start_batches


@dataclass(frozen=True)
class RunningCounts:
    """Tracks ``n_rows`` and the latest ``time`` per key combination. Rows with any null key form one all-null group."""

    store: DatasetStore
    name: str
    keys: Sequence[str]
    time: str

    def start(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start counting incoming rows, resuming from the checkpoint of any previous run."""
        unit_counts_df = arrivals.select(
            *self.keys,
            F.lit(1).alias("n_rows"),
            F.col(self.time).alias(f"last_{self.time}"),
        )
        totals_df = self._summed(nullify_incomplete_keys(unit_counts_df, self.keys))
        return start_batches(
            totals_df, self._store, self.store, self.name, every, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the cumulative counts across all processed batches."""
        return self._table(self.store).read()

    def _table(self, store: DatasetStore) -> KeyedTable:
        return KeyedTable(store.dataset(self.name), self.keys, self._summed)

    def _store(self, updates_df: DataFrame, store: DatasetStore, tag: str) -> None:
        """Upsert the changed totals. A replayed batch is not rewritten, but must still run to update the state store."""
        if not self._table(store).overwrite(updates_df, tag):
            updates_df.write.format("noop").mode("append").save()

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        last_time_column = f"last_{self.time}"
        return counts_df.groupBy(*self.keys).agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(last_time_column).alias(last_time_column),
        )


def create_intake_counts(store: DatasetStore) -> RunningCounts:
    """Create the registry's running count of intake forms by year, centre and main product."""
    return RunningCounts(
        store,
        "intake_counts",
        ("yr_treatment", "center_id", "cat_main_prod"),
        "entered_at",
    )


def start_intake_counts(
    arrivals: DataFrame, store: DatasetStore, every: str | None = None
) -> StreamingQuery:
    """Start the query that aggregates incoming intake forms into the ``intake_counts`` table."""
    return create_intake_counts(store).start(arrivals, every)
