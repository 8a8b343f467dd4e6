"""Model updates computed from sums over all rows, as used in each step of an iterative fit.

A model has a bounded number of rows per group, each with a ``slot`` id that is unique across the table. While its
measured size is small, it is kept on the driver and a step is a single scan with no checkpoint. If the partial sums of
all tasks combined are also small, there is no shuffle either. A larger model stays distributed and is updated on the
executors by the same function.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caseload.clustering.arrays import Arrays, Result, table_to_arrays, to_arrow
from caseload.clustering.geometry import vector_aggregate_sql
from caseload.clustering.group_map import (
    map_groups,
    reduce_groups,
    reduce_groups_locally,
)
from caseload.operators.expressions import aggregate_by
from caseload.operators.joins import lookup_join
from caseload.operators.staging import (
    MaterializedTable,
    concat_arrow_columns,
    materialize_on_driver,
    stage,
)
from caseload.session import BROADCAST_BYTES, get_size_limit

NO_ID = np.iinfo(np.int64).max
_PARTIAL_SUMS_SCHEMA = "slot long, sums array<double>, least long"


def with_slot_ids(model: DataFrame) -> DataFrame:
    """Add a unique ``slot`` id to each row of a model that is about to be materialized."""
    return model.selectExpr("*", "monotonically_increasing_id() AS slot")


def update_model(
    model: MaterializedTable,
    keys: Sequence[str],
    update_fn: Callable[[Arrays], Result],
    schema: str,
    order_by: str = "slot",
) -> MaterializedTable:
    """Apply ``update_fn`` to each group's model rows. Its output must not be much larger than its input."""
    if model.is_small:
        return reduce_groups_locally(
            model.local_copy.sort_by(order_by), model.frame, keys, update_fn, schema
        )
    return stage(reduce_groups(model.frame, keys, order_by, update_fn, schema))


def join_group_rows(
    model: MaterializedTable, per_group: MaterializedTable, keys: Sequence[str]
) -> MaterializedTable:
    """Inner join the model to a table with one row per key, on the driver if the result is guaranteed to be small."""
    spark, keys = model.frame.sparkSession, list(keys)

    def keys_with_row_index(table: MaterializedTable, index_col: str) -> pa.Table:
        return table.local_copy.select(keys).append_column(
            index_col, pa.array(np.arange(len(table.local_copy)))
        )

    if model.is_small and per_group.is_small:
        matches = (
            keys_with_row_index(model, "_row")
            .join(keys_with_row_index(per_group, "_match"), keys, join_type="inner")
            .sort_by("_row")
        )
        max_fanout = np.bincount(matches["_match"].to_numpy()).max(initial=0)
        if model.n_bytes + max_fanout * per_group.n_bytes <= get_size_limit(
            spark, BROADCAST_BYTES
        ):
            right_columns = per_group.local_copy.drop_columns(keys).take(
                matches["_match"]
            )
            schema = StructType(
                [*model.frame.schema, *per_group.frame.drop(*keys).schema]
            )
            return materialize_on_driver(
                spark,
                concat_arrow_columns(
                    model.local_copy.take(matches["_row"]), right_columns
                ),
                schema,
            )
    return stage(lookup_join(model.frame, per_group, keys, "inner"))


def min_id_by_label(ids: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Return the minimum id for each label, or ``NO_ID`` for an unused label."""
    min_ids = np.full(n_labels, NO_ID)
    np.minimum.at(min_ids, labels, ids)
    return min_ids


@dataclass(frozen=True)
class Fold:
    """One iteration that aggregates the input rows to compute the next model from the current one.

    ``add(rows, model)`` takes a batch of a group's rows and that group's model. For each model row, it returns up to
    ``n_sums`` partial sums and the minimum id of the contributing rows, or ``NO_ID`` if there are none. ``finish``
    takes a group's model with the aggregates in ``sums`` and ``least``, and returns the columns of ``schema``.
    """

    add: Callable[[Arrays, Arrays], tuple[np.ndarray, np.ndarray]]
    n_sums: int
    finish: Callable[[Arrays], Result]
    schema: str

    def over(
        self, df: DataFrame, model: MaterializedTable, keys: Sequence[str]
    ) -> MaterializedTable:
        """Run one iteration over a materialized DataFrame and return the updated model."""
        if not model.n_rows:
            return update_model(model, keys, self.finish, self.schema)
        parts = map_groups(
            df,
            model,
            keys,
            self._part,
            _PARTIAL_SUMS_SCHEMA,
            per_task=_aggregate_partition,
        ).drop(*keys)
        if not model.is_small:
            zeros = model.frame.selectExpr(
                "slot", f"array_repeat(0D, {self.n_sums})", f"{NO_ID}L"
            )
            model_with_sums = model.frame.join(
                self._summed(parts.union(zeros)).hint("merge"), "slot"
            )
            return stage(
                reduce_groups(model_with_sums, keys, "slot", self.finish, self.schema)
            )

        estimated_bytes = (
            df.rdd.getNumPartitions() * model.n_rows * 8 * (self.n_sums + 2)
        )
        if estimated_bytes > get_size_limit(df.sparkSession, BROADCAST_BYTES):
            parts = self._summed(parts)
        table = model.local_copy.sort_by("slot")
        collected = parts.toArrow()
        sums, min_ids = _sum_by_slot(collected, table["slot"].to_numpy(), self.n_sums)
        table = table.append_column("sums", sums).append_column("least", min_ids)
        return reduce_groups_locally(table, model.frame, keys, self.finish, self.schema)

    def _part(self, rows: Arrays, model: Arrays) -> Result:
        sums, min_ids = self.add(rows, model)
        has_rows = min_ids < NO_ID
        padding = ((0, 0), (0, self.n_sums - sums.shape[1]))
        return {
            "slot": model["slot"][has_rows],
            "sums": np.pad(sums[has_rows], padding),
            "least": min_ids[has_rows],
        }

    def _summed(self, parts: DataFrame) -> DataFrame:
        aggregations = {
            "sums": vector_aggregate_sql("sum({})", "sums", self.n_sums),
            "least": "min(least)",
        }
        return aggregate_by(parts, ["slot"], aggregations)


def _aggregate_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine a partition's partial sums into at most one row per slot."""
    accumulated = []
    for batch in filter(len, parts):
        table = pa.Table.from_batches([*accumulated, batch])
        slots, first_indices = np.unique(table["slot"].to_numpy(), return_index=True)
        totals = _sum_by_slot(table, slots, len(batch["sums"][0]))
        accumulated = pa.table(
            [*table.take(first_indices).columns[:-2], *totals], schema=batch.schema
        ).to_batches()
    yield from accumulated


def _sum_by_slot(
    parts: pa.Table, sorted_slots: np.ndarray, n_sums: int
) -> tuple[pa.Array, pa.Array]:
    rows = table_to_arrays(parts)
    sums = np.zeros((len(sorted_slots), n_sums))
    slot_indices = sorted_slots.searchsorted(rows["slot"])
    np.add.at(
        sums, slot_indices, rows.arrow("sums").flatten().to_numpy().reshape(-1, n_sums)
    )
    return to_arrow([sums]), pa.array(
        min_id_by_label(rows["least"], slot_indices, len(sums))
    )
