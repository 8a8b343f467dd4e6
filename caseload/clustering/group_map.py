"""Apply NumPy functions to the groups of a DataFrame without collecting a large group in a single task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload.clustering.arrays import (
    Arrays,
    Result,
    table_to_arrays,
    coalesce_batches,
    split_by_key,
    to_arrow,
)
from caseload.operators.joins import lookup_join
from caseload.operators.staging import MaterializedTable, materialize_on_driver, stage
from caseload.session import (
    SLICE_ROWS,
    get_shuffle_partitions,
    get_size_limit,
    get_parallelism,
)

# Optional result key: for each output row, the index of the input row to copy pass-through columns from.
SOURCE_ROW = "_source_row"

# Rows are processed in chunks so that a function's matrices fit in the CPU cache.
_MAX_MATRIX_ENTRIES = 2**18
_MIN_CHUNK_ROWS = 128

GroupFunction = Callable[[Arrays, Arrays], Result]


def map_groups(
    df: DataFrame,
    model: DataFrame | MaterializedTable,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    passthrough_cols: Sequence[str] = (),
    width: int | None = None,
    per_task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Call ``func(chunk, group_model)`` on each chunk of a group's rows, with all model rows of that group.

    The output contains the keys, ``passthrough_cols``, and the columns returned by ``func`` as declared in ``schema``.
    Groups without model rows produce no output. A small model is broadcast, so ``df`` is not shuffled; a large
    one falls back to ``salted_cogroup``. ``width`` is the number of values per row that ``func`` holds in memory,
    by default one per model row. On the broadcast path only, ``per_task`` can pre-aggregate each task's output.
    """
    model = stage(model)
    if not model.is_small:
        return salted_cogroup(df, model.frame, keys, func, schema, passthrough_cols)
    builder = _OutputBatchBuilder(df, keys, passthrough_cols, schema)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model.local_copy)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _, models = split_by_key(broadcast_model.value, keys)
        for table in coalesce_batches(batches):
            sorted_rows, groups = split_by_key(table, keys)
            matched_keys = [key for key in groups if key in models]
            results = [
                result
                for key in matched_keys
                for result in _apply_in_chunks(func, groups[key], models[key], width)
            ]
            if results:
                yield builder.of(sorted_rows, results)

    return df.mapInArrow(
        lambda batches: per_task(process_partition(batches)), builder.spark_schema
    )


def salted_cogroup(
    df: DataFrame,
    model: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    passthrough_cols: Sequence[str] = (),
    width: int | None = None,
) -> DataFrame:
    """Run ``map_groups`` with a shuffle. Large groups are salted into slices, and the model is replicated to each."""
    builder = _OutputBatchBuilder(df, keys, passthrough_cols, schema)
    staged = stage(df)
    spark = df.sparkSession
    df = staged.frame
    slice_rows = get_size_limit(spark, SLICE_ROWS)
    # Fix the partition count, since AQE would coalesce partitions that are small but expensive to compute.
    n_partitions = max(
        get_parallelism(spark),
        min(staged.n_rows // slice_rows, get_shuffle_partitions(spark)),
    )
    n_slices = F.ceil(F.count("*") / slice_rows).alias("_n_slices")
    large_groups = stage(df.groupBy(*keys).agg(n_slices).where(F.col("_n_slices") > 1))
    n_salts = F.coalesce("_n_slices", F.lit(1))

    def group_by_salted_key(side_df: DataFrame, salt: Column) -> GroupedData:
        salt_cols = ["_slice"] if large_groups.n_rows else []
        salted_df = (
            lookup_join(side_df, large_groups, keys).withColumn("_slice", salt)
            if salt_cols
            else side_df
        )
        # Re-alias the columns to avoid ambiguous references when one side derives from the other.
        return (
            salted_df.toDF(*salted_df.columns)
            .repartition(n_partitions, *keys, *salt_cols)
            .groupBy(*keys, *salt_cols)
        )

    def process_slice(table: pa.Table, model_table: pa.Table) -> pa.Table:
        if not (table.num_rows and model_table.num_rows):
            return builder.arrow_schema.empty_table()
        rows = table_to_arrays(table)
        return pa.table(
            builder.of(
                rows, _apply_in_chunks(func, rows, table_to_arrays(model_table), width)
            )
        )

    salted_rows = group_by_salted_key(df, F.pmod(F.xxhash64("*"), n_salts))
    replicated_model = group_by_salted_key(
        model, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.cogroup(replicated_model).applyInArrow(
        process_slice, builder.spark_schema
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[Arrays], Result],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each entire group, sorted by ``order_by`` so that results don't depend on shuffle order.

    Use this only for groups whose size is bounded by construction, such as summaries and partial sums.
    """
    builder = _OutputBatchBuilder(df, keys, passthrough_cols, schema)

    def process_group(group: pa.Table) -> pa.Table:
        sorted_rows = table_to_arrays(group.sort_by(order_by))
        return pa.table(builder.of(sorted_rows, [(sorted_rows, func(sorted_rows))]))

    groups = df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)
    return groups.applyInArrow(process_group, builder.spark_schema)


def reduce_groups_locally(
    table: pa.Table,
    template_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Arrays], Result],
    schema: str,
) -> MaterializedTable:
    """Run ``reduce_groups`` on the driver, without a Spark job, for a small table that is already collected."""
    builder, (sorted_rows, groups) = _OutputBatchBuilder(
        template_df, keys, (), schema
    ), split_by_key(table, keys)
    results = [(group, func(group)) for group in groups.values()]
    result_table = (
        pa.table(builder.of(sorted_rows, results))
        if results
        else builder.arrow_schema.empty_table()
    )
    return materialize_on_driver(
        template_df.sparkSession, result_table, builder.spark_schema
    )


class _OutputBatchBuilder:
    """Builds record batches from a function's result arrays, the keys and the pass-through columns."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        passthrough_cols: Sequence[str],
        schema: str,
    ) -> None:
        self.copied = [*keys, *passthrough_cols]
        self.has_carry = bool(passthrough_cols)
        self.spark_schema = StructType(
            [*(df.schema[name] for name in self.copied), *StructType.fromDDL(schema)]
        )
        self.spark_schema = self.spark_schema.toNullable()
        self.arrow_schema = to_arrow_schema(self.spark_schema)

    def of(
        self, rows: Arrays, results: Sequence[tuple[Arrays, Result]]
    ) -> pa.RecordBatch:
        """Build one record batch from ``(chunk, result)`` pairs, where each chunk is a slice of ``rows``."""
        result_cols = self.arrow_schema.names[len(self.copied) :]
        source_indices = []
        for chunk, result in results:
            size = len(result[result_cols[0]])
            default_indices = np.arange(size) if self.has_carry else np.zeros(size, int)
            source_indices.append(chunk.start + result.get(SOURCE_ROW, default_indices))
        columns = [
            rows.arrow(name).take(np.concatenate(source_indices))
            for name in self.copied
        ]
        columns += [
            to_arrow([result[name] for _, result in results]) for name in result_cols
        ]
        cast_columns = [
            column.cast(field.type) for column, field in zip(columns, self.arrow_schema)
        ]
        return pa.record_batch(cast_columns, schema=self.arrow_schema)


def _apply_in_chunks(
    func: GroupFunction, rows: Arrays, model: Arrays, width: int | None
) -> list[tuple[Arrays, Result]]:
    chunk_size = max(_MIN_CHUNK_ROWS, _MAX_MATRIX_ENTRIES // (width or len(model)))
    chunks = [
        rows.part(start, start + chunk_size)
        for start in range(0, len(rows), chunk_size)
    ]
    return [(chunk, func(chunk, model)) for chunk in chunks]
