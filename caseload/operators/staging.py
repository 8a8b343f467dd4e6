"""Checkpoint and measure intermediate results, and move small tables between the driver and the cluster."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from caseload.functions.sql import alias_expressions, quoted
from caseload.session import (
    BROADCAST_BYTES,
    resolve_hadoop_path,
    new_run_dir,
    get_checkpoint_dir,
    get_size_limit,
    get_parallelism,
)

_FIELD_SLOT_BYTES = 8
# Only a long chain of joins produces a size estimate this large.
_MAX_SIZE_ESTIMATE = 2**256


@dataclass(frozen=True)
class MaterializedTable:
    """A table that survives executor loss, with its measured size and any additional ``observed`` metrics.

    The data is stored in the shared checkpoint directory, or on the driver as an Arrow table (``held``).
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int
    observed: Mapping[str, Any]
    held: pa.Table | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_size_limit(self.frame.sparkSession, BROADCAST_BYTES)

    @property
    def unsplit(self) -> Self:
        """The table, coalesced to one partition if it is small so that grouping and sorting need no shuffle."""
        return replace(self, frame=self.frame.coalesce(1)) if self.is_small else self

    @cached_property
    def local_copy(self) -> pa.Table:
        """The rows of a small table, collected to the driver once and cached."""
        if not self.is_small:
            raise ValueError(f"A table of {self.n_bytes} bytes is too large to fetch.")
        return self.frame.toArrow() if self.held is None else self.held

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that doesn't grow the table, keeping the measured size as an upper bound."""
        return replace(self, frame=transform(self.frame), held=None)

    def with_numbers(self, **columns: Column) -> Self:
        """Add numeric or boolean columns. A table stored on the driver stays there and triggers no Spark job."""
        frame = self.frame.withColumns(columns)
        if self.held is None:
            return replace(
                self,
                frame=frame,
                n_bytes=self.n_bytes + self.n_rows * len(columns) * _FIELD_SLOT_BYTES,
            )
        new_columns_df = frame.select(*columns)
        return materialize_on_driver(
            frame.sparkSession,
            concat_arrow_columns(
                self.held,
                _to_arrow_table(new_columns_df.collect(), new_columns_df.schema),
            ),
            frame.schema,
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, so that it survives executor loss.

    Spark estimates a join's size as the product of its inputs' sizes, and checkpoints inherit the estimate. In
    iterative joins its digit count multiplies each round, until it exhausts driver memory. A DataFrame whose estimate
    exceeds ``_MAX_SIZE_ESTIMATE`` is therefore written as Parquet, which resets the estimate to the size of the files.
    """
    get_checkpoint_dir(df.sparkSession)
    return (
        checkpoint_table(df)
        if _estimate_size_bytes(df) > _MAX_SIZE_ESTIMATE
        else df.checkpoint()
    )


def checkpoint_table(df: DataFrame, *by: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet partitioned on ``by``, enabling column and partition pruning."""
    return _write_and_read_parquet(df, new_run_dir(df.sparkSession), by)


@contextmanager
def scratch_table(
    df: DataFrame, *by: str, **write_options: int | str
) -> Iterator[DataFrame]:
    """Like ``checkpoint_table``, but delete the temporary directory when the context exits."""
    scratch_dir = new_run_dir(df.sparkSession)
    try:
        yield _write_and_read_parquet(df, scratch_dir, by, **write_options)
    finally:
        file_system, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
        file_system.delete(path, True)


def stage(table: DataFrame | MaterializedTable, **aggregates: str) -> MaterializedTable:
    """Checkpoint a table, computing its row count, byte size and any extra SQL aggregates in the same pass."""
    if isinstance(table, MaterializedTable):
        return table
    row_size_sql = " + ".join(
        _value_size_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    metric_exprs = {
        "n_rows": "count(1)",
        "n_bytes": f"coalesce(sum({row_size_sql}), 0)",
        **aggregates,
    }
    observation = Observation()
    frame = checkpoint(
        table.observe(observation, *map(F.expr, alias_expressions(metric_exprs)))
    )
    metrics = observation.get
    return MaterializedTable(frame, metrics["n_rows"], metrics["n_bytes"], metrics)


def materialize_on_driver(
    spark: SparkSession, table: pa.Table, schema: StructType
) -> MaterializedTable:
    """Store a small Arrow table on the driver, avoiding a checkpoint and any later collect."""
    return MaterializedTable(
        spark.createDataFrame(table, schema), table.num_rows, table.nbytes, {}, table
    )


def concat_arrow_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    """Concatenate two Arrow tables of equal length column-wise."""
    return pa.table(
        [*left.columns, *right.columns], [*left.column_names, *right.column_names]
    )


def spread(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition a file scan or checkpoint across all cores before expensive work.

    Inputs that already have enough partitions are not shuffled. Hash partitioning on a unique ID, where there
    is one, avoids the sort that round-robin partitioning requires.
    """
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism, *id_columns)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame that the optimizer knows is small, for local data such as parameters or schema metadata."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows that define a schema or a model. Exceeding ``limit`` raises ``ValueError`` instead of truncating."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as printed by ``explain("cost")``. PySpark has no public API for it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _write_and_read_parquet(
    df: DataFrame, path: str, by: Sequence[str], **write_options: int | str
) -> DataFrame:
    df.write.options(**write_options).partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"{_FIELD_SLOT_BYTES}L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_FIELD_SLOT_BYTES}L * (2 + coalesce(array_size({value_sql}), 0))"
    if isinstance(data_type, ArrayType | MapType | VariantType):
        return _value_size_sql(f"CAST({value_sql} AS string)", StringType())
    return f"{_FIELD_SLOT_BYTES}L"
