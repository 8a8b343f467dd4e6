"""Helpers for running NumPy code over a task's Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.words import SLICE_BYTES, iter_batch_slices


class WorkerSingleton:
    """An object built lazily, once per Python worker, from broadcast plain data of a known size."""

    def __init__(self, spark: SparkSession, source: Any, factory: Callable[[Any], Any]):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> Any:
        """Return the object, building it on first use and caching it for later tasks on the same worker."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``doc`` struct so their names can't collide with an operator's own columns."""
    return F.struct(docs["*"]).alias("doc")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in small slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a bounded amount of ``text``; see ``iter_batch_slices``."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], n_bytes)
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, converting one at a time because each holds a large packed block."""
    return (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(batch.num_rows)
    )
