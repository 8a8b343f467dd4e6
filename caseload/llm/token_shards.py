"""Store token ids in compressed, searchable shards.

Each file in ``shards/`` is one shard: a single Zstandard-compressed Parquet row holding the bit planes of a wavelet
matrix with their rank counts, and the ids and lengths of its documents. Spark commits the files, so any storage
backend works and task retries leave no duplicates. File names sort in token order. ``parts/`` records the global
token offset at which each partition's shards start.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.tasks import WorkerSingleton, iter_records, split_batches
from caseload.llm.tokenizing import TokenizerConfig
from caseload.llm.wavelet import BitPlane, WaveletMatrix
from caseload.llm.words import lengths_to_offsets, run_offsets
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.staging import stage

_SHARD_SCHEMA = """part int, start_in_part bigint, mix_shard bigint, n_tokens bigint,
    doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>"""


class Shard(NamedTuple):
    """Concatenated whole documents: document ``i`` spans the ``tokens`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> Self:
        """Read one shard file without Spark, as a data loader would."""
        return cls.from_record(pq.read_table(path).to_pylist()[0])

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        """Deserialize a shard from a stored row."""
        tokens = WaveletMatrix(
            record["n_tokens"], tuple(map(BitPlane.from_bytes, record["planes"]))
        )
        return cls(
            pa.array(record["doc_ids"], pa.int64()),
            lengths_to_offsets(record["doc_tokens"]),
            tokens,
        )


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards. Positions are zero-based token offsets across all documents."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        config: TokenizerConfig,
        shard_bytes: int = 2**23,
        as_mixed: bool = False,
    ) -> Self:
        """Tokenize every row into a new directory, in ascending id order, with up to about ``shard_bytes`` per shard.

        ``shard_bytes`` measures input text, and a text that exceeds it is not split. A null or empty text produces only
        the end-of-document id. Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their
        text. Empty input produces no shards.

        ``as_mixed`` preserves the order of a data mix instead, sorting by its ``shard`` and ``lot`` columns. Each file
        then belongs to a single ``mix_shard``, which is otherwise 0.
        """
        df = docs.selectExpr(
            *("bigint(doc_id) AS doc_id", "string(text) AS text"),
            *(
                ("bigint(shard) AS mix_shard", "lot")
                if as_mixed
                else ("0L AS mix_shard", "xxhash64(text) AS lot")
            ),
        )
        sort_keys = ("mix_shard" if as_mixed else "doc_id", "lot")
        sorted_df = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("lot")
        )
        shards = sorted_df.mapInArrow(
            partial(_encode_shards, config.on_workers(docs.sparkSession), shard_bytes),
            _SHARD_SCHEMA,
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

        dataset = cls(docs.sparkSession, path)
        partition_sizes = stage(
            dataset._shards().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        running_totals = scan_groups(
            partition_sizes,
            WindowScan([], ["part"], running={"through": F.col("n_tokens")}),
        )
        running_totals.selectExpr(
            "part", "through - n_tokens AS part_start"
        ).write.parquet(f"{path}/parts")
        return dataset

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``mix_shard``.

        ``ids`` holds the token ids packed as little-endian 32-bit integers.
        """
        docs = self._search(
            _extract_documents,
            "doc_id bigint, position bigint, n_tokens bigint, ids binary",
        )
        return docs.withColumnRenamed("position", "start")

    def occurrences(self, token: int) -> DataFrame:
        """Return ``doc_id``, ``offset`` within the document and global ``position`` for each occurrence of a token."""
        matches = self._search(
            partial(_find_token_occurrences, token),
            "doc_id bigint, offset bigint, position bigint",
        )
        return matches.drop("mix_shard")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each ``token`` with its ``count``, using only rank queries. With no shards, the result is empty."""

        def count_per_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in map(Shard.from_record, iter_records(batches)):
                columns = {
                    "token": tokens,
                    "count": [shard.tokens.count(token) for token in tokens],
                }
                yield pa.record_batch(
                    {
                        name: pa.array(values, pa.int64())
                        for name, values in columns.items()
                    }
                )

        shard_counts = self._shards().mapInArrow(
            count_per_shard, "token bigint, count bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _search(self, search_fn: Callable[[Shard], dict], schema: str) -> DataFrame:
        """Apply ``search_fn`` to each shard, convert its ``position`` to a global offset and add ``mix_shard``."""

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in iter_records(batches):
                columns = search_fn(Shard.from_record(record))
                columns |= {
                    name: np.full(len(columns["position"]), record[name])
                    for name in ("part", "mix_shard")
                }
                yield pa.record_batch(
                    columns
                    | {"position": columns["position"] + record["start_in_part"]}
                )

        results = self._shards().mapInArrow(
            search_shards, f"{schema}, part bigint, mix_shard bigint"
        )
        with_offsets = lookup_join(
            results, self.spark.read.parquet(f"{self.folder}/parts"), ["part"]
        )
        return with_offsets.withColumn(
            "position", F.expr("part_start + position")
        ).drop("part", "part_start")


def _encode_shards(
    encoder: WorkerSingleton, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for docs in _rebatch_by_shard(batches, shard_bytes):
        token_ids, lengths = encoder.get().encode(docs["text"])
        record = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_part": [token_offset],
            "mix_shard": docs["mix_shard"][:1],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, docs.num_rows], docs["doc_id"]),
            "doc_tokens": [lengths.astype(np.int64)],
            "planes": [
                [plane.to_bytes() for plane in WaveletMatrix.of(token_ids).planes]
            ],
        }
        yield pa.record_batch(record)
        token_offset += len(token_ids)


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``n_bytes`` with a single ``mix_shard``, regardless of input batch sizes."""
    buffer = []
    for batch in split_batches(batches, n_bytes // 8 + 1):
        for start, end in pairwise(run_offsets(batch["mix_shard"].to_numpy())):
            is_full = sum(chunk.nbytes for chunk in buffer) >= n_bytes
            if buffer and (
                is_full or buffer[0]["mix_shard"][0] != batch["mix_shard"][start]
            ):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def _extract_documents(shard: Shard) -> dict:
    buffers = [
        None,
        pa.py_buffer(4 * shard.offsets),
        pa.py_buffer(shard.tokens.values().astype("<u4")),
    ]
    ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers).cast(
        pa.binary()
    )
    return {
        "doc_id": shard.doc_ids,
        "position": shard.offsets[:-1],
        "n_tokens": np.diff(shard.offsets),
        "ids": ids,
    }


def _find_token_occurrences(token: int, shard: Shard) -> dict:
    positions = shard.tokens.occurrences(token)
    doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
    return {
        "doc_id": shard.doc_ids.take(doc_idx),
        "offset": positions - shard.offsets[doc_idx],
        "position": positions,
    }
