"""Corpus vocabulary with ids assigned by descending frequency, and encoding of texts as id sequences.

Words are split on ASCII whitespace, ASCII-lowercased and identified by a 64-bit hash. An end token is
appended to every text. Because ids are ordered by frequency, the count for an id can be looked up in the
frequency spectrum, a small table of how many words have each count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.tasks import select_id_and_text, split_batches
from caseload.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
)
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.staging import scratch_table

CHUNK_BYTES = 2**22
_END_TOKEN = 0


class FrequencySpectrum:
    """Count-of-counts table: ``n_words[i]`` words occur ``counts[i]`` times. N tokens give at most sqrt(2 N) entries."""

    def __init__(self, counts_desc: np.ndarray, n_words: np.ndarray):
        self.counts, self.n_words = counts_desc, n_words
        self._first_id = lengths_to_offsets(n_words)
        self._first_token = lengths_to_offsets(counts_desc * n_words)
        self.size, self.n_tokens = int(self._first_id[-1]), int(self._first_token[-1])

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count and the cumulative count of all lower ids. Unknown words have id ``size``."""
        bucket = np.searchsorted(self._first_id, ids, "right") - 1
        counts = np.append(self.counts, 0)[bucket]
        return (
            counts,
            self._first_token[bucket] + (ids - self._first_id[bucket]) * counts,
        )


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Token ``t`` has id ``ids[codes[t]]``; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    ids: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def preceding(self, codes: np.ndarray) -> np.ndarray:
        """Lag the codes by one token, padding the start of each text with the end token."""
        lagged = np.roll(codes, 1)
        lagged[self.offsets[:-1]] = self.codes[-1]
        return lagged


class Lexicon(NamedTuple):
    """Executor-side vocabulary: the frequency spectrum, plus the sorted hashes and ids of the most frequent words."""

    spectrum: FrequencySpectrum
    common: Broadcast

    def tokens(self, batch: pa.RecordBatch) -> Tokens:
        """Tokenize a batch of rows produced by ``Vocabulary.prepare``."""
        hashes, offsets = _hash_tokens(batch["text"])
        codes, unique_hashes = pd.factorize(hashes, sort=True)
        ids = _lookup_values(unique_hashes, *self.common.value, self.spectrum.size)
        if "rare" in batch.schema.names:
            rare = batch["rare"].flatten().sort(by="word")
            ids = _lookup_values(
                unique_hashes,
                rare.field("word").to_numpy(),
                rare.field("id").to_numpy(),
                ids,
            )
        return Tokens(ids, codes, offsets)


@dataclass(frozen=True)
class Vocabulary:
    """A persisted table of ``word`` hashes with their ``count`` and ``id``."""

    words: DataFrame
    lexicon: Lexicon

    @staticmethod
    def write(docs: DataFrame, path: str) -> None:
        """Count the words in all texts, assign ids by descending count and write the result as Parquet."""
        partial_counts = (
            select_id_and_text(docs)
            .select("text")
            .mapInArrow(_count_words, "word bigint, count bigint")
        )
        with scratch_table(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ) as totals:
            ranked_df = number_rows(totals, [], [-F.col("count"), "word"], "rank")
            ranked_df.selectExpr("word", "count", "rank - 1 AS id").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, max_broadcast_words: int) -> Self:
        """Load a vocabulary and broadcast up to ``max_broadcast_words`` of its most frequent words."""
        words = spark.read.parquet(path)
        histogram = (
            words.groupBy("count")
            .agg(F.count("*").alias("n"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        common = words.where(F.col("id") < max_broadcast_words).selectExpr(
            "word", "int(id) AS id"
        )
        common = common.toArrow().sort_by("word")
        broadcast = spark.sparkContext.broadcast(
            (common["word"].to_numpy(), common["id"].to_numpy())
        )
        return cls(
            words,
            Lexicon(
                FrequencySpectrum(
                    histogram["count"].to_numpy(), histogram["n"].to_numpy()
                ),
                broadcast,
            ),
        )

    def prepare(self, docs: DataFrame) -> DataFrame:
        """Select ``doc_id`` and ``text``. If the broadcast is partial, join each text's remaining words as ``rare``."""
        docs, (spectrum, common) = select_id_and_text(docs), self.lexicon
        if len(common.value[0]) == spectrum.size:
            return docs

        def extract_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                hashes, offsets = _hash_tokens(batch["text"])
                is_rare = _lookup_values(hashes, *common.value, -1) < 0
                content_hashes = batch["content"].take(
                    offsets_to_segment_ids(offsets)[is_rare]
                )
                yield pa.record_batch(
                    {"content": content_hashes, "word": hashes[is_rare]}
                )

        docs = docs.withColumn("content", F.xxhash64("text"))
        rare_words_df = docs.mapInArrow(
            extract_rare_words, "content bigint, word bigint"
        ).distinct()
        grouped = rare_words_df.join(self.words.hint("merge"), "word").groupBy(
            "content"
        )
        return lookup_join(
            docs,
            grouped.agg(F.collect_list(F.struct("word", "id")).alias("rare")),
            ["content"],
        )


def search_sorted_keys(
    queries: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_keys``, and the indices at which they were found."""
    indices = np.searchsorted(sorted_keys, queries)
    found = (
        sorted_keys.take(indices, mode="clip") == queries
        if len(sorted_keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def _lookup_values(
    queries: np.ndarray,
    sorted_keys: np.ndarray,
    values: np.ndarray,
    default: int | np.ndarray,
) -> np.ndarray:
    result = np.full(len(queries), default, np.int64)
    found, indices = search_sorted_keys(queries, sorted_keys)
    result[found] = values[indices]
    return result


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = [], []
    for batch_slice in iter_batch_slices(texts):
        words = Words.of(texts[batch_slice])
        hashes.append(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
        )
        lengths.append(words.counts + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * CHUNK_BYTES):
        words, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})
