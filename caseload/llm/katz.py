"""A sharded trigram language model with Good-Turing discounting and backoff (Katz, 1987).

No n-grams are pruned. The shard key is the last word of the context, which co-locates all n-gram orders that
a token may back off through. Words are range-partitioned in id order by cumulative count, giving shards of
equal token count. A frequent word that spans several shards has its trigrams hashed across them by the
preceding word.

Counts and queries are shuffled as one packed block per text chunk and shard instead of one row per token.
A task holds one shard in memory and scores a bounded number of tokens at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import ngrams
from caseload.llm.ngrams import Backoff, NGramTable, Unigrams, good_turing_discounts
from caseload.llm.parcels import (
    NGRAM_BLOCK_SCHEMA,
    NGramBlocks,
    decode,
    iter_key_batches,
    encode,
    delta_decode,
    delta_encode,
)
from caseload.llm.tasks import iter_records, split_batches
from caseload.llm.vocabulary import (
    CHUNK_BYTES,
    Lexicon,
    FrequencySpectrum,
    Tokens,
    Vocabulary,
)
from caseload.llm.words import mix64, offsets_to_segment_ids, run_offsets
from caseload.operators.joins import lookup_join
from caseload.operators.staging import scratch_table, create_small_df
from caseload.session import session_setting

_MAX_BROADCAST_WORDS = 2**22
_REQUIRED_COUNTS = range(ngrams.MAX_DISCOUNTED_COUNT + 1)
_PACKED_WRITE_OPTIONS = {"compression": "none", "maxRecordsPerFile": 16}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Log probabilities are summed as fixed-point integers in this unit, so totals don't depend on summation order.
_COST_UNIT = -(2.0**-32)
# Row types shuffled to a shard, in processing order: model data, queries and per-text statistics.
_MODEL, _QUESTIONS, _FIGURES = range(3)

_TEXT_STATS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64())
    | {"base_score": pa.float64(), "cost": pa.int64()}
)


class _ModelSettings(NamedTuple):
    shard_tokens: int
    n_documents: int
    bigram_discounts: list[float]
    trigram_discounts: list[float]


@dataclass(frozen=True)
class KatzModel:
    """A model stored as a directory of tables: ``words``, ``shards`` (counts and backoff weights) and ``settings``."""

    vocabulary: Vocabulary
    shards: DataFrame
    settings: _ModelSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        model_dir: str,
        shard_tokens: int = 2**20,
        broadcast_words: int = _MAX_BROADCAST_WORDS,
    ) -> Self:
        """Train on all rows, including duplicates, and save the model to a new directory.

        ``shard_tokens`` and ``broadcast_words`` affect performance only, never the result. A model trained on an
        empty table has an empty vocabulary, so it assigns probability 1 to the unknown word.
        """
        if not 0 < shard_tokens <= 2 ** (ngrams.SHARD_BITS - 3):
            raise ValueError(
                f"A shard takes from 1 to {2 ** (ngrams.SHARD_BITS - 3)} tokens."
            )
        spark = docs.sparkSession
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            Vocabulary.write(docs, f"{model_dir}/words")
            vocabulary = Vocabulary.load(spark, f"{model_dir}/words", broadcast_words)
            with scratch_table(
                _count_ngrams(vocabulary, docs, shard_tokens), **_PACKED_WRITE_OPTIONS
            ) as counts:
                settings = _ModelSettings(
                    shard_tokens, docs.count(), *_discounts(counts)
                )
                shards = _add_backoff_weights(
                    counts, vocabulary.lexicon.spectrum, settings
                )
                shards.write.options(**_PACKED_WRITE_OPTIONS).parquet(
                    f"{model_dir}/shards"
                )
        types = ("bigint", "bigint", "array<double>", "array<double>")
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(_ModelSettings._fields, types)
        )
        create_small_df(spark, [settings], schema).write.parquet(
            f"{model_dir}/settings"
        )
        return cls(vocabulary, spark.read.parquet(f"{model_dir}/shards"), settings)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        broadcast_words: int = _MAX_BROADCAST_WORDS,
    ) -> Self:
        """Load a saved model."""
        settings = _ModelSettings(*spark.read.parquet(f"{model_dir}/settings").first())
        vocabulary = Vocabulary.load(spark, f"{model_dir}/words", broadcast_words)
        return cls(vocabulary, spark.read.parquet(f"{model_dir}/shards"), settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the words plus the end token; a null or empty text has only the end token.
        ``base_score`` is a baseline: the same quantity under a unigram model with add-0.5 smoothing.
        Duplicate rows get identical scores. Very long texts are scored in full, within a single chunk.
        """
        lexicon = self.vocabulary.lexicon
        # Sort so that rows land in the same chunks when a task is retried.
        prepared = self.vocabulary.prepare(docs).sortWithinPartitions(
            "doc_id", F.xxhash64("text")
        )
        build_queries = partial(
            _build_shard_queries, lexicon, self.settings.shard_tokens
        )
        queries = prepared.mapInArrow(
            build_queries,
            f"kind bigint, shard bigint, chunk bigint, {NGRAM_BLOCK_SCHEMA}",
        )

        # Mitigate skew by replicating hot shards (e.g. for a very frequent word pair) and salting their queries.
        size_ratio = docs.count() / max(self.settings.n_documents, 1)
        n_copies = F.greatest(
            F.ceil(F.col("n_tokens") * size_ratio / (4 * self.settings.shard_tokens)),
            F.lit(1),
        )
        shards = self.shards.withColumns({"n_copies": n_copies, "kind": F.lit(_MODEL)})
        queries = lookup_join(
            queries,
            shards.filter("n_copies > 1").select("shard", "n_copies"),
            ["shard"],
        )
        queries = queries.withColumn(
            "copy", F.expr("zeroifnull(pmod(xxhash64(chunk), n_copies))")
        )
        shards = shards.withColumn("copy", F.expr("explode(sequence(0, n_copies - 1))"))

        colocated = queries.unionByName(shards, allowMissingColumns=True).repartition(
            "shard", "copy"
        )
        answer_queries = partial(_answer_shard_queries, lexicon.spectrum, self.settings)
        sorted_rows = colocated.sortWithinPartitions("shard", "copy", "kind")
        results = sorted_rows.mapInArrow(
            answer_queries, "kind bigint, chunk bigint, texts binary, numbers binary"
        )
        stats_schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, cost bigint"
        return (
            results.groupBy("chunk")
            .applyInArrow(_sum_text_costs, stats_schema)
            .select(
                *("doc_id", "n_tokens", "n_known"),
                F.lit(lexicon.spectrum.n_tokens).cast("long").alias("train_tokens"),
                "base_score",
                (F.col("cost") * _COST_UNIT + 0.0).alias("score"),
            )
        )


class _ShardedTokens(NamedTuple):
    """Each token's word, context, bigram shard (``home``) and trigram shard. Both shards are -1 after an unknown word."""

    words: np.ndarray
    contexts: np.ndarray
    home: np.ndarray
    shard: np.ndarray


def _assign_token_shards(
    tokens: Tokens, spectrum: FrequencySpectrum, shard_tokens: int
) -> _ShardedTokens:
    prev_codes = tokens.preceding(tokens.codes)
    prev2_ids = tokens.ids[tokens.preceding(prev_codes)]
    counts, tokens_before = spectrum.locate(tokens.ids)
    bigram_shards = np.where(counts > 0, tokens_before // shard_tokens, -1)[prev_codes]
    salt = (mix64(prev2_ids.view(np.uint64)) >> 1).view(np.int64) % np.maximum(
        counts // shard_tokens, 1
    )[prev_codes]
    contexts = (tokens.ids % 2**ngrams.SHARD_BITS << ngrams.WORD_BITS)[
        prev_codes
    ] | prev2_ids
    return _ShardedTokens(
        tokens.ids[tokens.codes], contexts, bigram_shards, bigram_shards + salt
    )


def _argsort_by_shard(shards: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the indices of the tokens assigned to a shard, sorted by shard and context."""
    order = np.argsort(contexts)
    order = order[shards[order] >= 0]
    return order[
        np.argsort(
            shards[order].astype(np.min_scalar_type(shards.max(initial=0))),
            kind="stable",
        )
    ]


def _pack_by_shard(
    shards: np.ndarray, contexts: np.ndarray, words: np.ndarray, values: np.ndarray
) -> tuple:
    """Pack entries sorted by shard and context into one block per shard. Return the start indices and the blocks."""
    offsets = run_offsets(shards)
    return offsets[:-1], NGramBlocks(offsets, contexts, words, values).pack()


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows)


def _count_ngrams(
    vocabulary: Vocabulary, docs: DataFrame, shard_tokens: int
) -> DataFrame:
    """Return one row per n-gram order and shard, with its packed counts and their counts of counts."""
    key_schema = "gram_size bigint, shard bigint, home bigint"
    count_chunks = partial(_count_chunk_ngrams, vocabulary.lexicon, shard_tokens)
    blocks = vocabulary.prepare(docs).mapInArrow(
        count_chunks, f"{key_schema}, {NGRAM_BLOCK_SCHEMA}"
    )
    sorted_blocks = blocks.repartition("gram_size", "shard").sortWithinPartitions(
        "gram_size", "shard"
    )
    return sorted_blocks.mapInArrow(
        _merge_counts,
        f"{key_schema}, grams binary, n_tokens bigint, n_with_count array<bigint>",
    )


def _count_chunk_ngrams(
    lexicon: Lexicon, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, CHUNK_BYTES):
        sharded = _assign_token_shards(
            lexicon.tokens(chunk), lexicon.spectrum, shard_tokens
        )
        yield _pack_ngram_counts(3, sharded)
        yield _pack_ngram_counts(
            2,
            sharded._replace(
                contexts=sharded.contexts & ~ngrams.WORD_MASK, shard=sharded.home
            ),
        )


def _pack_ngram_counts(gram_size: int, sharded: _ShardedTokens) -> pa.RecordBatch:
    """Count each distinct n-gram and pack the counts into one block per shard."""
    order = _argsort_by_shard(sharded.shard, sharded.contexts)
    is_new_context = (np.diff(sharded.shard[order], prepend=-1) > 0) | (
        np.diff(sharded.contexts[order], prepend=-1) > 0
    )
    keys = (
        np.cumsum(is_new_context) << int(sharded.words.max()).bit_length()
        | sharded.words[order]
    )
    key_order = np.argsort(keys)
    offsets = run_offsets(keys[key_order])
    words, contexts, bigram_shards, shards = (
        values[order[key_order[offsets[:-1]]]] for values in sharded
    )
    starts, blocks = _pack_by_shard(shards, contexts, words, np.diff(offsets))
    key_columns = {
        "gram_size": np.full(len(starts), gram_size),
        "shard": shards[starts],
        "home": bigram_shards[starts],
    }
    return pa.record_batch(key_columns | blocks)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (gram_size, shard, bigram_shard), group in groupby(
        iter_key_batches(batches, "gram_size", "shard", "home"), itemgetter(0)
    ):
        grams = NGramTable.total(NGramBlocks.unpack(rows)[1:] for _, rows in group)
        stats = {
            "n_tokens": int(grams.values.sum()),
            "n_with_count": [
                np.count_nonzero(grams.values == i + 1) for i in _REQUIRED_COUNTS
            ],
        }
        yield _to_record_batch(
            [
                {
                    "gram_size": gram_size,
                    "shard": shard,
                    "home": bigram_shard,
                    "grams": grams.pack(),
                    **stats,
                }
            ]
        )


def _discounts(counts: DataFrame) -> list[list[float]]:
    totals = F.array(*[F.sum(F.col("n_with_count")[i]) for i in _REQUIRED_COUNTS])
    counts_of_counts = dict(counts.groupBy("gram_size").agg(totals).collect())
    return [
        good_turing_discounts(
            counts_of_counts.get(size, [0] * len(_REQUIRED_COUNTS))
        ).tolist()
        for size in (2, 3)
    ]


def _add_backoff_weights(
    counts: DataFrame, spectrum: FrequencySpectrum, settings: _ModelSettings
) -> DataFrame:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_records(batches):
            bigrams, trigrams = _build_backoff_models(row, spectrum, settings)
            weights = {
                "bigram_weights": bigrams.packed_weights(),
                "trigram_weights": trigrams.packed_weights(),
            }
            yield _to_record_batch([row | weights])

    bigrams = counts.filter("gram_size = 2").selectExpr("home", "grams AS bigrams")
    trigrams = counts.filter("gram_size = 3").selectExpr(
        "home", "shard", "n_tokens", "grams AS trigrams"
    )
    joined = trigrams.join(bigrams.hint("merge"), "home").drop("home")
    return joined.mapInArrow(
        compute_weights,
        f"{joined.schema.toDDL()}, bigram_weights binary, trigram_weights binary",
    )


def _build_backoff_models(
    shard: dict, spectrum: FrequencySpectrum, settings: _ModelSettings
) -> tuple[Backoff, Backoff]:
    def build_model(
        name: str, discounts: list[float], lower_order: Backoff | Unigrams
    ) -> Backoff:
        return Backoff(
            NGramTable.unpack(shard[f"{name}s"]),
            np.array(discounts),
            lower_order,
            shard.get(f"{name}_weights"),
        )

    bigrams = build_model("bigram", settings.bigram_discounts, Unigrams(spectrum))
    return bigrams, build_model("trigram", settings.trigram_discounts, bigrams)


def _build_shard_queries(
    lexicon: Lexicon, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one query block per chunk and shard. Statistics that need no lookup pass through an arbitrary shard."""
    n_shards = lexicon.spectrum.n_tokens // shard_tokens + 1
    for batch_index, batch in enumerate(split_batches(batches, CHUNK_BYTES)):
        partition_id = TaskContext.get().partitionId()
        tokens = lexicon.tokens(batch)
        words, contexts, _, shards = _assign_token_shards(
            tokens, lexicon.spectrum, shard_tokens
        )
        chunk_id = partition_id << 32 | batch_index
        order = _argsort_by_shard(shards, contexts)
        starts, blocks = _pack_by_shard(
            shards[order],
            contexts[order],
            words[order],
            offsets_to_segment_ids(tokens.offsets)[order],
        )
        kinds = np.full(len(starts), _QUESTIONS)
        chunk_ids = np.full(len(starts), chunk_id)
        queries = pa.record_batch(
            {
                "kind": kinds,
                "shard": shards[order[starts]],
                "chunk": chunk_ids,
                **blocks,
            }
        )
        yield queries
        stats_bytes = (
            _compute_text_stats(batch["doc_id"], tokens, lexicon.spectrum, shards < 0)
            .serialize()
            .to_pybytes()
        )
        row = {
            "kind": _FIGURES,
            "shard": (partition_id + batch_index) % n_shards,
            "chunk": chunk_id,
            "numbers": stats_bytes,
        }
        yield pa.RecordBatch.from_pylist([row], queries.schema)


def _compute_text_stats(
    doc_ids: pa.Array,
    tokens: Tokens,
    spectrum: FrequencySpectrum,
    follows_unknown: np.ndarray,
) -> pa.RecordBatch:
    counts, _ = spectrum.locate(tokens.ids)
    base_scores = np.log10(counts + 0.5) - math.log10(
        spectrum.n_tokens + 0.5 * (spectrum.size + 1)
    )
    unigram_costs = _probabilities_to_costs(
        Unigrams(spectrum).probability(None, tokens.ids)
    )
    per_token = (
        (counts > 0).astype(np.int64)[tokens.codes],
        base_scores[tokens.codes],
        unigram_costs[tokens.codes] * follows_unknown,
    )
    sums = [np.add.reduceat(values, tokens.offsets[:-1]) for values in per_token]
    return pa.record_batch(
        [doc_ids, np.diff(tokens.offsets), *sums], _TEXT_STATS_SCHEMA
    )


def _answer_shard_queries(
    spectrum: FrequencySpectrum,
    settings: _ModelSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the per-text token costs of each query block. A shard's model row must precede its queries."""
    model = None
    for (_, _, kind), rows in iter_key_batches(batches, "shard", "copy", "kind"):
        if kind == _MODEL:
            _, model = _build_backoff_models(rows.to_pylist()[0], spectrum, settings)
            continue
        text_indices, payloads = (
            _compute_text_costs(model, rows)
            if kind == _QUESTIONS
            else (rows["words"], rows["numbers"])
        )
        yield pa.record_batch(
            {
                "kind": rows["kind"],
                "chunk": rows["chunk"],
                "texts": text_indices,
                "numbers": payloads,
            }
        )


def _compute_text_costs(
    model: Backoff, queries: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    offsets, contexts, words, text_indices = NGramBlocks.unpack(queries)
    keys = offsets_to_segment_ids(offsets) << 32 | text_indices
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    costs = np.add.reduceat(
        _probabilities_to_costs(model.probability(contexts, words))[order], starts
    )
    offsets = starts.searchsorted(offsets)
    return encode(delta_encode(text_indices[order[starts]], offsets), offsets), encode(
        costs, offsets
    )


def _sum_text_costs(rows: pa.Table) -> pa.Table:
    is_result = rows["kind"].to_numpy() == _QUESTIONS
    stats_bytes = rows["numbers"].filter(~is_result)[0].as_py()
    results = rows.filter(is_result)
    stats = pa.table(
        pa.ipc.read_record_batch(pa.py_buffer(stats_bytes), _TEXT_STATS_SCHEMA)
    )
    index_deltas, (costs, _) = (
        decode(results[name].combine_chunks()) for name in ("texts", "numbers")
    )
    total_costs = stats["cost"].to_numpy().copy()
    np.add.at(total_costs, delta_decode(*index_deltas), costs)
    return stats.drop_columns("cost").append_column("cost", pa.array(total_costs))


def _probabilities_to_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _COST_UNIT).astype(np.int64)
