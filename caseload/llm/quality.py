"""A quality classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented as the mean embedding of its hashed features: words, word bigrams, character n-grams and an
end-of-text marker. A softmax layer turns that mean into a probability. Case and punctuation are preserved because
they are useful signals of low-quality text. The score depends only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.tasks import select_id_and_text, make_text_udf
from caseload.llm.words import (
    SPACE,
    Words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
    iter_text_chunks,
)
from caseload.operators.staging import checkpoint, create_small_df

# Fixed hash buckets for the end-of-text marker and for bigrams that repeat the same word.
_END, _DOUBLED_WORD = 0, 1
_CHAR_NGRAM_SIZES = range(3, 6)
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training runs on the driver, on a seeded sample of at most ``max_rows`` labelled documents whose untruncated
    texts total at most ``max_bytes``. Both learning rates decay linearly to 0. The embedding rate is larger
    because mean pooling spreads a text's gradient over about a thousand embeddings.
    """

    max_rows: int = 4000
    max_bytes: int = 2**24
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 5
    embedding_rate: float = 500.0
    output_rate: float = 0.5
    seed: int = 1


class _TrainingExample(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with one embedding per hash bucket and one output column per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train with stochastic gradient descent on ``labels``, a DataFrame of ``doc_id`` and ``label``.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Rows are deduplicated by id,
        text and label. With no training examples, every score is 0.5.
        """
        examples = list(
            _build_examples(
                _sample_labelled_docs(docs, labels, config), config.bucket_bits
            )
        )
        rng = np.random.default_rng(config.seed)
        model = cls(
            np.zeros((2**config.bucket_bits, config.dimensions), np.float32),
            rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
                np.float32
            ),
        )
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(config.epochs)]
        )
        for step, example_idx in enumerate(order):
            decay = 1 - step / len(order)
            model._learn(
                examples[example_idx],
                config.embedding_rate * decay,
                config.output_rate * decay,
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        A null or empty text has only the end-of-text feature. Very long texts are processed in chunks, which does
        not affect the result. Identical texts, and therefore duplicate rows, get the same score.
        """
        return select_id_and_text(docs).select(
            "doc_id", self.probability(docs.sparkSession, "text").alias("score")
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``."""
        return docs.filter(self.probability(docs.sparkSession, "text") >= threshold)

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column that scores ``text``. Both layers are linear, so only one weight per bucket is broadcast."""
        weights = spark.sparkContext.broadcast(
            (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(float)
        )
        bucket_bits = len(self.embeddings).bit_length() - 1

        def predict_batch(texts: pa.Array) -> pa.Array:
            weight_sums, feature_counts = np.zeros((2, len(texts)))
            for text_idx, buckets in _features(texts, bucket_bits):
                weight_sums += np.bincount(
                    text_idx, weights.value.take(buckets), len(texts)
                )
                feature_counts += np.diff(
                    np.searchsorted(text_idx, np.arange(len(texts) + 1))
                )
            return pa.array(np.exp(-np.logaddexp(0, -weight_sums / feature_counts)))

        return make_text_udf(predict_batch, "double")(text)

    def _learn(
        self, example: _TrainingExample, embedding_rate: float, output_rate: float
    ) -> None:
        """Take one SGD step on the cross-entropy loss, damping the output update when the hidden norm is large."""
        buckets, frequencies, label = example
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ self.output
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        self.embeddings[buckets] = vectors - np.outer(
            frequencies * embedding_rate, self.output @ error
        )
        self.output[:] -= np.outer(
            hidden * (output_rate / (1 + hidden @ hidden)), error
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the training sample. Ids are sampled before any text is shuffled, and sizes checked before collection."""
    docs = select_id_and_text(docs)
    seed = F.lit(config.seed)
    valid_labels = (
        labels.selectExpr("doc_id", "label")
        .filter("label IN (0, 1)")
        .join(docs, "doc_id", "left_semi")
    )
    sampled_ids = valid_labels.orderBy(
        F.xxhash64(seed, "doc_id"), "doc_id", "label"
    ).limit(config.max_rows)
    sample = docs.join(F.broadcast(sampled_ids), "doc_id").withColumn(
        "draw", F.xxhash64(seed, "doc_id", "text", "label")
    )
    sample = checkpoint(sample.distinct())

    selected_keys = []
    remaining_bytes = config.max_bytes
    sizes = (
        sample.selectExpr("draw", "zeroifnull(octet_length(text))")
        .orderBy("draw")
        .limit(config.max_rows)
    )
    for sample_key, n_bytes in sizes.collect():
        if n_bytes <= remaining_bytes:
            selected_keys.append((sample_key,))
            remaining_bytes -= n_bytes
    selected_df = F.broadcast(
        create_small_df(docs.sparkSession, selected_keys, "draw bigint")
    )
    return sample.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")


def _build_examples(sample: pa.Table, bucket_bits: int) -> Iterator[_TrainingExample]:
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_pylist()
    for batch_slice in iter_batch_slices(texts):
        keys = [
            text_idx << bucket_bits | buckets
            for text_idx, buckets in _features(texts[batch_slice], bucket_bits)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = lengths_to_offsets(np.bincount(keys >> bucket_bits))
        for label, doc_slice in zip(
            labels[batch_slice], map(slice, offsets[:-1], offsets[1:])
        ):
            frequencies = (counts[doc_slice] / counts[doc_slice].sum()).astype(
                np.float32
            )
            yield _TrainingExample(
                (keys[doc_slice] % 2**bucket_bits).astype(np.int32),
                frequencies,
                int(label),
            )


def _features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index (ascending) and hash bucket of every occurrence."""
    yield np.arange(len(texts)), np.full(len(texts), _END)
    seq_text_idx = np.zeros(0, np.int64)
    seq_hashes = np.zeros(0, np.uint64)
    for chunk_text_idx, chunks in iter_text_chunks(texts):
        words = Words.of(chunks, lower=False).single_spaced()
        hashes = words.hashes()
        word_text_idx = chunk_text_idx[offsets_to_segment_ids(words.offsets)]
        yield word_text_idx, (hashes >> 64 - bucket_bits).view(np.int64)

        # Carry over the previous chunk's last word so that bigrams span chunk boundaries.
        seq_text_idx = np.append(seq_text_idx[-1:], word_text_idx)
        seq_hashes = np.append(seq_hashes[-1:], hashes)
        same_text = seq_text_idx[1:] == seq_text_idx[:-1]
        bigrams = (
            mix64(mix64(seq_hashes[:-1]) + seq_hashes[1:]) >> 64 - bucket_bits
        ).view(np.int64)
        yield seq_text_idx[1:][same_text], np.where(
            seq_hashes[1:] == seq_hashes[:-1], _DOUBLED_WORD, bigrams
        )[same_text]
        yield from _hash_char_ngrams(words, word_text_idx, bucket_bits)


def _hash_char_ngrams(
    words: Words, word_text_idx: np.ndarray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash each word's character n-grams. Spaces mark word boundaries, so they may only start or end an n-gram."""
    code_points = np.frombuffer(
        words.data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    is_word_char = code_points != SPACE
    char_text_idx = np.repeat(word_text_idx, np.diff(np.flatnonzero(~is_word_char)))
    ngram_hashes = code_points * _CHAR_HASH_MULTIPLIER
    in_word = np.ones(len(code_points), bool)
    for size in range(2, _CHAR_NGRAM_SIZES.stop):
        ngram_hashes = (
            ngram_hashes[:-1] ^ code_points[size - 1 :]
        ) * _CHAR_HASH_MULTIPLIER
        in_word = in_word[:-1] & (is_word_char[size - 2 : -1] if size > 2 else True)
        if size in _CHAR_NGRAM_SIZES:
            positions = np.flatnonzero(in_word)
            yield char_text_idx.take(positions), ngram_hashes.take(
                positions
            ) >> 32 - bucket_bits
