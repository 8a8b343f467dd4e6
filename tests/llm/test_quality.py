"""Test the quality classifier on held-out and edge-case rows, and against a per-feature reference implementation."""

from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.quality import QualityClassifier, TrainingConfig
from caseload.llm.words import SLICE_BYTES, Words, mix64
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.rows import table

_LABEL_SCHEMA = "doc_id bigint, label int, text string"
# Synthetic corruptions used to generate low-quality text.
_TEXT_CORRUPTORS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 50,
]
_ROWS = [
    (
        n,
        (
            _TEXT_CORRUPTORS[n % 3](generate_text(n, 20 + n))
            if n % 4 == 0
            else generate_text(n, 20 + n)
        ),
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def labels(spark):
    labeled_rows = [(n, int(n % 4 > 0), "other") for n in range(300)]
    return table(
        spark,
        _LABEL_SCHEMA,
        *labeled_rows,
        labeled_rows[0],
        (None, 1, None),
        (301, None, None),
        (5000, 0, None),
        (1000, 0, None),
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return QualityClassifier.fit(
        documents(spark, _ROWS + make_edge_case_rows()), labels
    )


def test_keep_drops_only_low_quality_held_out_rows(spark, classifier):
    held_out_df = documents(spark, _ROWS[300:])
    assert (
        classifier.keep(held_out_df, 0.3).collect()
        == held_out_df.filter("doc_id % 4 > 0").collect()
    )


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = make_edge_case_rows()
    scores, reversed_scores = (
        classifier.score(documents(spark, input_rows)).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert (
        all(0 <= row.score <= 1 for row in scores) and scores == reversed_scores[::-1]
    )
    assert scores[0].score == scores[1].score == scores[2].score


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labels):
    docs_df = documents(spark, _ROWS)
    single_row_config = TrainingConfig(max_rows=1)
    model, repartitioned_model = (
        QualityClassifier.fit(df, labels, single_row_config)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        np.array_equal(model.embeddings, repartitioned_model.embeddings)
        and model.embeddings.any()
    )
    assert not QualityClassifier.fit(
        docs_df, labels, TrainingConfig(max_bytes=10)
    ).embeddings.any()


def test_empty_tables(spark, labels, classifier):
    untrained_model = QualityClassifier.fit(documents(spark, []), labels)
    assert {
        row.score
        for row in untrained_model.score(documents(spark, _ROWS[:3])).collect()
    } == {0.5}
    assert classifier.score(documents(spark, [])).collect() == []


@cache
def word_hash(word):
    return Words.of(pa.array([word]), lower=False).hashes()


@cache
def gram_buckets(word, bits):
    padded = f" {word.decode()} "
    ngrams = [
        padded[i : i + size]
        for size in (3, 4, 5)
        for i in range(len(padded) - size + 1)
    ]
    return [
        reduce(lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
        >> 32 - bits
        for ngram in ngrams
    ]


def reference_feature_buckets(text, bits=TrainingConfig.bucket_bits):
    words = (text or "").encode().split()
    bigram_buckets = [
        1 if a == b else int(mix64(mix64(word_hash(a)) + word_hash(b))[0]) >> 64 - bits
        for a, b in pairwise(words)
    ]
    char_ngram_buckets = [
        bucket for word in words for bucket in gram_buckets(word, bits)
    ]
    return [
        0,
        *(int(word_hash(word)[0]) >> 64 - bits for word in words),
        *bigram_buckets,
        *char_ngram_buckets,
    ]


def probabilities(embeddings, output_weights, buckets):
    logits = embeddings[buckets].astype(float).mean(axis=0) @ output_weights
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def test_scores_match_softmax_of_mean_embedding_across_chunks(spark, classifier):
    multi_chunk_text = (
        ("twice " + " " * SLICE_BYTES) * 2 + " " * 2 * SLICE_BYTES + "!! and | on"
    )
    texts = [text for _, text in [*_ROWS[:12], *make_edge_case_rows()]] + [
        "a b",
        "b a",
        multi_chunk_text,
        generate_text(5, 40_000),
    ]
    scores = [
        row.score
        for row in classifier.score(documents(spark, list(enumerate(texts)))).collect()
    ]
    expected = [
        probabilities(
            classifier.embeddings, classifier.output, reference_feature_buckets(text)
        )[1]
        for text in texts
    ]
    assert scores == pytest.approx(expected, rel=1e-4) and sorted(
        reference_feature_buckets("a b")
    ) != sorted(reference_feature_buckets("b a"))


def test_fit_matches_gradient_descent_on_cross_entropy(spark):
    text = "so so it goes, so it goes"
    config = TrainingConfig(epochs=3, embedding_rate=20.0)
    model = QualityClassifier.fit(
        documents(spark, [(1, text)]), table(spark, _LABEL_SCHEMA, (1, 1, None)), config
    )
    buckets = reference_feature_buckets(text)
    embeddings = np.zeros(model.embeddings.shape)
    output_weights = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    )
    for lr_scale in (1, 2 / 3, 1 / 3):
        hidden = embeddings[buckets].mean(axis=0)
        error = probabilities(embeddings, output_weights, buckets) - [0, 1]
        for bucket in buckets:
            embeddings[bucket] -= (
                lr_scale * config.embedding_rate / len(buckets) * output_weights @ error
            )
        output_weights -= (
            lr_scale
            * config.output_rate
            / (1 + hidden @ hidden)
            * np.outer(hidden, error)
        )
    np.testing.assert_allclose(model.embeddings, embeddings, atol=1e-5)
    np.testing.assert_allclose(model.output, output_weights, atol=1e-5)
