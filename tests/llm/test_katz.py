"""Test the sharded Katz backoff model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.katz import KatzModel
from caseload.llm.ngrams import NGramTable, good_turing_discounts
from caseload.llm.parcels import NGramBlocks, decode, encode
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support.rows import assert_rows

_END_TOKEN = None


def extract_trigrams(text):
    tokens = [_END_TOKEN, _END_TOKEN, *tokenize_words(text), _END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKatzModel:
    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for *context, word in (
            trigram for text in texts for trigram in extract_trigrams(text)
        ):
            for start in range(3):
                self.followers[tuple(context[start:])][word] += 1
        count_of_counts = Counter(
            (len(context), r)
            for context, counts in self.followers.items()
            for r in counts.values()
        )
        self.discounts = [
            good_turing_discounts(
                [count_of_counts[context_len, r] for r in range(1, 7)]
            )
            for context_len in range(3)
        ]
        self.estimates = cache(self.estimates)

    def estimates(self, context):
        counts = self.followers[context]
        discounted_counts = {
            word: r * self.discounts[len(context)][min(r, 6)]
            for word, r in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: r / total for word, r in discounted_counts.items()}
        lower_order_unseen_mass = (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 1
        )
        return seen_probs, (1 - sum(seen_probs.values())) / lower_order_unseen_mass

    def probability(self, context, word):
        seen_probs, backoff_weight = self.estimates(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        unigrams = self.followers[()]
        trigrams = extract_trigrams(text)
        counts = [unigrams[trigram[2]] for trigram in trigrams]
        n_tokens = unigrams.total()
        base_score = sum(
            math.log10((count + 0.5) / (n_tokens + 0.5 * (len(unigrams) + 1)))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(trigram[:2], trigram[2]))
            for trigram in trigrams
        )
        return doc_id, len(counts), sum(map(bool, counts)), n_tokens, base_score, score


_TRAINING_ROWS = [
    (n, generate_text(n, 3 * n) + " of the" * (n % 9)) for n in range(80)
] + make_edge_case_rows()
_SCORING_ROWS = _TRAINING_ROWS + [
    (n, f"{generate_text(n, 80)} never seen {generate_text(1, 3)}")
    for n in range(100, 120)
]


@pytest.fixture(scope="module")
def plain():
    return ReferenceKatzModel(text for _, text in _TRAINING_ROWS)


def test_discounts_use_good_turing_or_fall_back_to_absolute_discounting():
    count_of_counts = [1000, 300, 150, 90, 60, 40]
    expected = [
        ((r + 1) * count_of_counts[r] / count_of_counts[r - 1] / r - 0.24) / 0.76
        for r in range(1, 6)
    ]
    assert good_turing_discounts(count_of_counts)[1:] == pytest.approx([*expected, 1])
    assert good_turing_discounts([3, 0, 0, 0, 0, 9])[1:] == pytest.approx(
        [0.5, 0.75, 5 / 6, 7 / 8, 0.9, 1]
    )


def test_conditional_probabilities_sum_to_one(plain):
    vocabulary = [*plain.followers[()], "unknown"]
    for context in [
        *random.Random(1).sample(list(plain.followers), 20),
        ("of", "the"),
        ("same", "same"),
        ("x", "y"),
    ]:
        assert sum(
            plain.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_ngram_table_pack_unpack_round_trip():
    rng = np.random.default_rng(1)
    ngrams = NGramTable.of(
        rng.choice(rng.integers(2**63, size=50), 999),
        rng.integers(2**38, size=999),
        np.arange(999),
    )
    assert all(map(np.array_equal, NGramTable.unpack(ngrams.pack()), ngrams))


def test_integer_encoding_round_trips_all_bit_lengths():
    values = np.array([2**bits - delta for bits in range(63) for delta in (0, 1)])
    bounds = np.array([0, 5, 5, 126])
    assert all(map(np.array_equal, decode(encode(values, bounds)), (values, bounds)))


def test_slice_of_packed_ngram_blocks_can_be_unpacked():
    rng = np.random.default_rng(2)
    bounds = np.array([0, 1, 300, 301, 999])
    context_pool = rng.integers(5, size=40) << 38 | rng.integers(2**38, size=40)
    contexts = np.concatenate(
        [np.sort(rng.choice(context_pool, size)) for size in np.diff(bounds)]
    )
    blocks = NGramBlocks(
        bounds, contexts, rng.integers(2**38, size=999), np.arange(999)
    )
    unpacked = NGramBlocks.unpack(pa.record_batch(blocks.pack())[1:3])
    assert all(
        map(
            np.array_equal,
            unpacked,
            ([0, 299, 300], *(values[1:301] for values in blocks[1:])),
        )
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_tokens": 150, "broadcast_words": 40}, {"shard_tokens": 15}]
)
def test_loaded_model_scores_match_reference(spark, tmp_path, plain, sizes):
    KatzModel.fit(documents(spark, _TRAINING_ROWS), str(tmp_path), **sizes)
    model = KatzModel.load(spark, str(tmp_path), sizes.get("broadcast_words", 10**6))
    expected = [plain.row(*row) for row in _SCORING_ROWS]
    assert_rows(model.score(documents(spark, _SCORING_ROWS * 4)), expected * 4)
    assert model.score(documents(spark, [])).collect() == []


def test_model_fitted_on_empty_corpus_has_empty_vocabulary(spark, tmp_path):
    model = KatzModel.fit(documents(spark, []), str(tmp_path))
    scores_df = model.score(documents(spark, [(1, "a b"), (2, None)]))
    assert_rows(scores_df, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])
