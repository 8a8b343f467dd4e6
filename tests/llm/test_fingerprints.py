"""Test MinHash similarity estimates against the exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.fingerprints import OnePermutationMinHash, fingerprint_to_hex
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
    tokenize_words,
)
from tests.support.rows import table, values


def count_shingle_intersection_and_union(left, right):
    left, right = (set(make_ngrams(tokenize_words(text), 5)) for text in (left, right))
    return len(left & right), len(left | right)


@pytest.mark.parametrize(("bits", "tolerance"), [(1, 0.25), (4, 0.14), (16, 0.14)])
def test_minhash_estimates_jaccard_without_bias(spark, bits, tolerance):
    word_counts = [
        (n_shared, n_unique)
        for n_shared in (0, 6, 30, 400, 3000)
        for n_unique in (1, 8, 100, 1000)
    ] * 6
    pairs = [
        tuple(
            f"{generate_text(seed, n_shared)} {generate_text(side * 1000 + seed, n_unique)}"
            for side in (1, 2)
        )
        for seed, (n_shared, n_unique) in enumerate(word_counts)
    ]
    minhash = OnePermutationMinHash(bits=bits)
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    n_intersection, n_union = np.transpose(
        [count_shingle_intersection_and_union(*pair) for pair in pairs]
    )
    errors = (
        values(table(spark, "one string, other string", *pairs), similarity)
        - n_intersection / n_union
    )
    # Shingles that collide in a bin count as one, so allow extra error for texts with few shingles.
    assert (
        abs(errors.mean()) < 0.02 and (np.abs(errors) < tolerance + 1 / n_union).all()
    )


def test_densification_fills_empty_bins_evenly_for_short_text():
    (signature,) = OnePermutationMinHash().signatures(pa.array(["a b c d e f g"]))
    assert np.unique(signature, return_counts=True)[1].tolist() == pytest.approx(
        [256 / 3] * 3, abs=25
    )


def test_edge_case_fingerprints_are_equal_iff_tokens_are_equal(spark):
    rows = make_edge_case_rows()
    hex_column = fingerprint_to_hex(OnePermutationMinHash().fingerprint("text"))
    fingerprints = values(documents(spark, rows), hex_column)
    tokens = [tuple(tokenize_words(text)) for _, text in rows]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert (
        len(set(zip(fingerprints, tokens)))
        == len(set(fingerprints))
        == len(set(tokens))
    )
    assert values(documents(spark, []), hex_column) == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError):
        OnePermutationMinHash(n_bins=10)
