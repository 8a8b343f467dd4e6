"""Test SimHash fingerprints, the Gray-order index and connected components against an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from caseload.llm.gray_index import GrayForest, gray_rank
from caseload.llm.simhash import SimHash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
    tokenize_words,
)
from tests.support.rows import assert_rows, table

_NEAR_DUPLICATES = [
    (n, f"{generate_text(n % 4, 400)} {generate_text(n, n // 4)}") for n in range(40)
]


def to_signed_int64(fingerprint):
    return int(np.uint64(fingerprint).view(np.int64))


def reference_simhash(text):
    hashes = [
        xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42)
        for ngram in make_ngrams(tokenize_words(text), 4)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    codes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(codes)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def generate_random_walk_fingerprints(n_fingerprints):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-8:]) ^ flip_mask)
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("max_distance", [0, 3, 4, 9])
def test_single_tree_finds_all_connected_components(max_distance):
    forest = GrayForest(
        np.zeros(1500), np.array(generate_random_walk_fingerprints(1500), np.uint64)
    )
    expected = forest.fingerprints[
        reference_connected_components(forest.fingerprints, max_distance)
    ]
    assert np.array_equal(forest.representatives(max_distance), expected)


def test_dense_fingerprints_form_one_cluster():
    fingerprints = np.arange(2**16, dtype=np.uint64) << 20
    assert (
        len(
            set(
                GrayForest(np.zeros(len(fingerprints)), fingerprints).representatives(4)
            )
        )
        == 1
    )


@pytest.mark.parametrize("simhash", [SimHash(), SimHash(bucket_rows=0.01, cell_rows=4)])
def test_clusters_are_independent_of_partitioning(spark, simhash):
    fingerprints = generate_random_walk_fingerprints(1200)
    rows = [
        (to_signed_int64(fingerprint), n) for n, fingerprint in enumerate(fingerprints)
    ]
    result_df = simhash.with_class_minimum(
        table(spark, "fingerprint bigint, n int", *rows), "n"
    )
    assert_rows(
        result_df,
        [
            (*row, label)
            for row, label in zip(rows, reference_connected_components(fingerprints))
        ],
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = _NEAR_DUPLICATES + make_edge_case_rows()
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = reference_connected_components(fingerprints)
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    min_id_by_label = {
        label: min(doc_ids, default=None) for label, doc_ids in ids_by_label.items()
    }
    assert len(min_id_by_label) < len(set(fingerprints))

    docs_df = documents(spark, rows)
    expected = [
        (row[0], to_signed_int64(fingerprint), min_id_by_label[label])
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert_rows(SimHash().classes(docs_df), expected)
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in min_id_by_label.values()],
    )
    assert set(deduplicated_df.collect()) <= set(docs_df.collect())


def test_empty_table(spark):
    assert SimHash().classes(documents(spark, [])).collect() == []
