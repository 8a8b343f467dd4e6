"""Test source targets against iterative redistribution, and shard quotas against sequential Sainte-Lague allocation."""

import random
from collections import Counter

import pytest

from caseload.llm.apportionment import allocate_shard_quotas
from caseload.llm.mixing import ShardLayout, Mixture
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support.rows import assert_rows, table

_SCHEMA = "doc_id bigint, text string, source string"
_WEIGHTS = {
    "large": 1.0,
    "small": 5.0,
    None: 2.0,
    "wordless": 1.0,
    "absent": 9.0,
    "unwanted": 0.0,
}
_ROWS = [
    *[
        (
            n,
            generate_text(n, 20 + 7 * n),
            ["large", None, "large", "small", None, "unwanted"][n % 6],
        )
        for n in range(90)
    ],
    *[(*row, "large") for row in make_edge_case_rows()],
    (2000, " ", "wordless"),
]


def make_mixture(spark, weights=_WEIGHTS, **kwargs):
    return Mixture(
        table(spark, "source string, weight double", *weights.items()), **kwargs
    )


def reference_source_targets(source_sizes, total_words):
    targets, uncapped_sources = dict.fromkeys(source_sizes, 0.0), {
        source for source in source_sizes if _WEIGHTS[source]
    }
    while True:
        words_per_weight = (
            total_words
            - sum(targets[s] for s in source_sizes.keys() - uncapped_sources)
        ) / sum(_WEIGHTS[s] for s in uncapped_sources)
        targets |= {
            source: min(words_per_weight * _WEIGHTS[source], 2.0 * source_sizes[source])
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if words_per_weight * _WEIGHTS[source] > 2 * source_sizes[source]
        }
        if not capped_sources:
            return targets
        uncapped_sources -= capped_sources


def test_sources_meet_targets_and_mixture_matches_report(spark, either_size):
    source_sizes = Counter()
    source_by_doc_id = {doc_id: source for doc_id, _, source in _ROWS}
    for _, text, source in _ROWS:
        source_sizes[source] += len(tokenize_words(text))
    targets = reference_source_targets(source_sizes, 1.5 * source_sizes.total())
    reported_word_counts = Counter()
    docs_df = documents(spark, _ROWS, _SCHEMA)
    mixture = make_mixture(spark, total_share=1.5, max_epochs=2)
    report = mixture.report(docs_df).collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (n, len(tokenize_words(t))) for n, t, _ in _ROWS
    )
    for row in report:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[source], targets[source])
        )
        assert 0 <= row.taken <= 2 * row.size
        reported_word_counts[row.doc_id] += row.taken
    for source, target in targets.items():
        assert sum(
            n
            for doc_id, n in reported_word_counts.items()
            if source_by_doc_id[doc_id] == source
        ) == pytest.approx(target, abs=12)

    mixed_df = mixture.documents(docs_df.repartition(3))
    mixed_word_counts = Counter()
    for row in mixed_df.collect():
        mixed_word_counts[row.doc_id] += len(tokenize_words(row.text))
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_word_counts == +reported_word_counts
    )


def allocate_by_highest_quotients(votes, seats_per_shard):
    seats, quotas = Counter(), Counter()
    for seat_index in range(
        sum(int(source_votes + 0.5) for source_votes in votes.values())
    ):
        winner = max(
            sorted(votes), key=lambda source: votes[source] / (2 * seats[source] + 1)
        )
        seats[winner] += 1
        quotas[seat_index // seats_per_shard, winner] += 1
    return quotas


def test_shard_quotas_match_highest_quotient_allocation(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0}
    expected = allocate_by_highest_quotients(votes, 7)
    docs_df = documents(
        spark, [(1, "word " * 200, source) for source in votes], _SCHEMA
    )
    quotas_df = make_mixture(
        spark,
        votes,
        total_share=1 / 6,
        layout=ShardLayout(block_words=1, shard_blocks=7),
    ).quotas(docs_df)
    assert [expected[0, source] for source in votes] == [3, 2, 2]
    assert_rows(quotas_df, [(*key, quota) for key, quota in expected.items()])


def test_quotient_ties_are_broken_by_key(spark):
    rng = random.Random(4)
    votes = dict(
        enumerate([3000.0, *rng.choices([0.2, 0.5, 1.0, 3.0, 9.0, 15.0, 41.7], k=150)])
    )
    quotas_df = allocate_shard_quotas(
        table(spark, "key int, votes double", *votes.items()), 37
    ).select("shard", "key", "quota")
    assert_rows(
        quotas_df,
        [
            (*key, quota)
            for key, quota in allocate_by_highest_quotients(votes, 37).items()
        ],
    )


def test_every_shard_meets_quotas_within_one_document(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 10 + n % 20), "abc"[n % 7 % 3]) for n in range(900)],
        _SCHEMA,
    )
    mixture = make_mixture(
        spark,
        {"a": 1.0, "b": 4.0, "c": 2.0},
        total_share=1.3,
        max_epochs=2,
        layout=ShardLayout(8, 300),
    )
    word_counts = Counter()
    shards_by_doc_id = {n: [] for n in range(900)}
    for row in mixture.documents(docs_df, with_places=True).orderBy("shard").collect():
        word_counts[row.shard, row.source] += len(tokenize_words(row.text))
        shards_by_doc_id[row.doc_id].append(row.shard)
    assert word_counts == pytest.approx(
        {
            (shard, source): 8 * n
            for shard, source, n in mixture.quotas(docs_df).collect()
        },
        abs=29,
    )
    assert (
        dict(mixture.report(docs_df).select("doc_id", "shards").collect())
        == shards_by_doc_id
    )
    assert {
        len(shards) - len(set(shards))
        for shards in shards_by_doc_id.values()
        if len(shards) > 1
    } == {0}


def test_empty_table(spark):
    assert make_mixture(spark).report(documents(spark, [], _SCHEMA)).collect() == []
