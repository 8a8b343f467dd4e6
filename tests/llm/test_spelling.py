"""Test spelling variant grouping against a brute-force enumeration of single-character edits."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from caseload.llm import spelling
from caseload.llm.spelling import SpellingVariants, find_one_edit_pairs
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.rows import assert_rows, table


def generate_single_edits(word, alphabet):
    splits = [
        (word[:i], word[i + n_removed :])
        for i in range(len(word) + 1)
        for n_removed in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def reference_spelling_groups(counts, dominance):
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= dominance * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, n, len(
            neighbors[word]
        ), counts.get(preferred_forms.get(word))


def occurrences(spark, counts):
    counts_df = table(spark, "word string, n int", *counts.items())
    return counts_df.withColumn("bucket", F.explode(F.array_repeat(F.lit(0), "n")))


@pytest.mark.parametrize("bucket_words", [2, 64, 10**6])
def test_group_matches_reference_on_dense_vocabulary(spark, bucket_words):
    rng = random.Random(13)
    words = {
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé😀", repeat=length)
    }
    for length in range(5, 20):
        words |= set(
            rng.sample(
                sorted(
                    generate_single_edits(
                        "".join(rng.choices("a￮😀", k=length)), "a￮😀"
                    )
                ),
                20,
            )
        )
    words |= {"".join(rng.choices("ab", k=rng.randint(6, 9))) for _ in range(400)}
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16]) for word in sorted(words)}
    result_df = SpellingVariants(1, 1, 2, bucket_words).group(
        occurrences(spark, counts)
    )
    assert_rows(result_df, list(reference_spelling_groups(counts, 2)))


def test_group_handles_thresholds_ties_and_long_chains(spark, either_size):
    chain_counts = {"z" * (6 + step): 5 ** (step + 1) for step in range(7)}
    counts = {
        "colour": 5,
        "colaur": 25,
        "coloür": 25,
        "colours": 6,
        "color": 99,
        "colouur": 4,
        "oclour": 5,
        None: 9,
    }
    expected = [
        ("colour", "colaur", "colaur", 5, 3, 25),
        ("colaur", None, "colaur", 25, 1, None),
        ("coloür", None, "coloür", 25, 1, None),
        ("colours", None, "colours", 6, 1, None),
        ("oclour", None, "oclour", 5, 0, None),
    ]
    assert_rows(
        SpellingVariants().group(occurrences(spark, counts | chain_counts)),
        [*expected, *reference_spelling_groups(chain_counts, 5)],
    )


def test_shared_prefix_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(14)
    original_paired = spelling._paired
    candidate_dfs = []
    words = {"internat" + "".join(rng.choices("abcdefgh", k=8)) for _ in range(6000)}
    monkeypatch.setattr(
        spelling,
        "_paired",
        lambda segments_df: candidate_dfs.append(original_paired(segments_df))
        or candidate_dfs[-1],
    )
    pairs_df = find_one_edit_pairs(table(spark, "word string", *words), 64).select(
        "one.word", "other.word"
    )
    assert_rows(
        pairs_df,
        [
            (a, b)
            for a in words
            for b in generate_single_edits(a, "abcdefgh") & words
            if a < b
        ],
    )
    assert sum(df.count() for df in candidate_dfs) < 3 * len(words)


def test_very_long_words(spark):
    word = "ab" * 20_000
    counts = {word: 25, word[:777] + word[778:]: 5, word[2:]: 5}
    result_df = (
        SpellingVariants()
        .group(occurrences(spark, counts))
        .selectExpr("length(word)", "length(root)", "n_near")
    )
    assert_rows(
        result_df, [(40_000, 40_000, 1), (39_999, 40_000, 2), (39_998, 39_998, 1)]
    )


def test_occurrences_extracts_maximal_letter_sequences(spark):
    rows = [
        (1, "ÉLÉPHANT, short Longest1word×÷ÿĀnother"),
        (None, "Letters"),
        (None, "Letters"),
        (2, None),
        (3, ""),
    ]
    expected = [
        (1, "ÉlÉphant"),
        (1, "longest"),
        (1, "word×÷ÿ"),
        (1, "nother"),
        (None, "letters"),
        (None, "letters"),
    ]
    assert_rows(
        SpellingVariants().occurrences(
            documents(spark, rows).withColumn("run", F.lit(0))
        ),
        expected,
    )


def test_edge_case_rows_and_empty_table(spark):
    variants = SpellingVariants(min_count=2, dominance=2)
    words_df = variants.occurrences(documents(spark, make_edge_case_rows()))
    counts = {
        word: n
        for word, n in Counter(row.word for row in words_df.collect()).items()
        if n >= 2
    }
    assert_rows(variants.group(words_df), list(reference_spelling_groups(counts, 2)))
    assert variants.group(variants.occurrences(documents(spark, []))).collect() == []


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="more common"):
        SpellingVariants(dominance=1)
