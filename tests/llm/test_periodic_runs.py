"""Test periodic run detection against a brute-force search, and the suffix array against a naive suffix sort."""

import os
import random
import re
from itertools import groupby, product

import numpy as np
import pytest

from caseload.llm import periodic_runs, suffix_array
from caseload.llm.periodic_runs import PeriodicRuns, find_runs
from caseload.llm.suffix_array import SuffixArray
from caseload.llm.words import WORD_PATTERN
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.rows import assert_rows, get_executed_plan


def brute_force_periodic_runs(words, min_words):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            min_period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def generate_sequences():
    rng = random.Random(11)
    yield from (
        list(bits) for length in range(9) for bits in product((0, 1), repeat=length)
    )
    yield from (
        rng.choices(range(rng.randint(1, 4)), k=rng.randint(9, 120)) for _ in range(300)
    )
    for _ in range(100):
        blocks = [
            rng.choices(range(3), k=rng.randint(1, 6)) * rng.randint(1, 5)
            for _ in range(4)
        ]
        yield sum(rng.choices(blocks, k=5), []) * rng.randint(1, 3)
    yield from (
        fibonacci_word(1000),
        [n.bit_count() % 2 for n in range(1024)],
        [7] * 500 + [8] + [7] * 500,
    )


def test_suffix_array_and_lcp_match_naive_sort():
    for sequence in generate_sequences():
        symbols = [-1, *sequence, -2]
        index, suffixes = SuffixArray.of(np.array(symbols)), sorted(
            symbols[i:] for i in range(len(symbols))
        )
        assert index.starts.tolist() == [
            len(symbols) - len(suffix) for suffix in suffixes
        ]
        assert index.lcp.tolist() == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        ]


@pytest.mark.parametrize("step_values", [16, suffix_array.STEP_VALUES])
def test_find_runs_matches_brute_force_on_small_alphabets(monkeypatch, step_values):
    for module in (suffix_array, periodic_runs):
        monkeypatch.setattr(module, "STEP_VALUES", step_values)
    for sequence in generate_sequences():
        symbols = [-1, *sequence, -2]
        assert list(zip(*find_runs(np.array(symbols)))) == brute_force_periodic_runs(
            symbols, 2
        ), sequence


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    rows = [(1, " Né\n a  b\ta b a b a\n\nend\n"), (2, "a A a A"), (3, "x y z x y")]
    expected = [
        (1, [{"start": 1, "length": 7, "period": 2}], 9, 5, " Né\n a  b\n\nend\n"),
        (2, [{"start": 0, "length": 4, "period": 2}], 4, 2, "a A"),
        (3, [], 5, 0, "x y z x y"),
    ]
    assert_rows(PeriodicRuns(min_words=4).collapse(documents(spark, rows)), expected)


def test_collapse_handles_edge_cases_and_repetitive_texts_without_shuffle(spark):
    sequence_texts = [
        " ".join(("la", "La", "lä", "😀")[n % 4] for n in sequence)
        for sequence in list(generate_sequences())[-150:]
    ]
    repetitive_texts = [
        f"{generate_text(n, n)} {(generate_text(50 + n, n) + ' ') * (1 + n % 4)}{generate_text(n, 3)}"
        for n in range(1, 40)
    ]
    rows = [*enumerate(sequence_texts + repetitive_texts), *make_edge_case_rows()]
    result_df = PeriodicRuns().collapse(documents(spark, rows))
    for (doc_id, text), row in zip(rows, result_df.collect(), strict=True):
        words = re.findall(WORD_PATTERN, text or "")
        runs = brute_force_periodic_runs(words, 12)
        dropped_positions = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        assert row[:4] == (doc_id, runs, len(words), len(dropped_positions))
        assert re.findall(WORD_PATTERN, row.text or "") == [
            word for i, word in enumerate(words) if i not in dropped_positions
        ]
        assert runs or row.text == text
    assert "Exchange" not in get_executed_plan(result_df)


def test_very_long_runs_avoid_quadratic_time(spark):
    period_text = " ".join(
        word for word, _ in groupby(generate_text(1, 100_000).split())
    )
    rows = [(1, "a " * 400_000), (2, f"{period_text} {period_text} {period_text}")]
    result_df = PeriodicRuns().collapse(documents(spark, rows))
    assert_rows(
        result_df.selectExpr("doc_id", "size(runs)", "text"),
        [(1, 1, "a "), (2, 1, period_text)],
    )


def test_empty_table_and_all_null_texts(spark):
    assert PeriodicRuns().collapse(documents(spark, [])).collect() == []
    assert_rows(
        PeriodicRuns().collapse(documents(spark, [(None, None)])),
        [(None, [], 0, 0, None)],
    )
