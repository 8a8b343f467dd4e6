"""Test Aho-Corasick decontamination against a brute-force search for every n-gram at every position."""

import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm.aho_corasick import OTHER_SYMBOL, AhoCorasickAutomaton
from caseload.llm.decontamination import Benchmark
from caseload.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
)
from tests.support.rows import assert_rows, table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCHEMA = "item_id bigint, question string, answer string, text string"
# The questions and answers are synthetic.
_BENCHMARK_ITEMS = [
    (10, generate_text(1, 30), "Forty two", "unused"),
    (9, generate_text(1, 14), None, "unused"),
    (9, generate_text(2, 12), "", "unused"),
    (None, "two three", "?!", "unused"),
    (7, "same " * 12, " ".join(generate_text(2, 12).split()[3:5]), "unused"),
]
_DOCS = [
    (
        1,
        f"{generate_text(50, 20)} {generate_text(1, 30).replace(' ', ' -- ')} {generate_text(51, 5)}",
    ),
    (2, "it ends in forty"),
    (3, "two is no FORTY\nTWO; forty two three, é forty twofold"),
    (4, generate_text(2, 9) + " x " + generate_text(2, 11)),
    (5, "unused"),
    *make_edge_case_rows(),
]


def expected_row(doc_id, text):
    matches = list(re.finditer(_WORD_PATTERN, ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, *fields, _ in _BENCHMARK_ITEMS:
        for ngram in (
            gram
            for field in fields
            for gram in make_ngrams(re.findall(_WORD_PATTERN, ascii_lower(field)), 10)
        ):
            for start in (
                i
                for i in range(len(words))
                if tuple(words[i : i + len(ngram)]) == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add("" if item_id is None else str(item_id))
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        {
            "first_word": run[0],
            "end_word": run[-1] + 1,
            "start": matches[run[0]].start(),
            "end": matches[run[-1]].end(),
        }
        for run in runs
    ]
    return doc_id, len(words), len(hit_positions), sorted(item_ids), spans


@pytest.mark.parametrize("automaton_bytes", [2**19, 200])
def test_contamination_reports_hit_counts_item_ids_and_spans(spark, automaton_bytes):
    benchmark = Benchmark(
        table(spark, _SCHEMA, *_BENCHMARK_ITEMS),
        ["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    assert_rows(
        benchmark.contamination(documents(spark, _DOCS)),
        [expected_row(*row) for row in _DOCS],
    )


def test_uncontaminated_documents_are_returned_unchanged(spark):
    docs_df = documents(spark, _DOCS)
    clean_df = Benchmark(
        table(spark, _SCHEMA, *_BENCHMARK_ITEMS), ["question", "answer"]
    ).clean_documents(docs_df)
    assert clean_df.collect() == [
        row for row in docs_df.collect() if expected_row(row.doc_id, row.text)[2] == 0
    ]


def test_benchmark_split_into_blocks_keeps_same_documents(spark, either_size):
    docs_df = documents(spark, _DOCS)
    items_df = table(spark, _SCHEMA, *_BENCHMARK_ITEMS)
    clean_df = Benchmark(
        items_df, ["question", "answer"], automaton_bytes=120
    ).clean_documents(docs_df)
    assert_rows(
        clean_df,
        [
            row
            for row in docs_df.collect()
            if expected_row(row.doc_id, row.text)[2] == 0
        ],
    )


def test_large_benchmark_is_matched_in_one_pass_without_shuffle(spark):
    # Each item has 30 synthetic words that appear in no other item.
    text_expr = "array_join(transform(sequence(1, 30), n -> concat('q', id, 'w', n)), ' ') AS text"
    items_df = spark.range(8000).selectExpr("id AS item_id", text_expr)
    passage = " ".join(f"Q7999W{n}" for n in range(5, 17))
    result_df = Benchmark(items_df).contamination(
        table(spark, "doc_id long, text string", (1, f"é {passage}"), (2, "q1w1"))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )
    assert_rows(
        result_df.select("doc_id", "n_hit", "item_ids"), [(1, 12, ["7999"]), (2, 0, [])]
    )


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(OTHER_SYMBOL, 2), max_size=40),
    st.integers(0, 8),
)
@settings(deadline=None, database=None, max_examples=200)
def test_automaton_finds_every_occurrence(patterns, symbols, repeats):
    symbols *= repeats
    patterns = patterns + [symbols[:45]] * (
        bool(symbols) and OTHER_SYMBOL not in symbols
    )
    lengths = np.array([len(pattern) for pattern in patterns], int)
    automaton = AhoCorasickAutomaton(
        np.array(sum(patterns, []), int), lengths_to_offsets(lengths)[:-1], lengths
    )
    expected = {
        (start + len(pattern), final_state)
        for pattern, final_state in zip(patterns, automaton.finals)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(symbols, int)))) == sorted(expected)
    assert len(set(automaton.finals)) == len(set(map(tuple, patterns)))


def test_empty_tables(spark):
    assert Benchmark(table(spark, _SCHEMA)).clean_documents(
        documents(spark, _DOCS)
    ).count() == len(_DOCS)
    assert (
        Benchmark(table(spark, _SCHEMA, *_BENCHMARK_ITEMS))
        .contamination(documents(spark, []))
        .collect()
        == []
    )
