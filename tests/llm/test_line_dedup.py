"""Test line deduplication against a sequential reference implementation."""

import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseload.llm import line_dedup
from caseload.llm.line_dedup import LineDedup
from caseload.session import session_setting
from tests.llm.corpus import documents, ascii_lower, make_edge_case_rows, generate_text
from tests.support.rows import assert_rows, get_executed_plan

_SHARED_LINES = [
    "Menu",
    " menu\r",
    "\tMENU\x0b\x0c",
    "menu ",
    "Été",
    "été",
    "ÉTé",
    "İ",
    "K",
    "k",
    "",
    " \r",
    "\x00",
]


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize_line(line):
        return ascii_lower(line.strip(string.whitespace))

    occurrences_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_key[normalize_line(line)].append((row, position))
    frequent_keys = {
        key
        for key, occurrences in occurrences_by_key.items()
        if key and len({row for row, _ in occurrences}) >= min_documents
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        exempt_flags = [
            keep_first and occurrences_by_key[normalize_line(line)][0] == (row, i)
            for i, line in enumerate(lines)
        ]
        retained_lines = [
            line
            for line, is_exempt in zip(lines, exempt_flags)
            if is_exempt or normalize_line(line) not in frequent_keys
        ]
        yield row[0], len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def generate_corpus():
    rng = random.Random(12)
    line_pool = _SHARED_LINES + [
        generate_text(n, 4).replace("\n", " ") for n in range(400)
    ]
    texts = [
        "\n".join(
            rng.choices(
                line_pool, [50] * len(_SHARED_LINES) + [1] * 400, k=rng.randint(1, 70)
            )
        )
        for _ in range(150)
    ]
    mostly_unique_text = "\n".join(
        "menu" if i in (0, 63, 64, 300, 639) else f"own {i}" for i in range(1000)
    )
    return [
        *zip(rng.sample(range(-50, 500), 151), [*texts, mostly_unique_text]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (10, False), (4, True)]
)
def test_deduplicate_matches_sequential_reference(
    spark, either_size, min_documents, keep_first
):
    rows = generate_corpus()
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("hash", "keep", "lines", "position")}
    )
    result_df = LineDedup(min_documents, keep_first).deduplicate(docs_df)
    assert_rows(result_df, list(reference_line_dedup(rows, min_documents, keep_first)))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    rows = [(1, "a\na\na\nb"), (1, "a\na\na\nb"), (2, "a\nb"), (3, "b\n")]
    result_df = LineDedup(3, keep_first=False).deduplicate(documents(spark, rows))
    assert_rows(
        result_df,
        [(1, 4, 1, "a\na\na"), (1, 4, 1, "a\na\na"), (2, 2, 1, "a"), (3, 2, 1, "")],
    )


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [str(i) for i in range(200_000)]
    lines[65] = lines[67] = lines[64 * 3000 + 63] = "0"
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, "unique")])
    expected_bitmap = [(1, 1, ~0b1010), (3000, 2998, 2**63 - 1)]
    assert LineDedup().keep_bitmaps(docs_df).select("doc.doc_id", "keep").collect() == [
        (1, expected_bitmap)
    ]
    assert_rows(
        LineDedup().deduplicate(docs_df),
        [(1, 200_000, 3, "\n".join(dict.fromkeys(lines))), (2, 1, 0, "unique")],
    )


def test_line_in_every_document_does_not_skew_range_partitions(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", r"concat('Accept cookies\n', id) AS text"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        line_stats_df = line_dedup._compute_sorted_line_stats(
            line_dedup._hash_lines(docs_df)
        )
        partition_sizes = Counter(
            row[0]
            for row in line_stats_df.select(
                F.spark_partition_id(), "is_first"
            ).collect()
        ).values()
        assert get_executed_plan(line_stats_df).count(
            "Exchange rangepartitioning"
        ) == 1 and "hashpartitioning" not in get_executed_plan(line_stats_df)
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1.5 * 40_000 / 8
    assert_rows(
        LineDedup().deduplicate(docs_df).filter("n_dropped != 1"),
        [(0, 2, 0, "Accept cookies\n0")],
    )


def test_empty_table(spark):
    assert LineDedup().deduplicate(documents(spark, [])).collect() == []
