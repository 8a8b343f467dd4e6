"""Detect benchmark contamination: passages from test questions and answers that appear in training documents.

The benchmark's word n-grams (windows) are compiled into an Aho-Corasick automaton, which scans each normalised text
once, without shuffling it. Normalisation lowercases A-Z and drops everything between words; words consist of
ASCII letters, digits and any non-ASCII characters. The automaton's symbols are whole words, identified by a
64-bit hash. Matches are mapped back to offsets in the original text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import named
from caseload.llm.aho_corasick import AhoCorasickAutomaton
from caseload.llm.tasks import (
    WorkerSingleton,
    select_id_and_text,
    make_text_udf,
    row_as_struct,
)
from caseload.llm.words import (
    IS_ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
    ranges,
    run_offsets,
)
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.staging import checkpoint_table, stage

_HITS_SCHEMA = """struct<n_words: bigint, item_ids: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"""
_SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_ARROW_TYPE),
    }
)

# Merges the hits of two automata for the same text, combining overlapping or adjacent spans.
_MERGE_HITS_SQL = """named_struct(
    'n_words', hits.n_words,
    'item_ids', array_sort(array_union(hits.item_ids, more.item_ids)),
    'spans', aggregate(array_sort(concat(hits.spans, more.spans)), slice(hits.spans, 1, 0), (done, span) -> CASE
        WHEN size(done) = 0 OR span.first_word > element_at(done, -1).end_word THEN array_append(done, span)
        WHEN span.end_word <= element_at(done, -1).end_word THEN done
        ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
            'first_word', element_at(done, -1).first_word, 'end_word', span.end_word,
            'start', element_at(done, -1).start, 'end', span.end))
    END))"""


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, given as a table with an ``item_id`` and ``text_columns`` such as a question and its answer.

    Each text is split into sliding windows of ``window_words`` words. A shorter text forms a single window, unless
    it has no words. Rows with the same id belong to one item, and a null id is treated as the empty string.

    Building an automaton uses up to 50 bytes of worker memory per byte of text, so a benchmark larger than
    ``automaton_bytes`` is split into blocks of that size. Each additional block takes another pass over the
    documents and materialises only its hits.
    """

    items: DataFrame
    text_columns: Sequence[str] = ("text",)
    window_words: int = 10
    automaton_bytes: int = 2**23

    def contamination(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``item_ids`` and ``spans`` for every row.

        Item ids are sorted as strings. A span is a maximal run of matched words, given as end-exclusive word and
        code point offsets into the original text. Null text has no words, long texts are never truncated, and
        duplicate rows get identical results.
        """
        return self._with_hits(select_id_and_text(docs_df)).selectExpr(
            "doc.doc_id",
            "hits.n_words",
            "aggregate(hits.spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit",
            "hits.item_ids",
            "hits.spans",
        )

    def clean_documents(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark window, unchanged."""
        return self._with_hits(docs_df).where("size(hits.spans) = 0").select("doc.*")

    def _with_hits(self, docs_df: DataFrame) -> DataFrame:
        def build_hits_column(block: pa.Table) -> Column:
            scanner = WorkerSingleton(
                docs_df.sparkSession,
                block,
                partial(_BenchmarkScanner, self.window_words),
            )
            return make_text_udf(lambda texts: scanner.get().hits(texts), _HITS_SCHEMA)(
                "doc.text"
            )

        def checkpoint_block_hits(block: pa.Table) -> DataFrame:
            non_empty_hits = F.explode(
                F.filter(
                    F.array(build_hits_column(block)),
                    lambda hits: F.size(hits["spans"]) > 0,
                )
            )
            return checkpoint_table(
                struct_df.select(content_hash, non_empty_hits.alias("more")).distinct()
            )

        struct_df = docs_df.select(row_as_struct(docs_df))
        content_hash = F.sha2("doc.text", 256).alias("content")
        blocks = self._blocks()
        first_block_hits = build_hits_column(next(blocks)).alias("hits")
        extra_hit_dfs = [checkpoint_block_hits(block) for block in blocks]
        if not extra_hit_dfs:
            return struct_df.select("doc", first_block_hits)
        hits_by_content_df = (
            reduce(type(struct_df).union, extra_hit_dfs)
            .groupBy("content")
            .agg(F.collect_list("more").alias("further"))
        )
        merged_hits_sql = f"aggregate(coalesce(further, array()), hits, (hits, more) -> {_MERGE_HITS_SQL}) AS hits"
        return lookup_join(
            struct_df.select("doc", content_hash, first_block_hits),
            hits_by_content_df,
            ["content"],
        ).selectExpr("doc", merged_hits_sql)

    def _blocks(self) -> Iterator[pa.Table]:
        texts = F.explode(
            F.array(*[named(name).cast("string") for name in self.text_columns])
        ).alias("text")
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias(
            "item_id"
        )
        staged_items = stage(self.items.select(item_id, texts).where("text != ''"))
        if staged_items.n_bytes <= self.automaton_bytes:
            yield staged_items.frame.toArrow()
            return
        running_bytes_scan = WindowScan(
            [], ["item_id", "text"], running={"through": F.octet_length("text")}
        )
        running_bytes_df = scan_groups(
            stage(staged_items.frame.distinct()), running_bytes_scan
        )
        staged_blocks = stage(
            running_bytes_df.withColumn(
                "block", F.expr(f"through DIV {self.automaton_bytes}")
            ),
            last="max(block)",
        )
        for block_id in range(staged_blocks.observed["last"] + 1):
            yield staged_blocks.frame.where(f"block = {block_id}").toArrow()


class _BenchmarkScanner:
    """Scan texts against one block of benchmark items. Window metadata is sorted by final state for binary search."""

    def __init__(self, window_words: int, items: pa.Table):
        hashes, window_starts, lengths, row_indices = _build_windows(
            items["text"].combine_chunks(), window_words
        )
        symbols, unique_hashes = pd.factorize(hashes)
        self._vocabulary = pd.Index(unique_hashes)
        self._automaton = AhoCorasickAutomaton(symbols, window_starts, lengths)
        item_ids, item_index_by_row = np.unique(
            items["item_id"].to_numpy(), return_inverse=True
        )
        order = np.argsort(self._automaton.finals)
        self._item_ids, self._finals = (
            pa.array(item_ids, pa.string()),
            self._automaton.finals[order],
        )
        self._lengths = lengths[order]
        self._items = item_index_by_row[row_indices[order]]

    def hits(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, IS_ALPHANUMERIC)
        match_ends, final_states = self._automaton.matches(
            self._vocabulary.get_indexer(words.hashes())
        )
        match_starts = (
            match_ends - self._lengths[np.searchsorted(self._finals, final_states)]
        )
        text_indices = np.searchsorted(words.offsets, match_ends) - 1
        is_within_text = match_starts >= words.offsets[text_indices]

        item_ids = self._items_per_text(
            len(texts), text_indices[is_within_text], final_states[is_within_text]
        )
        spans = _merge_match_spans(
            words,
            match_starts[is_within_text],
            match_ends[is_within_text],
            text_indices[is_within_text],
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), item_ids, spans], type=_HITS_ARROW_TYPE
        )

    def _items_per_text(
        self, n_texts: int, text_indices: np.ndarray, final_states: np.ndarray
    ) -> pa.Array:
        """Return the distinct item ids matched by each text.

        Texts are processed one at a time to limit memory use, since a window may belong to many items.
        """
        counts = np.zeros(n_texts, np.int64)
        matched_items = [self._items[:0]]
        for start, end in pairwise(run_offsets(text_indices)):
            unique_states = np.unique(final_states[start:end])
            lower_bounds, upper_bounds = (
                np.searchsorted(self._finals, unique_states, side)
                for side in ("left", "right")
            )
            matched_items.append(
                np.unique(
                    self._items[ranges(lower_bounds, upper_bounds - lower_bounds)]
                )
            )
            counts[text_indices[start]] = len(matched_items[-1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32),
            self._item_ids.take(np.concatenate(matched_items)),
        )


def _build_windows(texts: pa.Array, window_words: int) -> Iterator[np.ndarray]:
    """Return all word hashes, followed by each window's start word index, length and source text index."""
    batches, n_words = [], 0
    for batch_slice in [slice(0, 0), *iter_batch_slices(texts)]:
        words = Words.of(texts[batch_slice], IS_ALPHANUMERIC)
        starts, lengths, offsets = words.shingles(window_words)
        windows = (
            n_words + starts,
            lengths,
            batch_slice.start + offsets_to_segment_ids(offsets),
        )
        batches.append(
            (words.hashes(), *(column.astype(np.int32) for column in windows))
        )
        n_words += len(words.starts)
    return map(np.concatenate, zip(*batches))


def _merge_match_spans(
    words: Words,
    match_starts: np.ndarray,
    match_ends: np.ndarray,
    text_indices: np.ndarray,
) -> pa.Array:
    """Merge each text's overlapping or adjacent matches into spans with word and code point offsets.

    Matches must be sorted by end position.
    """
    suffix_min_starts = np.minimum.accumulate(match_starts[::-1])[::-1]
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (suffix_min_starts[1:] > match_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    span_starts = suffix_min_starts[is_boundary[:-1]]
    span_ends = match_ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[1:]]
    word_bounds = [
        span_starts - words.offsets[text_indices],
        span_ends - words.offsets[text_indices],
    ]
    code_point_bounds = [
        words.code_points(text_indices, words.starts[span_starts]),
        words.code_points(text_indices, words.ends[span_ends - 1]),
    ]
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(
            word_bounds + code_point_bounds, type=_SPAN_ARROW_TYPE
        ),
    )
