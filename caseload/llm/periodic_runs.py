"""Detect and collapse periodic repetition in text, such as the output of looping generators and broken web pages.

Detection uses the branching tandem repeat test (Stoye and Gusfield, 2002) on an enhanced suffix array. A square (the
same word sequence twice in a row) is branching if it cannot be shifted to the right. Its halves then start two suffixes
in different children of the LCP interval whose depth equals the period, so it is enough to check one period before and
after each suffix on the smaller side. Every run ends in such a square, and rotating it left finds the start of the run.

Each task indexes a few hundred kilobytes of text at a time within its own partition, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseload.llm.suffix_array import STEP_VALUES, SuffixArray, common_extension_lengths
from caseload.llm.tasks import select_id_and_text, make_text_udf
from caseload.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>,
    n_words: bigint, n_dropped: bigint, collapsed: string>"""


@dataclass(frozen=True)
class PeriodicRuns:
    """Collapses runs: maximal spans of at least ``min_words`` words that contain their smallest period at least twice.

    Words are delimited by ASCII whitespace and compared exactly. Runs may overlap or be nested.
    """

    min_words: int = 12

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``runs``, ``n_words``, ``n_dropped`` and the collapsed ``text`` for each row.

        Each run has a zero-based ``start`` word index, and a ``length`` and ``period`` in words. Runs are sorted by
        start, then period. A word is dropped, along with the whitespace before it, if it falls after the first period
        of any run that contains it. Texts without runs, including null and empty ones, are returned unchanged.

        Rows are processed independently, so duplicates get identical results and empty input produces empty output.
        A period can span half a text, so even very long texts are indexed whole, at about 200 bytes of memory per word.
        """
        result_df = select_id_and_text(docs).withColumn(
            "found", make_text_udf(self._findings, _RESULT_SCHEMA)("text")
        )
        stat_cols = ("found.runs", "found.n_words", "found.n_dropped")
        return result_df.selectExpr(
            "doc_id", *stat_cols, "coalesce(found.collapsed, text) AS text"
        )

    def _findings(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, lower=False)
        symbols, text_offsets = _to_symbol_sequence(words)
        runs = find_runs(symbols)
        position, length, period = runs[:, runs[1] >= self.min_words]
        text_ids = np.searchsorted(text_offsets, position, "right") - 1
        start = position - text_offsets[text_ids]

        first_word = words.offsets[text_ids] + start
        n_words = len(words.starts)
        drop_starts, drop_ends = (
            np.bincount(first_word + offset, minlength=n_words + 1)
            for offset in (period, length)
        )
        is_dropped = np.cumsum(drop_starts - drop_ends)[:-1] > 0
        n_dropped = np.diff(lengths_to_offsets(is_dropped)[words.offsets])

        run_structs = pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)
        columns = {
            "runs": pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32),
                run_structs,
            ),
            "n_words": words.counts,
            "n_dropped": n_dropped,
            "collapsed": _drop_words(words, is_dropped),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Find all runs and return an array whose rows are start, length and period, sorted by start, then period.

    The first and last symbols must be unique sentinels.
    """
    end, period = np.hstack(
        [np.empty((2, 0), np.int64), *_find_branching_squares(SuffixArray.of(symbols))]
    )
    order = np.lexsort((period, end))
    end, period = end[order], period[order]

    # The squares ending a run have periods q, 2q, 3q, ... By the Fine-Wilf theorem, a square belongs to the same run
    # as the next shorter square with the same end if and only if the difference of their periods divides its period.
    is_multiple = np.zeros(len(end), bool)
    same_end = 1 + np.flatnonzero(end[1:] == end[:-1])
    is_multiple[same_end] = (
        period[same_end] % (period[same_end] - period[same_end - 1]) == 0
    )
    end = end[~is_multiple]
    period = period[~is_multiple]

    length = 2 * period + common_extension_lengths(
        symbols, end - 2 * period - 1, end - period - 1, step=-1
    )
    return np.stack([end - length, length, period])[
        :, np.lexsort((period, end - length))
    ]


def _find_branching_squares(index: SuffixArray) -> Iterator[np.ndarray]:
    """Yield the end positions and periods of the squares whose next symbol breaks the period."""
    for depth, first, middle, end in index.branchings():
        is_left_smaller = middle - first < end - middle
        smaller_start, larger_start = np.where(
            is_left_smaller, (first, middle), (middle, first)
        )
        n_smaller = np.minimum(middle - first, end - middle)
        n_larger = end - first - n_smaller
        batch_bounds = run_offsets(np.cumsum(n_smaller) // STEP_VALUES)
        for batch in map(slice, batch_bounds[:-1], batch_bounds[1:]):
            suffix = index.starts[
                ranges(smaller_start[batch], n_smaller[batch])
            ].astype(np.int64)
            period, min_rank, count = (
                np.repeat(values[batch], n_smaller[batch])
                for values in (depth, larger_start, n_larger)
            )
            for candidate in (suffix - period, suffix + period):
                rank = index.ranks.take(candidate, mode="clip")
                matches = np.flatnonzero((min_rank <= rank) & (rank < min_rank + count))
                yield np.stack(
                    [
                        np.maximum(suffix[matches], candidate[matches])
                        + period[matches],
                        period[matches],
                    ]
                )


def _to_symbol_sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all texts, delimited by unique sentinels, and return the symbols and each text's start offset.

    Equal words share a symbol only within the same text, so no LCP interval spans two texts.
    """
    text_ids = offsets_to_segment_ids(words.offsets)
    n_texts = len(words.text_starts)
    bounds = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    codes = words_and_gaps[::2].dictionary_encode().indices.to_numpy()
    symbols = -1 - np.arange(len(text_ids) + n_texts + 1)
    symbols[np.arange(len(text_ids)) + text_ids + 1] = text_ids << 32 | codes
    return symbols, words.offsets[:-1] + np.arange(n_texts) + 1


def _drop_words(words: Words, is_dropped: np.ndarray) -> pa.Array:
    """Return each text with its dropped words removed, or null if none are dropped. The first word is never dropped."""
    drop_starts, drop_ends = (
        np.flatnonzero(np.diff(is_dropped, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    drop_ranges = np.column_stack(
        [words.ends[drop_starts - 1], words.ends[drop_ends - 1]]
    )
    text_ends = np.append(words.text_starts[1:], len(words.data)) - 1
    range_offsets = np.searchsorted(drop_starts, words.offsets)
    collapsed = [None] * len(text_ends)
    for i in np.flatnonzero(np.diff(range_offsets)):
        bounds = [
            words.text_starts[i],
            *drop_ranges[range_offsets[i] : range_offsets[i + 1]].flat,
            text_ends[i],
        ]
        collapsed[i] = b"".join(
            words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    return pa.array(collapsed, pa.binary()).view(pa.string())
