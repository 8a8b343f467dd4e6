"""Test word tokenization and hashing against plain Python references on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm.words import (
    WORD_PATTERN,
    Words,
    offsets_to_segment_ids,
    iter_batch_slices,
)
from caseload.llm.xxh64 import xxh64
from tests.llm.corpus import tokenize_words

_TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \t\n\x0b\x00é😀\u00a0", max_size=40), max_size=6
)


def test_xxh64_matches_xxhash_library_across_lengths():
    data = np.random.default_rng(1).integers(256, size=200, dtype=np.uint8)
    lengths = np.arange(70)
    expected = [
        xxhash.xxh64_intdigest(data[length : 2 * length].tobytes(), 42)
        for length in lengths
    ]
    assert xxh64(data, lengths, 2 * lengths).tolist() == expected


@given(_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_hashes_and_offsets(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.single_spaced().data.tobytes().decode() == " ".join(
        ["", *expected, ""]
    )
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    expected_starts = [
        match.start()
        for text in texts
        for match in re.finditer(WORD_PATTERN, text or "")
    ]
    assert (
        words.code_points(offsets_to_segment_ids(words.offsets), words.starts).tolist()
        == expected_starts
    )


@given(_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_slices_cover_entire_batch(texts):
    assert [
        text
        for batch_slice in iter_batch_slices(pa.array(texts, pa.string()), 10)
        for text in texts[batch_slice]
    ] == texts
