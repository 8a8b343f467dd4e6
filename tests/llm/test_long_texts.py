"""Test that fingerprinting long texts in chunks matches whole-text results and uses little memory."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm import fingerprints, simhash
from caseload.llm.words import overlapping_stretches

_TEXT_PROCESSORS = {
    "minhash": (fingerprints, fingerprints.OnePermutationMinHash().signatures),
    "simhash": (
        simhash,
        lambda texts: simhash._compute_fingerprints(4, texts).to_numpy(),
    ),
}


def _shingles(text, shingle_size):
    words = text.split()
    return [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]


@given(
    st.lists(st.none() | st.text("ab é\t\n", max_size=60), min_size=1),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_chunking_preserves_shingles(texts, shingle_size, chunk_bytes):
    actual_shingles = [[] for _ in texts]
    for text_indices, chunks in overlapping_stretches(
        pa.array(texts, pa.string()), shingle_size, chunk_bytes
    ):
        for text_index, chunk in zip(text_indices, chunks.to_pylist()):
            actual_shingles[text_index] += _shingles(chunk, shingle_size)
    assert actual_shingles == [
        _shingles((text or "").encode(), shingle_size) for text in texts
    ]


@pytest.mark.parametrize("way", _TEXT_PROCESSORS)
def test_chunked_fingerprints_match_unchunked_with_bounded_memory(way, monkeypatch):
    module, compute = _TEXT_PROCESSORS[way]
    long_text = " ".join(
        random.Random(5).choices([f"Word{number}" for number in range(999)], k=800_000)
    )
    texts = pa.array(
        ["two words", long_text, None, " " * 600_000 + "far apart" + " " * 600_000]
    )
    tracemalloc.start()
    chunked_result = compute(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    monkeypatch.setattr(
        module,
        "overlapping_stretches",
        lambda texts, _: [(np.arange(len(texts)), texts)],
    )
    assert np.array_equal(chunked_result, compute(texts)) and peak_bytes < 3 * len(
        long_text
    )


def _as_single_chunk(texts):
    return [(np.arange(len(texts)), texts)]
