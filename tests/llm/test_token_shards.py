"""Test the wavelet matrix against a plain array, and token shards against direct tokenizer output."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseload.llm import tokenizing
from caseload.llm.token_shards import Shard, TokenShards
from caseload.llm.tokenizing import CachingEncoder, TokenizerConfig
from caseload.llm.wavelet import BitPlane, WaveletMatrix
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.rows import assert_rows

_TEXT_FRAGMENTS = [
    "a",
    "Σ",
    "İ",
    "'s",
    "'",
    "7",
    "!",
    " ",
    "\n",
    "\x1f",
    "\u00a0",
    "\u0301",
    "😀",
    "<|endoftext|>",
]
_TEXT_FRAGMENTS += ["É", "ß", "ǅ", "ª", ".", ",", "$$"]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("length", "limit"), [(0, 1), (1, 1), (512, 2), (1500, 70_000), (100_000, 3)]
)
def test_wavelet_matrix_access_count_and_occurrences(length, limit):
    values = np.random.default_rng(length).integers(limit, size=length)
    original_matrix = WaveletMatrix.of(values)
    matrix = WaveletMatrix(
        length,
        tuple(
            BitPlane.from_bytes(plane.to_bytes()) for plane in original_matrix.planes
        ),
    )
    assert np.array_equal(matrix.values(), values) and np.array_equal(
        matrix.access(np.arange(length)), values
    )
    for value in (*values[:5].tolist(), 0, 1, -1, 2**20):
        assert np.array_equal(
            matrix.occurrences(value), np.flatnonzero(values == value)
        )
        assert matrix.count(value) == np.sum(values == value)
        assert matrix.count(value, length // 3, length // 2) == np.sum(
            values[length // 3 : length // 2] == value
        )


def test_per_word_encoding_matches_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = CachingEncoder(Path(tokenizer_file()).read_text(), 2, True)

    @given(
        st.lists(st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=1)
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_and_search(spark, tmp_path, name, by_word):
    rows = [(-n, generate_text(n, 5 * n)) for n in range(60)] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    shards = TokenShards.write(
        documents(spark, rows),
        str(tmp_path),
        TokenizerConfig(tokenizer_file(name), 2, by_word),
        9000,
    )

    stored_rows = shards.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(ids) for _, ids in actual]
    ).tolist()

    tokens = [
        (doc_id, offset, token)
        for doc_id, ids in actual
        for offset, token in enumerate(ids)
    ]
    shard_files = sorted(tmp_path.glob("shards/*.parquet"))
    stored_tokens = np.concatenate(
        [Shard.open(str(file)).tokens.values() for file in shard_files]
    )
    assert len(shard_files) > 3 and stored_tokens.tolist() == [
        token for *_, token in tokens
    ]
    query_token = tokens[7][2]
    expected_occurrences = [
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(tokens)
        if token == query_token
    ]
    assert_rows(shards.occurrences(query_token), expected_occurrences)
    assert_rows(
        shards.counts([query_token, 99_999]),
        [(query_token, len(expected_occurrences)), (99_999, 0)],
    )


def test_empty_table(spark, tmp_path):
    shards = TokenShards.write(
        documents(spark, []), str(tmp_path), TokenizerConfig(tokenizer_file(), 2)
    )
    assert shards.documents().collect() == []
