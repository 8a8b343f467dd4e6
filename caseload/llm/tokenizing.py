"""Encode texts as token ids with a pretrained tokenizer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseload.llm.tasks import WorkerSingleton
from caseload.llm.words import lengths_to_offsets, iter_batch_slices
from caseload.llm.xxh64 import xxh64

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 2**26
_SLOT_BITS = 23
_SPLIT_BATCH_SIZE = 2**22
_ENCODE_BATCH_SIZE = 2**16
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?)#$%&*"


@dataclass(frozen=True)
class TokenizerConfig:
    """A ``tokenizers`` JSON file, used without adding special tokens, and the end-of-document token id.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is
    then encoded once per worker and cached, which gives the same ids several times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False

    def on_workers(self, spark: SparkSession) -> WorkerSingleton:
        """Return a per-worker ``CachingEncoder``. The file is read on the driver, so executors don't need it."""
        tokenizer_json = Path(self.tokenizer_file).read_text(encoding="utf-8")
        return WorkerSingleton(
            spark,
            tokenizer_json,
            partial(CachingEncoder, end_id=self.end_id, by_word=self.by_word),
        )


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A word's hash selects a slot that holds its cache index. Index 0 is reserved for the empty word.
        self._words = pa.array([""])
        self._word_ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._word_encoder = _WordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Nulls are treated as empty."""
        results = []
        for batch_slice in iter_batch_slices(texts, _SPLIT_BATCH_SIZE):
            results.append(
                self._encode_piece(
                    pa.concat_arrays([texts[batch_slice]])
                    .cast(pa.string())
                    .fill_null("")
                )
            )
            # Otherwise Arrow's memory pool would retain its largest temporary buffers for the worker's lifetime.
            pa.default_memory_pool().release_unused()
        return tuple(map(np.concatenate, zip(*results)))

    def _encode_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            id_lists = self._remembered(words.flatten())
            bounds = lengths_to_offsets(words.value_lengths().to_numpy())
        else:
            id_lists = _encode_in_batches(texts, self._word_encoder.whole)
            bounds = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[bounds]
        return (
            np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Encode words through the cache. A full cache evicts its newer half, since frequent words appear early."""
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) // 2 + 1
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
            self._slots[self._slots >= n_retained] = 0
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        bounds = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
        slots = (
            xxh64(
                np.frombuffer(distinct.buffers()[2] or b"", np.uint8),
                bounds[:-1],
                bounds[1:],
            )
            >> 64 - _SLOT_BITS
        )
        cache_idx = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_idx), distinct))
        is_free = cache_idx[misses] == 0
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = distinct.take(misses)
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                _encode_in_batches(uncached_words, self._word_encoder.word),
            ]
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, uncached_words]),
            word_ids,
        )
        self._slots[slots[misses[is_free]]] = cache_idx[misses[is_free]]
        return word_ids.take(cache_idx).take(dict_encoded.indices)


class _WordEncoder:
    """Passes simple words directly to the tokenizer's model, since normalization and pre-tokenization dominate a call.

    A simple word is a run of Latin letters with optional trailing punctuation. The tokenizer is probed up front to
    find which letters don't split a word, how they are normalized, and which punctuation marks end a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = {}
        for letter in [] if any(map(str.isalpha, added_tokens)) else _LATIN_LETTERS:
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"a{letter}a") == [f"a{normalized}a"]:
                self._spelling[ord(letter)] = normalized
        self._letters = frozenset(map(chr, self._spelling))
        punctuation = (
            char for char in _TRAILING_PUNCTUATION if char not in "".join(added_tokens)
        )
        self._marks = "".join(
            char
            for char in punctuation
            if self._pieces(f"a{char}") == ["a", *self._pieces(char)]
        )
        self._of_marks = lru_cache(self.whole)

    def whole(self, text: str) -> list[int]:
        """Encode any text with the full tokenizer pipeline."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def word(self, word: str) -> list[int]:
        """Encode a text that contains no whitespace, using the fast path for simple words."""
        letters = word.rstrip(self._marks)
        if not letters or not self._letters.issuperset(letters):
            return self.whole(word)
        tokens = self._tokenize(letters.translate(self._spelling))
        return [token.id for token in tokens] + self._of_marks(word[len(letters) :])

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> pa.ListArray:
    batches = (
        map(encode, texts[span].to_numpy(zero_copy_only=False))
        for span in iter_batch_slices(texts, _ENCODE_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array([], _TOKEN_IDS_TYPE),
            *(pa.array(batch, _TOKEN_IDS_TYPE) for batch in batches),
        ]
    )
