"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm.xxh64 import sliding_uint64, xxh64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
SLICE_BYTES = 2**18

# Lookup tables of word bytes: everything except ASCII whitespace, or only ASCII alphanumerics and non-ASCII bytes.
IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
IS_ALPHANUMERIC = np.array(
    [byte >= 128 or bytes([byte]).isalnum() for byte in range(256)]
)

_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class WordRuns(NamedTuple):
    """Spans of consecutive words. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    first: np.ndarray
    length: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in ``data``, a buffer of UTF-8 texts with a space before and after each.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_bytes: np.ndarray = IS_NON_WHITESPACE,
        lower: bool = True,
    ) -> Self:
        """Tokenize texts into words. ``lower`` lowercases ASCII only. A null text has no words."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        joined = b" ".join([b"", *encoded, b""])
        data = joined.lower() if lower else joined
        bounds = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = np.frombuffer(data.translate(word_bytes.tobytes()), bool)
        starts, ends = np.ascontiguousarray(
            1 + np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        return cls(
            np.frombuffer(data, np.uint8),
            bounds[:-1],
            starts,
            ends,
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def single_spaced(self) -> Self:
        """Return a copy with exactly one space between adjacent words."""
        lengths = self.ends - self.starts
        bounds = 1 + lengths_to_offsets(lengths + 1)
        data = self.data[np.append(0, ranges(self.starts, lengths + 1))]
        data[bounds - 1] = SPACE
        return Words(
            data, bounds[self.offsets[:-1]], bounds[:-1], bounds[1:] - 1, self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        head = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = windows[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        hashes = mix64(mix64(mix64(head) + lengths.view(np.uint64)) ^ tail)
        long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        hashes[long_indices] = xxh64(
            self.data, self.starts[long_indices], self.ends[long_indices]
        )
        return hashes

    def shingles(self, size: int) -> WordRuns:
        """Return all shingles of ``size`` words. A shorter text yields one shingle, or none if it has no words."""
        counts = self.counts
        n_shingles = np.where(counts >= size, counts - size + 1, counts > 0)
        return WordRuns(
            ranges(self.offsets[:-1], n_shingles),
            np.repeat(np.minimum(counts, size), n_shingles),
            lengths_to_offsets(n_shingles),
        )

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_starts = self.text_starts - np.searchsorted(
            continuations, self.text_starts
        )
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - char_starts[text_indices]
        )


def iter_batch_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``n_bytes`` to keep intermediate arrays small."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    bounds = run_offsets(byte_offsets // n_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def iter_text_chunks(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``iter_batch_slices``, but also split long texts at whitespace. Yields ``(text indices, chunks)``."""
    chunk_pattern = re.compile(rb".{1,%d}\S*" % n_bytes, re.DOTALL)
    return _chunk_texts(texts, chunk_pattern.findall, n_bytes)


def overlapping_stretches(
    texts: pa.Array, shingle_size: int, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``iter_text_chunks``, but overlap the chunks so that together they have exactly their text's shingles."""
    chunk_pattern = re.compile(
        rb"\s*+.{%d}\S*+((?:\s++\S++){%d})(?=\s++\S)" % (n_bytes, shingle_size - 1),
        re.DOTALL,
    )

    def split_text(text: bytes) -> list[bytes]:
        chunks, start = [], 0
        while match := chunk_pattern.match(text, start):
            chunks.append(match[0])
            start = match.start(1)
        return [*chunks, text[start:]]

    return _chunk_texts(texts, split_text, n_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _chunk_texts(
    texts: pa.Array, split_text: Callable[[bytes], list[bytes]], n_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    chunks_per_text = [
        split_text(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, chunks_per_text)))
    chunks = pa.array(
        [chunk for text_chunks in chunks_per_text for chunk in text_chunks],
        pa.large_binary(),
    )
    return (
        (text_indices[batch_slice], chunks[batch_slice])
        for batch_slice in iter_batch_slices(chunks, n_bytes)
    )
