"""Sorted n-gram tables, compressed to a few bytes per entry, and Katz backoff estimates built on them."""

import io
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np
import zstandard

from caseload.llm.vocabulary import FrequencySpectrum, search_sorted_keys
from caseload.llm.words import offsets_to_segment_ids, run_offsets

# A key packs a word id into its low bits and an id that is unique within the shard into its high bits.
WORD_BITS = 38
WORD_MASK = 2**WORD_BITS - 1
SHARD_BITS = 63 - WORD_BITS
MAX_DISCOUNTED_COUNT = 5

_MERGE_BATCH_SIZE = 2**20


class NGramTable(NamedTuple):
    """A table of n-grams and their values. Both ``contexts`` and ``keys`` are sorted.

    A context packs its last word and the preceding word (0 for a bigram). A key packs an index into ``contexts`` and
    the word that follows that context.
    """

    contexts: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, values: np.ndarray) -> Self:
        """Build a sorted table from n-gram occurrences, keeping duplicates."""
        unique_contexts, context_ids = np.unique(contexts, return_inverse=True)
        keys = context_ids << WORD_BITS | words
        order = np.argsort(keys)
        return cls(unique_contexts, keys[order], values[order])

    @classmethod
    def total(cls, batches: Iterable[Sequence[np.ndarray]]) -> Self:
        """Sum one or more batches of (contexts, words, counts), using little more memory than the result."""
        buffered, n_pending = [], 0
        for batch in batches:
            if n_pending > _MERGE_BATCH_SIZE:
                buffered = [cls._merged(buffered).columns()]
                n_pending = 0
            buffered.append(batch)
            n_pending += len(batch[0])
        return cls._merged(buffered)

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        """Deserialize a table written by ``pack``."""
        *deltas, values = unpack_arrays(packed)
        return cls(
            _delta_decode_keys(*deltas[:2]), _delta_decode_keys(*deltas[2:]), values
        )

    def pack(self) -> bytes:
        """Serialize the table to bytes, delta-encoding the contexts and keys."""
        return pack_arrays(
            *_delta_encode_keys(self.contexts),
            *_delta_encode_keys(self.keys),
            self.values,
        )

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context, word and value of each entry."""
        return self.contexts[self.keys >> WORD_BITS], self.keys & WORD_MASK, self.values

    def summed(self) -> Self:
        """Sum the values of duplicate n-grams, leaving one entry per n-gram."""
        group_starts = run_offsets(self.keys)[:-1]
        return self._replace(
            keys=self.keys[group_starts],
            values=np.add.reduceat(self.values, group_starts),
        )

    @classmethod
    def _merged(cls, batches: Sequence[Sequence[np.ndarray]]) -> Self:
        return cls.of(*map(np.concatenate, zip(*batches))).summed()


def good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Compute the discount ratios, indexed by count, from the number of n-grams that occur one to six times.

    The last entry covers counts above five, which are not discounted. If the corpus is so small or so heavily
    duplicated that Katz's formula falls outside (0, 1), an absolute discount of 0.5 is used instead.
    """
    n = np.asarray(count_of_counts, float)
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_term = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[0]
        ratios = ((counts + 1) * n[1:] / (counts * n[:-1]) - cutoff_term) / (
            1 - cutoff_term
        )
    is_valid = (cutoff_term < 1) & (ratios > 0) & (ratios < 1)
    return np.concatenate([[1], np.where(is_valid, ratios, 1 - 0.5 / counts), [1]])


class Unigrams:
    """The lowest-order model. The mass left over from discounting is the probability of an out-of-vocabulary word."""

    def __init__(self, spectrum: FrequencySpectrum):
        counts = spectrum.counts
        n_words = spectrum.n_words
        self._spectrum = spectrum
        self._discounts = good_turing_discounts(
            [n_words[counts == r].sum() for r in range(1, MAX_DISCOUNTED_COUNT + 2)]
        )
        leftover = n_words @ (counts - _apply_discounts(counts, self._discounts))
        self._total, self._freed = (
            (spectrum.n_tokens, leftover) if leftover else (spectrum.n_tokens + 1, 1)
        )

    def probability(
        self, _contexts: np.ndarray | None, words: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each word, ignoring its context."""
        counts, _ = self._spectrum.locate(words)
        return (
            np.where(counts > 0, _apply_discounts(counts, self._discounts), self._freed)
            / self._total
        )


class Backoff:
    """One order of a Katz backoff model, covering the contexts of a single shard.

    A context's backoff weight distributes the mass left over from discounting across its unseen words, in proportion
    to the lower-order model, so its probabilities sum to 1. If no mass is left over, the context's count is increased
    by one. Backoff weights are computed unless serialized ``weights`` are provided.
    """

    def __init__(
        self,
        grams: NGramTable,
        discounts: np.ndarray,
        lower: "Backoff | Unigrams",
        weights: bytes | None = None,
    ):
        self._grams, self._lower = grams, lower
        context_ids = grams.keys >> WORD_BITS
        discounted_counts = _apply_discounts(grams.values, discounts)
        leftover = np.bincount(context_ids, grams.values - discounted_counts)
        totals = np.bincount(context_ids, grams.values) + (leftover == 0)
        self._seen = discounted_counts / totals[context_ids]
        if weights is None:
            lower_seen_mass = np.bincount(
                context_ids, self._below(*grams.columns()[:2])
            )
            self._weights = (
                np.where(leftover > 0, leftover, 1)
                / totals
                / np.maximum(1 - lower_seen_mass, np.finfo(float).eps)
            )
        else:
            unique_weights, weight_ids = unpack_arrays(weights)
            self._weights = unique_weights.view(float)[weight_ids]

    def packed_weights(self) -> bytes:
        """Serialize the backoff weights losslessly.

        They are dictionary-encoded because most contexts are rare and share their weight with many others.
        """
        return pack_arrays(
            *np.unique(self._weights.view(np.int64), return_inverse=True)
        )

    def probability(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, backing off to the lower order for unseen n-grams."""
        has_context, context_ids = search_sorted_keys(contexts, self._grams.contexts)
        is_seen = has_context.copy()
        probs = np.ones(len(words))
        is_seen[has_context], entry_ids = search_sorted_keys(
            context_ids << WORD_BITS | words[has_context], self._grams.keys
        )
        probs[has_context] = self._weights[context_ids]
        probs[is_seen] = self._seen[entry_ids]
        probs[~is_seen] *= self._below(contexts[~is_seen], words[~is_seen])
        return probs

    def _below(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._lower.probability(contexts & ~WORD_MASK, words)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress non-negative int64 arrays. Each byte plane gets its own zstd frame because their distributions differ."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = bytearray()
    for values in arrays:
        width = (int(values.max(initial=1)).bit_length() + 7) // 8
        packed.append(width)
        for plane in (
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            frame = compressor.compress(plane.tobytes())
            packed += len(frame).to_bytes(4) + frame
    return bytes(packed)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress arrays written by ``pack_arrays``."""
    decompressor = zstandard.ZstdDecompressor()
    stream = io.BytesIO(packed)
    arrays = []
    while width := stream.read(1):
        planes = [
            decompressor.decompress(stream.read(int.from_bytes(stream.read(4))))
            for _ in range(width[0])
        ]
        values = np.zeros((len(planes[0]), 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = np.frombuffer(plane, np.uint8)
        arrays.append(values.view("<i8").ravel())
    return arrays


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _delta_encode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode the high bits and word ids of sorted keys. Word deltas restart whenever the high bits change."""
    high_deltas = np.diff(keys >> WORD_BITS, prepend=0)
    words = keys & WORD_MASK
    return high_deltas, np.where(high_deltas > 0, words, np.diff(words, prepend=0))


def _delta_decode_keys(high_deltas: np.ndarray, word_deltas: np.ndarray) -> np.ndarray:
    high_bits = np.cumsum(high_deltas)
    word_sums = np.cumsum(word_deltas)
    offsets = run_offsets(high_bits)
    return (
        high_bits << WORD_BITS
        | word_sums
        - (word_sums - word_deltas)[offsets[:-1]][offsets_to_segment_ids(offsets)]
    )
