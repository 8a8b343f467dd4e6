"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

Implements one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
keeping only the lowest bits of each bin (b-bit MinHash; Li and König, 2010). Each shingle is hashed once
regardless of the number of bins, and no shuffle is required.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.llm.tasks import make_text_udf
from caseload.llm.words import (
    WordRuns,
    Words,
    mix64,
    overlapping_stretches,
    offsets_to_segment_ids,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash fingerprints of ``n_bins`` values of ``bits`` bits each, packed into 64-bit integers.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts without words share one fingerprint, so their mutual similarity is 1.
    Identical texts have identical fingerprints. Very long texts are hashed in chunks, with the same result.
    """

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.n_bins * self.bits % 64:
            raise ValueError(
                "A bin keeps 1, 2, 4, 8 or 16 bits, and all bins together a multiple of 64."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text column as an array of longs."""
        return make_text_udf(self._packed, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints, corrected for random bin collisions."""
        n_mismatches = F.aggregate(
            F.zip_with(left, right, self._differing_bins),
            F.lit(0),
            lambda acc, n: acc + n,
        )
        return F.greatest(
            1 - n_mismatches / (self.n_bins * (1 - 2.0**-self.bits)), F.lit(0.0)
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum shingle hash per text and bin, filling empty bins from non-empty ones."""
        min_hashes = np.full((len(texts), self.n_bins), _EMPTY_BIN)
        has_words = np.zeros(len(texts), bool)
        for text_indices, chunks in overlapping_stretches(texts, self.shingle_words):
            words = Words.of(chunks)
            shingles = words.shingles(self.shingle_words)
            hashes = _hash_shingles(words.hashes(), shingles, self.shingle_words)
            bins = ((hashes >> 32) * self.n_bins >> 32).view(np.int64)
            np.minimum.at(
                min_hashes.ravel(),
                text_indices[offsets_to_segment_ids(shingles.offsets)] * self.n_bins
                + bins,
                hashes,
            )
            has_words[text_indices[words.counts > 0]] = True
        min_hashes[~has_words] = 0
        return self._densified(min_hashes.ravel()).reshape(min_hashes.shape)

    @cached_property
    def _probes(self) -> np.ndarray:
        """Relative probe offsets, indexed by attempt and bin. Each bin has its own random probe sequence."""
        random_keys = mix64(np.arange(self.n_bins**2, dtype=np.uint64)).reshape(
            self.n_bins, self.n_bins
        )
        return np.argsort(random_keys, axis=0) - np.arange(self.n_bins)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        densified = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        for probe_offsets in self._probes:
            if not len(empty_bins):
                break
            densified[empty_bins] = candidates = min_hashes[
                empty_bins + probe_offsets[empty_bins % self.n_bins]
            ]
            empty_bins = empty_bins[candidates == _EMPTY_BIN]
        return densified

    def _packed(self, texts: pa.Array) -> pa.Array:
        # Mix in the bin index so that collisions stay independent across bins densified with the same value.
        low_bits = mix64(
            self.signatures(texts) + np.arange(self.n_bins, dtype=np.uint64)
        ) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        offsets = np.arange(
            0, len(packed) + 1, self.n_bins // len(shifts), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, packed.view(np.int64))

    def _differing_bins(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        for power in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, 2**power))
        low_bit_mask = int(np.uint64(_EMPTY_BIN // (2**self.bits - 1)).view(np.int64))
        return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask).cast("long")))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(
        F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), ""
    )


def _hash_shingles(
    word_hashes: np.ndarray, shingles: WordRuns, size: int
) -> np.ndarray:
    hashes = shingles.length.astype(np.uint64)
    last_index = shingles.first + shingles.length - 1
    for offset in range(size):
        hashes = mix64(
            hashes ^ word_hashes[np.minimum(shingles.first + offset, last_index)]
        )
    return hashes
