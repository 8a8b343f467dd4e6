"""Wavelet matrix (Claude et al., 2015): a succinct, self-indexing representation of an integer sequence.

There is one bit plane per bit of the values, most significant first. After each plane the values are stably
partitioned by that bit, zeros before ones. Tracing this permutation with rank and select answers access, count
and locate queries in one step per plane, without decoding the sequence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the cumulative popcount before each block and after the last."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Pack a boolean array, with at least one bit of padding so that rank is defined at the end position."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            np.append(
                0, np.bitwise_count(blocks).sum(axis=1, dtype=np.int64).cumsum()
            ).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, buffer: bytes) -> Self:
        """Deserialize the output of ``to_bytes`` without copying."""
        n_words = (len(buffer) - 4) // (8 * _BLOCK_WORDS + 4) * _BLOCK_WORDS
        blocks = np.frombuffer(buffer, "<u8", n_words).reshape(-1, _BLOCK_WORDS)
        return cls(blocks, np.frombuffer(buffer, "<u4", offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        """Serialize the blocks followed by their 32-bit cumulative counts, all little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    def unpacked(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        n_prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_bits = np.where(
            n_prefix_bits > 0, self.blocks[block_idx] << (64 - n_prefix_bits) % 64, 0
        )
        return self.ones_before[block_idx] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones = self.ones_before.astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        remaining = ranks - block_ranks[block_idx]
        rows = np.arange(len(ranks))
        cum_counts = np.bitwise_count(words).cumsum(axis=1, dtype=np.int64)
        word_idx = (cum_counts <= remaining[:, None]).sum(axis=1)
        remaining -= cum_counts[rows, word_idx] - np.bitwise_count(
            words[rows, word_idx]
        )
        bits = np.unpackbits(
            words[rows, word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            _BLOCK_BITS * block_idx
            + 64 * word_idx
            + (bits.cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A wavelet matrix over a sequence of fewer than 2^32 unsigned integers."""

    length: int
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Build the matrix with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values, planes = values.astype(np.min_scalar_type(max_value)), []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            batches = [
                slice(offset, offset + _BATCH_SIZE)
                for offset in range(0, len(values) + 1, _BATCH_SIZE)
            ]
            selections = (
                (values[batch], mask[batch].nonzero()[0])
                for mask in (~bits, bits)
                for batch in batches
            )
            values = (
                np.concatenate(
                    [chunk.take(indices, mode="wrap") for chunk, indices in selections]
                )
                if shift
                else values
            )
        return cls(len(values), tuple(planes))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.length)
            restored = np.empty_like(values)
            cursor = 0
            values[self._n_zeros(plane) :] |= 1 << shift
            for mask in (~bits, bits):
                for offset in range(0, self.length, _BATCH_SIZE):
                    indices = np.flatnonzero(mask[offset : offset + _BATCH_SIZE])
                    restored[offset:][indices] = values[cursor : cursor + len(indices)]
                    cursor += len(indices)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ones = plane.rank(positions)
            bits = plane.rank(positions + 1) - ones
            values = 2 * values + bits
            positions = np.where(bits, self._n_zeros(plane) + ones, positions - ones)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a value in ``[start, end)``, by default in the whole sequence."""
        return len(
            self._final_places(value, start, self.length if end is None else end)
        )

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        final_range = self._final_places(value, 0, self.length)
        results = []
        for offset in range(final_range.start, final_range.stop + 1, _BATCH_SIZE):
            positions = np.arange(offset, min(offset + _BATCH_SIZE, final_range.stop))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                positions = plane.select(bit, positions - bit * self._n_zeros(plane))
            results.append(positions)
        return np.concatenate(results)

    def _final_places(self, value: int, start: int, end: int) -> range:
        """Map the occurrences of a value in ``[start, end)`` to their index range after the last permutation."""
        if not 0 <= value < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(bounds)
            bounds = (
                self._n_zeros(plane) + ones if value >> shift & 1 else bounds - ones
            )
        return range(*bounds)

    def _n_zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before[-1])
