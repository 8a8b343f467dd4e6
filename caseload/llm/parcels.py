"""Vectorized serialization of n-gram blocks for shuffling.

All blocks from a chunk of text are encoded together, and many blocks are decoded together. Integers are stored as
varints (seven bits per byte), so a column of blocks is a single varint stream delimited only by Arrow's offsets.
There is no per-block Python loop, and the cost per token is roughly independent of the number of target shards.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from caseload.llm.ngrams import WORD_BITS, WORD_MASK
from caseload.llm.words import lengths_to_offsets, iter_batch_slices, run_offsets

NGRAM_BLOCK_SCHEMA = "lasts binary, olders binary, words binary, numbers binary"
_VARINT_LIMITS = 2 ** np.arange(7, 63, 7)
_UNPACK_BATCH_SIZE = 2**18


class NGramBlocks(NamedTuple):
    """N-grams with one integer each. Block ``i`` holds the entries ``bounds[i]:bounds[i + 1]``, sorted by context."""

    bounds: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    numbers: np.ndarray

    def pack(self) -> dict[str, pa.Array]:
        """Encode the blocks as ``NGRAM_BLOCK_SCHEMA`` columns. A context's last word is stored only when it changes."""
        last_deltas = delta_encode(self.contexts >> WORD_BITS, self.bounds)
        prev_words = self.contexts & WORD_MASK
        is_run_start = last_deltas > 0
        is_run_start[self.bounds[:-1]] = True
        run_bounds = np.flatnonzero(np.append(is_run_start, True))
        return {
            "lasts": encode(
                last_deltas[is_run_start], run_bounds.searchsorted(self.bounds)
            ),
            "olders": encode(
                delta_encode(prev_words, run_bounds) << 1 | is_run_start, self.bounds
            ),
            "words": encode(self.words, self.bounds),
            "numbers": encode(self.numbers, self.bounds),
        }

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Self:
        """Decode blocks written by ``pack``. Accepts any subset of blocks in any order."""
        flagged_deltas, bounds = decode(batch["olders"])
        run_bounds = np.flatnonzero(np.append(flagged_deltas & 1, 1))
        last_words = np.repeat(
            delta_decode(*decode(batch["lasts"])), np.diff(run_bounds)
        )
        contexts = last_words << WORD_BITS | delta_decode(
            flagged_deltas >> 1, run_bounds
        )
        return cls(
            bounds, contexts, decode(batch["words"])[0], decode(batch["numbers"])[0]
        )


def iter_key_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key values, rows)`` for consecutive rows with equal keys, in slices small enough to decode at once."""
    for batch in batches:
        bounds = np.unique(
            np.concatenate([run_offsets(batch[key].to_numpy()) for key in keys])
        ).tolist()
        for group in (batch[start:stop] for start, stop in zip(bounds, bounds[1:])):
            for row_slice in iter_batch_slices(group["words"], _UNPACK_BATCH_SIZE):
                yield tuple(group[key][0].as_py() for key in keys), group[row_slice]


def encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each segment of non-negative int64 values, low bits first. The top bit is the continuation flag."""
    byte_offsets = lengths_to_offsets(1 + _VARINT_LIMITS.searchsorted(values, "right"))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values | 128
        pending = np.flatnonzero(values > 127)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    data[byte_offsets[1:] - 1] &= 127
    buffers = [
        None,
        pa.py_buffer(byte_offsets[bounds].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def decode(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints written by ``encode``, returning the values and segment bounds."""
    blocks = blocks.cast(pa.large_binary())
    _, offsets, data = blocks.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blocks) + 1, 8 * blocks.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = np.append(0, 1 + np.flatnonzero(data < 128))
    values = (data[starts[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(np.diff(starts) > 1)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return values, starts.searchsorted(offsets - offsets[0])


def delta_encode(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Delta-encode the values, restarting from 0 in each segment. Segments must not be empty."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Restore the values encoded by ``delta_encode``."""
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
