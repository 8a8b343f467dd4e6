"""Vectorized XXH64 hashing of byte ranges, using the same seed as Spark's ``xxhash64``."""

from itertools import repeat

import numpy as np
import xxhash

_SEED = 42
# The five primes from the XXH64 specification, and the minimum input length that is processed in stripes.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_STRIPE_BYTES = 32


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned hash of each byte range. Short ranges are vectorized, as call overhead would dominate."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.bincount(lengths, minlength=_STRIPE_BYTES).cumsum()[
        :_STRIPE_BYTES
    ]
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"), split_points
    )
    windows = sliding_uint64(data)
    for length, indices in enumerate(short_groups):
        if len(indices):
            hashes[indices] = _hash_fixed_length(windows, starts[indices], length)
    long_inputs = map(
        data.tobytes().__getitem__,
        map(slice, starts[long_indices].tolist(), ends[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_inputs, repeat(_SEED)),
        np.uint64,
        len(long_indices),
    )
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded to allow offsets up to ``len(data) + 8``."""
    padded = np.append(data, np.zeros(16, np.uint8))
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _hash_fixed_length(
    windows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    p1, p2, p3, p4, p5 = _PRIMES
    state = np.full(len(starts), _SEED + p5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(windows[starts + offset] * p2, 31) * p1, 27
            )
            * p1
            + p4
        )
    tail = windows[starts + length // 8 * 8]
    if length & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * p1, 23) * p2 + p3
        tail = tail >> 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * p5, 11) * p1
        tail = tail >> 8
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
