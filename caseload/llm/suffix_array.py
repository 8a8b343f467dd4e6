"""An enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004) over the words in a single task.

Every step is vectorized, takes O(n log n) comparisons even on periodic input, and stores a constant number of
integers per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from caseload.llm.words import run_offsets

# Maximum number of values compared or tested in one vectorized batch.
STEP_VALUES = 2**18


class LcpBranches(NamedTuple):
    """Branch points at which an LCP interval of the given ``depth`` gains another child.

    The earlier children cover the ranks ``[first, middle)`` and the new child covers ``[middle, end)``.
    """

    depth: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """The suffix array ``starts``, its inverse ``ranks``, and the ``lcp`` of each rank with the previous one."""

    starts: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> Self:
        """Build the index for an integer sequence that ends with a unique sentinel."""
        starts, ranks = _sort_suffixes(symbols)
        return cls(starts, ranks, _build_lcp_array(symbols, starts, ranks))

    def branchings(self) -> Iterator[LcpBranches]:
        """Yield all branch points below the root, in batches.

        Two suffixes whose longest common prefix has length ``depth`` lie on opposite sides of exactly one of them.
        """
        last_rank = len(self.lcp) - 1
        forward_tree = _MinSegmentTree(self.lcp)
        reverse_tree = _MinSegmentTree(self.lcp[::-1])
        for start in range(0, len(self.lcp), STEP_VALUES):
            middle = start + np.flatnonzero(self.lcp[start : start + STEP_VALUES])
            depth = self.lcp[middle]
            first = last_rank - reverse_tree.next_below(depth, last_rank - middle + 1)
            yield LcpBranches(
                depth, first, middle, forward_tree.next_below(depth + 1, middle + 1)
            )


def common_extension_lengths(
    symbols: np.ndarray, one: np.ndarray, other: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the longest common extension of each pair of distinct positions, scanning backwards if ``step`` is -1.

    The sequence must end with a unique sentinel, and must also start with one for a backward scan.
    """
    lengths = np.zeros(len(one), np.int64)
    pending = np.arange(len(one))
    width = 1
    while len(pending):
        window = step * np.arange(width)
        still_matching = []
        for pairs in np.array_split(pending, 1 + len(pending) * width // STEP_VALUES):
            offsets = step * lengths[pairs, None] + window
            left, right = (
                symbols.take(start[pairs, None] + offsets, mode="clip")
                for start in (one, other)
            )
            n_matched = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
            lengths[pairs] += n_matched
            still_matching.append(pairs[n_matched == width])
        pending = np.concatenate(still_matching)
        width = min(2 * width, STEP_VALUES)
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    starts = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    tied = starts.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes = starts[tied][order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        starts[tied], ranks[suffixes] = suffixes, np.repeat(
            tied[group_offsets[:-1]], group_sizes
        )
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            ranks[starts[tied]].astype(np.int64) * size
            + ranks[starts[tied] + prefix_length]
        )
        prefix_length *= 2
    return starts, ranks


def _build_lcp_array(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Build the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    If a suffix and its predecessor in sorted order are preceded by the same symbol, their match ends at the same
    position as that of the suffix one symbol longer, so it needs no comparison.
    """
    predecessors = starts[ranks - 1]
    irreducible = np.flatnonzero(
        (symbols[predecessors - 1] != np.roll(symbols, 1))
        & (symbols[predecessors] == symbols)
    )
    match_ends = np.arange(len(symbols), dtype=np.int32)
    match_ends[irreducible] += common_extension_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[starts] - starts


class _MinSegmentTree:
    """A segment tree that stores the minimum of every aligned range of 1, 2, 4, ... values, in heap order."""

    def __init__(self, values: np.ndarray):
        self._width = 1 << len(values).bit_length()
        self._least = np.full(2 * self._width, -1, np.int32)
        self._least[self._width : self._width + len(values)] = values
        for level in reversed(range(len(values).bit_length())):
            children = self._least[2 << level : 4 << level]
            self._least[1 << level : 2 << level] = np.minimum(
                children[::2], children[1::2]
            )

    def next_below(self, limits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is below its limit, or the array length if none."""
        leaves = np.empty(len(starts), np.int64)
        pending = np.arange(len(starts))
        nodes = starts + self._width
        while len(pending):
            has_match = self._least[nodes] < limits
            leaves[pending] = nodes
            active = np.flatnonzero(~has_match | (nodes < self._width))
            # On a match, descend to the left child. Otherwise move to the next range, going up a level if aligned.
            nodes = np.where(has_match, 2 * nodes, (nodes + 1) >> (nodes & 1))[active]
            pending, limits = pending[active], limits[active]
        return leaves - self._width
