"""A hierarchical index of 64-bit fingerprints for Hamming-distance joins (Tang et al., 2015).

Adjacent fingerprints share more bits in Gray code order than in binary order. The tree is built bottom-up:
each pair of adjacent nodes gets a parent that stores their common bits as a mask and a pattern. The distance
between two nodes, counted over the bits set in both masks, never decreases towards the leaves. Once it exceeds
the distance threshold, all fingerprint pairs in the two subtrees can be pruned at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from caseload.llm.words import offsets_to_segment_ids, run_offsets
from caseload.operators.components import union_components

_PAIR_BATCH_SIZE = 2**16


class _TreeLevel(NamedTuple):
    """One tree level. Node ``i`` has children ``children[i]:children[i + 1]`` and leaves ``leaves[i]:leaves[i + 1]``."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray
    leaves: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    rank = codes.copy()
    for power in range(6):
        rank ^= rank >> 2**power
    return rank


class GrayForest:
    """One tree per bucket, all built and searched together. Fingerprints are only compared within a bucket."""

    def __init__(self, bucket_ids: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), bucket_ids))
        bucket_ids = bucket_ids[order]
        self.fingerprints = fingerprints[order]
        leaf_offsets = np.arange(len(bucket_ids) + 1)
        self._levels = [
            _TreeLevel(
                ~np.zeros_like(self.fingerprints),
                self.fingerprints,
                leaf_offsets,
                leaf_offsets,
            )
        ]
        while len(tree_offsets := run_offsets(bucket_ids)) <= len(bucket_ids):
            index_in_tree = (
                np.arange(len(bucket_ids))
                - tree_offsets[offsets_to_segment_ids(tree_offsets)]
            )
            children = np.append(
                np.flatnonzero(index_in_tree % 2 == 0), len(bucket_ids)
            )
            child_level = self._levels[-1]
            first = children[:-1]
            last = children[1:] - 1
            mask = (
                child_level.mask[first]
                & child_level.mask[last]
                & ~(child_level.pattern[first] ^ child_level.pattern[last])
            )
            self._levels.append(
                _TreeLevel(
                    mask,
                    child_level.pattern[first] & mask,
                    children,
                    child_level.leaves[children],
                )
            )
            bucket_ids = bucket_ids[first]

    def representatives(self, max_distance: int) -> np.ndarray:
        """Return the representative of the connected component of each entry in ``fingerprints``.

        Two fingerprints are linked if their Hamming distance is at most ``max_distance``. Node pairs already known
        to be in the same component are skipped, which avoids comparing all pairs in a dense near-duplicate cluster.
        """
        labels = run_ids = np.arange(len(self.fingerprints))
        roots = np.arange(len(self._levels[-1].mask))
        stack = [(len(self._levels) - 1, roots, roots)]
        while stack:
            height, left, right = stack.pop()
            mask, pattern, children, leaves = self._levels[height]
            is_candidate = (
                np.bitwise_count(
                    (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
                )
                <= max_distance
            )
            left, right = left[is_candidate], right[is_candidate]
            is_unresolved = labels[leaves[left]] != labels[leaves[right]]
            for nodes in (left, right):
                is_unresolved |= (
                    run_ids[leaves[nodes]] != run_ids[leaves[nodes + 1] - 1]
                )
            left, right = left[is_unresolved], right[is_unresolved]
            if height:
                stack.extend(
                    (height - 1, *pairs)
                    for pairs in _iter_child_pairs(children, left, right)
                )
            elif len(left):
                labels = union_components(labels, left, right)
                run_ids = offsets_to_segment_ids(run_offsets(labels))
        return self.fingerprints[labels]


def _iter_child_pairs(
    children: np.ndarray, left_parents: np.ndarray, right_parents: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    left = children[left_parents, None] + [0, 0, 1, 1]
    right = children[right_parents, None] + [0, 1, 0, 1]
    is_valid = (
        (left < children[left_parents + 1, None])
        & (right < children[right_parents + 1, None])
        & (left <= right)
    )
    left, right = left[is_valid], right[is_valid]
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        yield left[start : start + _PAIR_BATCH_SIZE], right[
            start : start + _PAIR_BATCH_SIZE
        ]
