"""Array-backed Aho-Corasick (1975) automaton for matching sequences of word ids.

States along a pattern are numbered consecutively, so most edges lead to the next state and store only their
symbol. Each pattern adds at most one other edge, where it branches from an earlier one. A state uses about 13 bytes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from caseload.llm.words import mix64, lengths_to_offsets

OTHER_SYMBOL = -1
_ROOT = 0
_SYMBOLS_PER_LANE = 32


class AhoCorasickAutomaton:
    """Multi-pattern matcher over integer symbols.

    Pattern ``i`` is the ``lengths[i]`` symbols starting at ``pattern_starts[i]``. Its final state is ``finals[i]``.
    """

    def __init__(
        self, symbols: np.ndarray, pattern_starts: np.ndarray, lengths: np.ndarray
    ):
        def iter_trie_levels() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for depth in range(self._longest):
                pattern_ids = np.flatnonzero(lengths > depth)
                yield depth, pattern_ids, symbols[pattern_starts[pattern_ids] + depth]

        self._longest = int(lengths.max(initial=1))
        state_offsets = 1 + lengths_to_offsets(lengths)
        self._straight = np.full(state_offsets[-1], OTHER_SYMBOL, np.int32)
        self.finals = np.full(len(lengths), _ROOT)
        branches = []
        for depth, pattern_ids, level_symbols in iter_trie_levels():
            level_keys = _edge_keys(self.finals[pattern_ids], level_symbols)
            edges, first_indices, inverse_indices = np.unique(
                level_keys, return_index=True, return_inverse=True
            )
            parents = self.finals[pattern_ids[first_indices]]
            children = state_offsets[pattern_ids[first_indices]] + depth
            is_consecutive = children == parents + 1
            self._straight[parents[is_consecutive]] = level_symbols[
                first_indices[is_consecutive]
            ]
            branches.append((edges[~is_consecutive], children[~is_consecutive]))
            self.finals[pattern_ids] = children[inverse_indices]
        edges, children = map(np.concatenate, zip(*branches))
        # Looking up a missing edge returns index -1, which selects the appended root state.
        self._forks = pd.Index(edges)
        self._fork_targets = np.append(children, _ROOT)

        self._is_final = np.zeros(state_offsets[-1], bool)
        self._is_final[self.finals] = True
        self._failure, self._has_output = (
            np.full(state_offsets[-1], _ROOT, np.int32),
            self._is_final.copy(),
        )
        states = np.full(len(lengths), _ROOT)
        for depth, pattern_ids, level_symbols in iter_trie_levels():
            children = self._goto(states[pattern_ids], level_symbols)
            if depth:
                self._failure[children] = self._step(
                    self._failure[states[pattern_ids]], level_symbols
                )
                self._has_output[children] |= self._has_output[self._failure[children]]
            states[pattern_ids] = children

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end position and final state of every match, sorted by end position."""
        states = self._states(symbols)
        positions = np.flatnonzero(self._has_output[states])
        states, match_batches = states[positions], []
        while len(positions) or not match_batches:
            match_batches.append(
                (positions[self._is_final[states]] + 1, states[self._is_final[states]])
            )
            states = self._failure[states]
            positions = positions[self._has_output[states]]
            states = states[self._has_output[states]]
        ends, final_states = map(np.concatenate, zip(*match_batches))
        order = np.argsort(ends, kind="stable")
        return ends[order], final_states[order]

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the automaton state after each symbol.

        A state depends on at most as many symbols as the longest pattern has. The input can therefore be split
        into vectorised lanes that advance in lockstep, each warmed up on the symbols that precede it.
        """
        warmup_length = self._longest - 1
        lane_length = max(_SYMBOLS_PER_LANE, warmup_length)
        padded = np.pad(
            symbols, (warmup_length, lane_length), constant_values=OTHER_SYMBOL
        )
        lane_starts = np.arange(0, len(symbols), lane_length)
        states = [np.full(len(lane_starts), _ROOT)]
        for step in range(warmup_length + lane_length):
            states.append(self._step(states[-1], padded[lane_starts + step]))
        return np.column_stack(states[-lane_length:]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until an edge matches or the root has none."""
        next_states = np.full(len(states), _ROOT)
        pending = np.flatnonzero(symbols != OTHER_SYMBOL)
        states = states[pending]
        while len(pending):
            next_states[pending] = children = self._goto(states, symbols[pending])
            needs_fallback = (children == _ROOT) & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states

    def _goto(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        branch_targets = self._fork_targets[
            self._forks.get_indexer(_edge_keys(states, symbols))
        ]
        return np.where(self._straight[states] == symbols, states + 1, branch_targets)


def _edge_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Pack each (state, symbol) pair into a key, mixing its bits for an even hash table distribution."""
    return mix64((states.astype(np.int64) << 32 | symbols).view(np.uint64))
