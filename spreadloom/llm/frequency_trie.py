"""A trie over character frequencies, used to find all word pairs at edit distance one.

Characters are grouped by code point, and a word's *path* is its sequence of per-group counts. A
single edit removes at most one character and adds at most one. Relative to a matching word, a query
therefore has a *surplus* of at most one and a *deficit* of at most one. Once a search has used both
parts of this edit budget, it can only follow the query's own counts.

When two matching words have different paths, exactly one has the surplus at the first level where
they differ. A search uses its deficit only after its surplus, so it finds each pair from that side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spreadloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from spreadloom.llm.words import sequence_hashes

# A path is packed into one integer with a digit per group, the first group most significant.
# Counts wrap around on overflow.
_GROUPS, _DIGIT_BITS = 21, 3
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_DIGIT_SHIFTS = range((_GROUPS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS)
_NOTHING, _SURPLUS, _BOTH = range(3)
_BATCH_SEARCH_STATES = 1 << 15
_BATCH_LETTERS = 1 << 18


class EncodedWords:
    """Non-empty words encoded as a flat array of code points, with each word's trie path."""

    def __init__(self, words: pa.Array | pa.ChunkedArray) -> None:
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        groups = (self.letters % _GROUPS).astype(np.uint8)
        self.paths, self.used_groups = np.zeros((2, len(words)), np.int64)
        for group, shift in enumerate(_DIGIT_SHIFTS):
            counts = np.add.reduceat(groups == group, self.starts, dtype=np.int64)
            self.paths |= (counts & _DIGIT_MASK) << shift
            self.used_groups |= (counts > 0) << group

    def halves(self, length_diff: int = 0) -> np.ndarray:
        """Hash each word's prefix and suffix of ``(length - length_diff) // 2`` characters."""
        width = (self.lengths - length_diff) // 2
        char_hashes = mix64(self.letters + GOLDEN_GAMMA)
        half_starts = self.starts, self.starts + self.lengths - np.maximum(width, 1)
        return np.array(
            [sequence_hashes(char_hashes, starts, width) for starts in half_starts]
        )


class SearchStates(NamedTuple):
    """A batch of active searches: the query, current node, target path and edit budget spent."""

    query: np.ndarray
    node: np.ndarray
    path: np.ndarray
    spent: np.ndarray

    def take(self, indices: np.ndarray | slice) -> SearchStates:
        return SearchStates(*(field[indices] for field in self))

    def spending(self, mask: np.ndarray, shift: int, delta: int) -> SearchStates:
        """Copy the selected states, spending budget to add ``delta`` to the count at ``shift``."""
        query, node, path, spent = self.take(np.flatnonzero(mask))
        digit = path >> shift & _DIGIT_MASK
        return SearchStates(
            query,
            node,
            path ^ (digit ^ digit + delta & _DIGIT_MASK) << shift,
            spent + 1,
        )


class FrequencyTrie:
    """A trie of paths, stored as one child table per level. Leaves are numbered in path order."""

    def __init__(self, paths: np.ndarray) -> None:
        leaves, self.leaf_of = np.unique(paths, return_inverse=True)
        self._children = []
        parents = np.zeros(len(leaves), np.int64)
        for shift in _DIGIT_SHIFTS:
            nodes = np.cumsum(run_start_mask(leaves >> shift)) - 1
            children = np.full(
                (parents.max(initial=0) + 1) << _DIGIT_BITS, -1, np.int32
            )
            children[parents << _DIGIT_BITS | leaves >> shift & _DIGIT_MASK] = nodes
            self._children.append(children)
            parents = nodes

    def search(
        self, queries: EncodedWords, with_exits: bool = False
    ) -> Iterator[SearchStates]:
        """Yield batches of states that reach a leaf within the edit budget, searching depth first.

        If ``with_exits`` is true, also yield the states that leave the trie, whose node is -1.
        """
        n_queries = len(queries.paths)
        roots = np.zeros(n_queries, np.int32)
        initial_spent = np.full(n_queries, _NOTHING, np.int8)
        stack = [
            (
                0,
                SearchStates(
                    np.arange(n_queries, dtype=np.int32),
                    roots,
                    queries.paths,
                    initial_spent,
                ),
            )
        ]
        while stack:
            level, states = stack.pop()
            if len(states.query) > _BATCH_SEARCH_STATES:
                stack.append(
                    (level, states.take(slice(_BATCH_SEARCH_STATES // 2, None)))
                )
                states = states.take(slice(_BATCH_SEARCH_STATES // 2))
            if level == _GROUPS:
                yield states
                continue
            states = self._descend(level, states, queries)
            if with_exits:
                yield states.take(np.flatnonzero(states.node < 0))
            if len(active := np.flatnonzero(states.node >= 0)):
                stack.append((level + 1, states.take(active)))

    def _descend(
        self, level: int, states: SearchStates, queries: EncodedWords
    ) -> SearchStates:
        """Advance one level along each query's count, branching where the edit budget allows."""
        shift = _DIGIT_SHIFTS[level]
        has_group = queries.used_groups[states.query] >> level & 1 == 1
        deletions = states.spending((states.spent == _NOTHING) & has_group, shift, -1)
        insertions = states.spending(states.spent == _SURPLUS, shift, 1)
        query, node, path, spent = map(
            np.concatenate, zip(states, deletions, insertions)
        )
        child = self._children[level][node << _DIGIT_BITS | path >> shift & _DIGIT_MASK]
        return SearchStates(query, child, path, spent)


def find_one_edit_pairs(
    queries: EncodedWords, words: EncodedWords
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query index, word index, paths equal) for pairs at edit distance one.

    Pairs with the same path are found in both directions, and all others in only one. A leaf may
    hold many anagrams, but a single edit leaves one half of a word intact, so only words that share
    a half with the query are compared.
    """
    trie = FrequencyTrie(words.paths)
    word_halves = words.halves()
    query_halves = np.array([queries.halves(0), queries.halves(1)])
    half_indexes = [
        _WordIndex(hashes + trie.leaf_of.view(np.uint64)) for hashes in word_halves
    ]
    for query, leaf, _, spent in trie.search(queries):
        length_diffs = (spent == _SURPLUS).astype(np.int64)
        for half, index in enumerate(half_indexes):
            keys = query_halves[length_diffs, half, query] + leaf.astype(np.uint64)
            for state_ids, word_ids in index.matches(keys, queries.lengths[query]):
                query_ids = query[state_ids]
                expected_diffs = length_diffs[state_ids]
                is_candidate = (
                    queries.lengths[query_ids] - words.lengths[word_ids]
                    == expected_diffs
                )
                if half:
                    is_candidate &= (
                        query_halves[expected_diffs, 0, query_ids]
                        != word_halves[0, word_ids]
                    )
                query_ids = query_ids[is_candidate]
                word_ids = word_ids[is_candidate]
                is_match = _is_one_edit_apart(queries, query_ids, words, word_ids)
                query_ids = query_ids[is_match]
                word_ids = word_ids[is_match]
                yield query_ids, word_ids, queries.paths[query_ids] == words.paths[
                    word_ids
                ]


class _WordIndex:
    """An inverted index from keys to word indices."""

    def __init__(self, keys: np.ndarray) -> None:
        groups, unique_keys = pd.factorize(keys)
        self._index = pd.Index(unique_keys)
        self._words = np.argsort(groups)
        self._offsets = lengths_to_offsets(np.bincount(groups))

    def matches(
        self, keys: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (key position, word index) matches in batches bounded by character count."""
        groups = self._index.get_indexer(keys)
        matched = np.flatnonzero(groups >= 0)
        starts = self._offsets[groups[matched]]
        sizes = self._offsets[groups[matched] + 1] - starts
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(sizes * lengths[matched]) // _BATCH_LETTERS)
        )
        for batch in np.split(np.arange(len(matched)), batch_starts)[1:]:
            word_ids = self._words[concat_ranges(starts[batch], sizes[batch])]
            yield np.repeat(matched[batch], sizes[batch]), word_ids


def _is_one_edit_apart(
    queries: EncodedWords,
    query_ids: np.ndarray,
    words: EncodedWords,
    word_ids: np.ndarray,
) -> np.ndarray:
    """Check whether each pair is at edit distance one by comparing characters from both ends.

    Each query must be the same length as its word or one character longer.
    """
    lengths = words.lengths[word_ids]
    length_diffs = queries.lengths[query_ids] - lengths
    offsets = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    chars = words.letters[concat_ranges(words.starts[word_ids], lengths)]
    prefix_differs = (
        queries.letters[concat_ranges(queries.starts[query_ids], lengths)] != chars
    )
    suffix_differs = (
        queries.letters[
            concat_ranges(queries.starts[query_ids] + length_diffs, lengths)
        ]
        != chars
    )
    first_mismatch = np.minimum.reduceat(
        np.where(prefix_differs, positions, len(chars)), offsets
    )
    last_mismatch = np.maximum.reduceat(
        np.where(suffix_differs, positions, -1), offsets
    )
    return np.where(
        length_diffs > 0,
        last_mismatch < first_mismatch,
        last_mismatch == first_mismatch,
    )
