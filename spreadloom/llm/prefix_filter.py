"""Prefix filtering and verification for the shingle sets within one task.

A set is represented by its size and its *shared* shingles (those that may occur in another
document), sorted by ascending corpus frequency. Its other shingles are treated as sorting first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from spreadloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack,
)


class JaccardThreshold:
    """A Jaccard threshold as an integer percentage, which keeps all arithmetic exact."""

    def __init__(self, percent: int) -> None:
        if percent not in range(1, 101):
            raise ValueError("the threshold is a whole percentage from 1 to 100")
        self.percent = percent

    def is_met(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def prefix(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the prefix length, in shared shingles, that must overlap any similar set."""
        return n_shared + 1 + -self.percent * size // 100

    def short_prefix(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the prefix length for matching sets at least as large, which must overlap more."""
        return n_shared + 1 + -2 * self.percent * size // (100 + self.percent)


class _Tile:
    """Shingle sets grouped by size and prefix, with unvisited sets tracked in ``unreached``."""

    def __init__(self, rows: pa.Table, threshold: JaccardThreshold) -> None:
        self.threshold = threshold
        self.sizes = rows["size"].to_numpy()
        hashes, self.offsets = unpack(rows["shared"], np.uint64)
        self.shingles, unique_hashes = pd.factorize(hashes)
        self.n_shared = np.diff(self.offsets)
        self.marks = np.zeros(len(unique_hashes), np.int32)
        self.unreached = np.ones(len(rows), bool)

        self.group_of = (
            rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.leaders = np.unique(self.group_of, return_index=True)[1]
        self.prefixes = threshold.prefix(self.sizes, self.n_shared)[self.leaders]
        self.postings = self._postings(np.arange(len(self.leaders)))

    def reach_from(self, sources: np.ndarray) -> np.ndarray:
        """Visit the unvisited sets similar to any of ``sources`` and return their indices."""
        unvisited_before = self.unreached.copy()
        for group in np.unique(self.group_of[sources]):
            is_candidate = self._partner_groups(group)[self.group_of]
            for source in sources[self.group_of[sources] == group]:
                candidates = np.flatnonzero(is_candidate & self.unreached)
                if not len(candidates):
                    break
                self.take(candidates[self._are_similar(source, candidates)])
        return np.flatnonzero(unvisited_before != self.unreached)

    def take(self, set_indices: np.ndarray) -> None:
        """Mark sets as visited and lazily prune the postings of fully visited groups."""
        if len(set_indices):
            self.unreached[set_indices] = False
            has_unvisited = np.zeros(len(self.leaders), bool)
            has_unvisited[self.group_of[self.unreached]] = True
            is_needed = has_unvisited[self.postings[0]]
            if 2 * np.count_nonzero(is_needed) < len(is_needed):
                self.postings = self.postings[:, is_needed]

    def similar_sets(
        self, sources: np.ndarray, positions: np.ndarray, rank: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each source with its similar sets of higher ``rank``. Sources must share a group.

        A match is included only if its first common shingle is at one of the prefix ``positions``.
        """
        group = self.group_of[sources[0]]
        is_eligible = self._partner_groups(group) & np.isin(
            self._first_in_common(group), positions
        )
        eligible_sets = np.flatnonzero(is_eligible[self.group_of])
        for source in sources:
            candidates = eligible_sets[rank[eligible_sets] > rank[source]]
            yield source, candidates[self._are_similar(source, candidates)]

    def _first_in_common(self, group: int) -> np.ndarray:
        """Return each group's first match position in this prefix, or the prefix length if none."""
        _, probe_shingles, _ = self._postings(np.array([group]))
        self.marks[probe_shingles] = np.arange(len(probe_shingles), 0, -1)
        distance_from_end = np.zeros(len(self.leaders), np.int32)
        np.maximum.at(distance_from_end, self.postings[0], self.marks[self.postings[1]])
        self.marks[probe_shingles] = 0
        return len(probe_shingles) - distance_from_end

    def _postings(self, groups: np.ndarray) -> np.ndarray:
        """Return the group, shingle and inclusive suffix length of each prefix entry."""
        representatives = self.leaders[groups]
        lengths = self.prefixes[groups]
        indices = concat_ranges(self.offsets[representatives], lengths)
        remaining = np.repeat(self.offsets[representatives + 1], lengths) - indices
        return np.stack([np.repeat(groups, lengths), self.shingles[indices], remaining])

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return a mask of groups passing the prefix, length and position filters for ``group``."""
        _, probe_shingles, probe_remaining = self._postings(np.array([group]))
        self.marks[probe_shingles] = probe_remaining
        groups, shingles, remaining = self.postings[:, self.marks[self.postings[1]] > 0]
        max_overlap = np.minimum(self.marks[shingles], remaining)
        self.marks[probe_shingles] = 0
        size_sums = self.sizes[self.leaders[groups]] + self.sizes[self.leaders[group]]
        is_candidate = np.zeros(len(self.leaders), bool)
        is_candidate[groups[self.threshold.is_met(max_overlap, size_sums)]] = True
        return is_candidate

    def _are_similar(self, source: int, candidates: np.ndarray) -> np.ndarray:
        source_shingles = self.shingles[self.offsets[source] : self.offsets[source + 1]]
        lengths = self.n_shared[candidates]
        self.marks[source_shingles] = 1
        matches = self.marks[
            self.shingles[concat_ranges(self.offsets[candidates], lengths)]
        ]
        self.marks[source_shingles] = 0
        overlaps = segment_sums(matches, lengths_to_offsets(lengths))
        return self.threshold.is_met(
            overlaps, self.sizes[candidates] + self.sizes[source]
        )


def link_similar_sets(threshold: JaccardThreshold, rows: pa.Table) -> pa.Table:
    """Map each non-root ``node`` to its ``parent``, the smallest node in its connected component.

    The breadth-first search never rechecks a visited set, so a cluster of near duplicates costs
    about one verification per member instead of one per pair.
    """
    rows = rows.sort_by("node")
    tile = _Tile(rows, threshold)
    nodes = rows["node"].to_numpy()
    parents = nodes.copy()
    for seed in range(len(nodes) - 1):
        if tile.unreached[seed]:
            frontier = np.array([seed])
            tile.take(frontier)
            while len(frontier) and tile.unreached.any():
                frontier = tile.reach_from(frontier)
                parents[frontier] = nodes[seed]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def count_links(threshold: JaccardThreshold, rows: pa.Table) -> pa.Table:
    """Sum the ``copies`` of each ``node``'s similar sets, over the pairs assigned to this tile.

    Two sets may share several join keys (hubs). To avoid double counting, a pair is counted only
    under the key of its first common shingle, and only in the tile that pairs their parts.
    """
    tile = _Tile(rows, threshold)
    copies = rows["copies"].to_numpy()
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    parts = rows["part"].to_numpy()
    rank = np.arange(len(rows)) if low == high else parts
    n_links = np.zeros(len(rows), np.int64)
    for group in np.unique(tile.group_of[parts == low]):
        sources = np.flatnonzero((tile.group_of == group) & (parts == low))
        positions = rows["positions"][sources[0]].values.to_numpy()
        for source, matches in tile.similar_sets(sources, positions, rank):
            n_links[source] += copies[matches].sum()
            n_links[matches] += copies[source]
    return pa.table({"node": rows["node"], "n_links": n_links}).filter(n_links > 0)
