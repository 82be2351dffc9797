"""An FM-index (Ferragina and Manzini, 2000) over the word ids of a single shard."""

from __future__ import annotations

import numpy as np

from spreadloom.llm.arrays import lengths_to_offsets, run_start_mask

_SUFFIX_SAMPLE_INTERVAL = 8


class BitVector:
    """A packed bit vector with a precomputed rank at each 64-bit word boundary."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<i8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words.view(np.uint64)))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63) & 1).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``places``."""
        lower_bits = self._words[places >> 6] & ~(-1 << (places & 63))
        return self._before[places >> 6] + np.bitwise_count(lower_bits.view(np.uint64))


class WaveletTree:
    """A sequence stored as one bit vector per level, in the pointerless *wavelet matrix* layout.

    Each level is a stable partition on one bit, least significant first, so the leaves are sorted.
    Tracing a position down the levels therefore gives its symbol's rank plus the count of smaller
    symbols, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the positions that ``symbols`` at ``places`` would have after a stable sort.

        ``symbols`` defaults to the symbols stored at those positions.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[places] if symbols is None else symbols >> bit & 1
            ranks = level.rank(places)
            places = np.where(is_set, level.zeros + ranks, places - ranks)
        return places


class FmIndex:
    """Phrase index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        terminated = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._length = len(terminated)
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        is_sampled = suffix_array & _SUFFIX_SAMPLE_INTERVAL - 1 == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for phrases given as slices of ``symbols``.

        Every symbol must occur in the indexed text. Returns two rows: the inclusive start and the
        exclusive end of each phrase's suffix array range.
        """
        bounds = np.tile([[0], [self._length]], len(starts))
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((bounds[0] < bounds[1]) & (lengths > step))
            if not len(active):
                break
            next_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            bounds[:, active] = self._preceding.sorted_place(
                bounds[:, active], next_symbols
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by stepping back to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + n_steps
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling.

    The text must end in a unique smallest symbol (the sentinel). Each pass sorts only the suffixes
    that are still tied.
    """
    length = len(text)
    bits = max(length, int(text.max())).bit_length()
    ranks = text.astype(np.int64)
    suffix_array = np.empty(length, np.int64)
    slots = suffixes = np.arange(length)
    prefix_length = 1
    while len(slots):
        keys = ranks[suffixes] << bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        keys, suffixes = _sort_by_key(keys, suffixes, bits)
        suffix_array[slots] = suffixes
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``bits``-wide values by keys that are twice as wide.

    Packs each key and value into one integer when they fit, which sorts much faster.
    """
    if 3 * bits < 64:
        packed = np.sort(keys << bits | values)
        return packed >> bits, packed & (1 << bits) - 1
    order = np.argsort(keys)
    return keys[order], values[order]
