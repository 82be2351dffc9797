"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from spreadloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack,
    concat_ranges,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough that hashing them individually is faster than more vectorized passes.
_MAX_VECTORIZED_BYTES = 48


class Words:
    """The words of a batch of UTF-8 texts, stored as flat arrays.

    Word ``i`` is ``raw[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words from ``offsets[t]`` up to ``offsets[t + 1]``. ``separators`` must be ASCII
    bytes and include the space. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> None:
        raw_texts = texts.to_pylist()
        padded = b" ".join([b"", *raw_texts, b" " * 8])
        self.raw = padded.lower() if lower else padded
        self.separators = separators
        translation_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.raw.translate(translation_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in raw_texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.raw.translate(None, self.separators), np.uint8)
        return pack(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        # Mix the bytes first; otherwise a difference in content could cancel a difference in length.
        hashes = mix64(mix64(first_chunk) + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending_indices = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            remaining = lengths[pending_indices] - byte_offset
            next_chunk = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ next_chunk)
            pending_indices = pending_indices[remaining > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.raw[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def sequence_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    seed: int = 0,
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each word sequence. Each seed gives an independent hash."""
    base = xxhash.xxh64_intdigest(b"", seed) & ~7 | 3
    n_words = len(word_hashes)
    powers = np.cumprod(np.full(n_words, base, np.uint64))
    inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(n_words + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
