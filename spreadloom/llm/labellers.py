"""Heuristic labelling functions for text quality, and a label model to estimate their accuracy."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spreadloom.llm.arrays import GOLDEN_GAMMA, concat_ranges, segment_sums, mix64
from spreadloom.llm.words import Words

BAD, ABSTAIN, GOOD = -1, 0, 1


class LabellingFunction(NamedTuple):
    """Votes GOOD if a metric is <= ``good_up_to``, BAD if >= ``bad_from``, else ABSTAIN."""

    measure: str
    good_up_to: float
    bad_from: float


# Each common type of low-quality text triggers several of these functions. The label model relies
# on that overlap to estimate their accuracies.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", 0.03, 0.07),
    LabellingFunction("non_letters", 0.10, 0.25),
    LabellingFunction("capitals", 0.15, 0.50),
    LabellingFunction("symbol_endings", 0.10, 0.25),
    LabellingFunction("non_words", 0.15, 0.35),
    LabellingFunction("code", 0.20, 0.50),
    LabellingFunction("repeated_words", 0.20, 0.30),
    LabellingFunction("stutters", 0.05, 0.20),
    LabellingFunction("echoes", 0.15, 0.30),
    LabellingFunction("repeated_trigrams", 0.25, 0.50),
    LabellingFunction("repeated_lines", 0.35, 0.55),
)

SYMBOLS = rb"!#$%&*+/<=>@[\]^_`{|}~"

_MAX_WORD_BYTES = 48
# Divisible by every UTF-8 character width (1, 2, 3 or 4 bytes).
_PIECE_BYTES = 12
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_CAPITALS = string.ascii_uppercase.encode()

# Prior pseudo-counts of (correct, incorrect) votes per labelling function, on bad and good texts.
_PRIOR_VOTES = np.array([[2.0, 2.0], [19.0, 1.0]])
# Labelling functions are designed to accept prose. This lower bound stops the "good" class from
# converging on the most common type of low-quality text.
_MIN_ACCURACY_ON_GOOD = 0.95
_TOLERANCE = 1e-7


class WordPieces(Words):
    """Words, with overlong ones split into pieces so text without spaces is weighted by length.

    ``is_code`` flags pieces that do not look like natural language in any writing system: pure
    ASCII containing a digit, a symbol or more than two uppercase letters.
    """

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        lengths = self.ends - self.starts
        piece_counts = np.where(lengths > _MAX_WORD_BYTES, lengths // _PIECE_BYTES, 1)
        split_idx = np.flatnonzero(np.repeat(piece_counts > 1, piece_counts))
        self.starts, self.ends = np.repeat(self.starts, piece_counts), np.repeat(
            self.ends, piece_counts
        )
        self.starts[split_idx] += (
            concat_ranges(0, piece_counts[piece_counts > 1]) * _PIECE_BYTES
        )
        non_final_idx = split_idx[
            self.ends[split_idx] - self.starts[split_idx] >= 2 * _PIECE_BYTES
        ]
        self.ends[non_final_idx] = self.starts[non_final_idx] + _PIECE_BYTES
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

        pieces = np.frombuffer(self.raw, np.uint8)[
            self.starts[split_idx, None] + np.arange(_PIECE_BYTES)
        ]
        has_symbol_or_digit = np.isin(
            pieces, list(SYMBOLS + string.digits.encode())
        ).any(axis=1)
        has_capitals = np.isin(pieces, list(_CAPITALS)).sum(axis=1) > 2
        self.is_code = np.zeros(len(self), bool)
        self.is_code[split_idx] = (has_symbol_or_digit | has_capitals) & (
            pieces < 128
        ).all(axis=1)


class TextProfile:
    """Tokenized texts with the distance to each word's and trigram's previous occurrence (or 0)."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = WordPieces(texts)
        self.hashes, self.owners = self.words.hashes(), self.words.owners()
        word_keys = self.hashes + self.owners.view(np.uint64) * GOLDEN_GAMMA
        padded = np.pad(word_keys, (2, 0))
        trigrams = (
            padded[:-2] * GOLDEN_GAMMA + padded[1:-1]
        ) * GOLDEN_GAMMA + word_keys
        self.word_gaps = _distances_to_previous(word_keys)
        self.trigram_gaps = _distances_to_previous(mix64(trigrams))

    def measures(self) -> dict[str, np.ndarray]:
        """Compute quality metrics in [0, 1], all of which are low for normal prose of any length.

        One capital, punctuation mark or repeated word is normal even in a very short text, so the
        first occurrence is not counted.
        """
        words = self.words
        is_letter = self._bytes_among(_LETTERS)
        is_symbol = self._bytes_among(SYMBOLS)
        n_letters, n_symbols, n_capitals = (
            segment_sums(mask, words.text_starts)
            for mask in (is_letter, is_symbol, self._bytes_among(_CAPITALS))
        )
        n_word_bytes = segment_sums(words.ends - words.starts, words.offsets)
        n_distinct = segment_sums(self.word_gaps == 0, words.offsets)
        is_word = (is_letter[words.starts] | is_letter[words.ends - 1]) & ~words.is_code

        def ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
            return np.maximum(counts - 1, 0) / np.maximum(totals, 1)

        def word_ratio(mask: np.ndarray) -> np.ndarray:
            return ratio(segment_sums(mask, words.offsets), words.counts)

        return {
            "symbols": ratio(n_symbols, n_word_bytes),
            "non_letters": ratio(n_word_bytes - n_letters, n_word_bytes),
            "capitals": ratio(n_capitals, n_letters),
            "symbol_endings": word_ratio(is_symbol[words.ends - 1]),
            "non_words": word_ratio(~is_word),
            "code": word_ratio(words.is_code),
            # On a log scale, the lexical diversity of prose is nearly independent of its length.
            "repeated_words": 1 - np.log(n_distinct + 2) / np.log(words.counts + 2),
            "stutters": word_ratio(self.word_gaps == 1),
            "echoes": word_ratio((self.word_gaps > 0) & (self.word_gaps <= 3)),
            "repeated_trigrams": word_ratio(self.trigram_gaps > 0),
            "repeated_lines": np.array(
                [self._repeated_lines(i) for i in range(len(n_word_bytes))]
            ),
        }

    def votes(self) -> np.ndarray:
        """Return one row of votes per text. All functions abstain on a text with no words."""
        metrics = self.measures()
        votes = [
            np.select(
                [metrics[name] <= good_max, metrics[name] >= bad_min],
                [GOOD, BAD],
                ABSTAIN,
            )
            for name, good_max, bad_min in LABELLING_FUNCTIONS
        ]
        return np.where(self.words.counts > 0, votes, ABSTAIN).T

    def _bytes_among(self, charset: bytes) -> np.ndarray:
        table = bytes(code in charset for code in range(256))
        return np.frombuffer(self.words.raw.translate(table), bool)

    def _repeated_lines(self, text_index: int) -> float:
        start, end = self.words.text_starts[text_index : text_index + 2]
        lines = [
            line
            for line in self.words.raw[start : end - 1].split(b"\n")
            if line.strip()
        ]
        return 1 - len(set(lines)) / len(lines) if lines else 0.0


def _distances_to_previous(keys: np.ndarray) -> np.ndarray:
    """Return each key's distance to its previous occurrence, or 0 if there is none.

    Positions are packed into the low bits of the keys so that a single sort is enough.
    """
    index_bits = len(keys).bit_length()
    sorted_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    positions = (sorted_keys & (1 << index_bits) - 1).view(np.int64)
    distances = np.zeros(len(keys), np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> index_bits) == 0
    )
    return distances


class LabelModel(NamedTuple):
    """The prior for good texts, and each labelling function's accuracy on bad and good texts."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit on distinct rows of votes by expectation-maximisation (Dawid and Skene, 1979)."""
        posterior = (votes != BAD).all(axis=1).astype(float)
        while True:
            model = cls._most_likely(
                votes, counts * np.array([1 - posterior, posterior])
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        bad_accuracy, good_accuracy = self.accuracies
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - bad_accuracy))
            + (votes == BAD) @ np.log((1 - good_accuracy) / bad_accuracy)
        )
        return sigmoid(log_odds)

    @classmethod
    def _most_likely(cls, votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
        """Run the M-step, given the expected counts of bad and good texts per row of votes."""
        n_correct = np.array(
            [class_counts[0] @ (votes == BAD), class_counts[1] @ (votes == GOOD)]
        )
        n_votes = class_counts @ (votes != ABSTAIN)
        accuracies = (n_correct + _PRIOR_VOTES[:, :1]) / (
            n_votes + _PRIOR_VOTES.sum(1, keepdims=True)
        )
        accuracies[1] = np.maximum(accuracies[1], _MIN_ACCURACY_ON_GOOD)
        return cls((class_counts[1].sum() + 3) / (class_counts.sum() + 4), accuracies)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
