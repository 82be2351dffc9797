"""Benchmark phrases (word n-grams) as a DataFrame, with a size-capped Bloom filter of fingerprints.

Fingerprints are only a prefilter for which phrases to search for in a shard. Identical word
sequences have identical fingerprints, so there are no false negatives, and false positives simply
produce no match in the search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    length,
    octet_length,
    zeroifnull,
)

from spreadloom.llm.arrays import concat_ranges
from spreadloom.llm.texts import iter_chunks, text_bytes
from spreadloom.llm.words import ASCII_NON_ALPHANUMERIC, Words, sequence_hashes
from spreadloom.shared import spool

_PHRASES_SCHEMA = "fingerprint long, width long, phrase binary, item_id string"
_ROW_BYTES = 40
_BATCH_PHRASES = 1 << 14
# The filter uses one 64-bit block per phrase, up to 32 MiB. Past that, false positives increase.
_MOST_BLOCKS = 1 << 22
_BITS_PER_PHRASE = 6


def tokenize_words(texts: pa.Array) -> Words:
    return Words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def window_fingerprints(
    words: Words, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the start indices and fingerprints of all n-grams of that width."""
    hashes = words.hashes()
    for width in widths:
        starts = words.window_starts(width)
        yield starts, sequence_hashes(hashes, starts, width).view(np.int64)


class BenchmarkPhrases:
    """The ``window``-word n-grams of each benchmark item, stored in the ``rows`` DataFrame.

    An item shorter than ``window`` contributes all its words as a single phrase.
    """

    def __init__(self, benchmark: DataFrame, window: int) -> None:
        def extract_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch
                for items in iter_chunks(batches)
                for batch in _extract_phrases(items, window)
            )

        items = benchmark.select(col("item_id").cast("string"), text_bytes())
        self.rows = spool(items.mapInArrow(extract_ngrams, _PHRASES_SCHEMA), "phrases")
        row_bytes = length("phrase") + zeroifnull(octet_length("item_id")) + _ROW_BYTES
        totals = self.rows.agg(
            count("*"), zeroifnull(F.sum(row_bytes)), collect_set("width")
        )
        self.count, self.n_bytes, widths = totals.first()
        self.widths = widths or [window]

    def bloom_filter(self) -> np.ndarray:
        """Build a blocked Bloom filter by OR-ing together the bit masks computed by each task."""
        n_blocks = min(self.count + 1, _MOST_BLOCKS)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_indices, bits = _bloom_positions(
                    batch["fingerprint"].to_numpy(), n_blocks
                )
                yield pa.record_batch({"n": block_indices, "bits": bits})

        masks = self.rows.select("fingerprint").mapInArrow(
            compute_masks, "n long, bits long"
        )
        merged = masks.groupBy("n").agg(bit_or("bits").alias("bits")).toArrow()
        blocks = np.zeros(n_blocks, np.int64)
        blocks[merged["n"].to_numpy()] = merged["bits"].to_numpy()
        return blocks


def passes(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return a mask of the fingerprints in the Bloom filter, which may include false positives."""
    block_indices, bits = _bloom_positions(fingerprints, len(bloom_filter))
    return bloom_filter[block_indices] & bits == bits


def _bloom_positions(fingerprints: np.ndarray, n_blocks: int) -> list[np.ndarray]:
    """Return each fingerprint's block index, derived from its high bits, and its bit mask."""
    bits = np.zeros(len(fingerprints), np.int64)
    for i in range(_BITS_PER_PHRASE):
        bits |= 1 << (fingerprints >> 6 * i & 63)
    return [(fingerprints >> 6 * _BITS_PER_PHRASE) % n_blocks, bits]


def _extract_phrases(items: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    words = tokenize_words(items["text"])
    item_widths = np.minimum(words.counts, window)
    counts = np.where(item_widths > 0, words.counts - item_widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    item_indices = np.repeat(np.arange(len(items)), counts)
    widths = item_widths[item_indices]
    fingerprints = sequence_hashes(words.hashes(), starts, widths).view(np.int64)
    spans = np.column_stack([words.starts[starts], words.ends[starts + widths - 1]])
    for batch_start in range(0, len(starts), _BATCH_PHRASES):
        batch_slice = slice(batch_start, batch_start + _BATCH_PHRASES)
        columns = {
            "fingerprint": fingerprints[batch_slice],
            "width": widths[batch_slice],
            "phrase": [
                words.raw[start:end] for start, end in spans[batch_slice].tolist()
            ],
            "item_id": items["item_id"].take(item_indices[batch_slice]),
        }
        yield pa.record_batch(columns)
