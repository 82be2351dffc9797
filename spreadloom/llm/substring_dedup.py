"""Substring deduplication, with a count-min sketch as a prefilter for the exact grouping.

Most windows in a corpus are unique. The sketch rules those out cheaply, so only the remaining
candidates are shuffled with their full fingerprints and positions. It never underestimates a
count, so no duplicate is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spreadloom.llm.arrays import merge_spans, concat_ranges
from spreadloom.llm.bands import BandLayout, EntryArrays
from spreadloom.llm.count_min import BLOCK_BYTES, DocumentBlocks, CountMinSketch
from spreadloom.llm.words import Words, sequence_hashes

_MAX_DOC_ID = np.iinfo(np.int64).max
_RESOLVED_MARKER = -1
_DUPLICATE_FIELDS = {"places": np.int32}
_CANDIDATE_FIELDS = {
    "checks": np.uint64,
    "doc_ids": np.int64,
    "starts": np.int64,
    **_DUPLICATE_FIELDS,
}
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or the same id and a smaller start offset. Windows are
    compared on the original input. One hash routes each window to a task of bounded size, where an
    independent 64-bit hash identifies it. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single spaces.

    Null, empty and short texts have no windows, so no words are removed from them. Windows with
    the same id and start offset tie and do not remove each other, so duplicate rows get identical
    results. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    bands = blocks.bands
    sketch = CountMinSketch(blocks.bands)
    estimates = sketch.replies(blocks, partial(_window_fingerprints, window))
    find_candidates = partial(_find_candidate_windows, sketch, window)
    candidates = blocks.map_with(
        estimates, find_candidates, bands.schema(_CANDIDATE_FIELDS)
    )
    repeats = bands.answer(
        candidates, _CANDIDATE_FIELDS, _find_duplicate_windows, _DUPLICATE_FIELDS
    )
    deduplicated = blocks.map_with(
        repeats, partial(_remove_duplicate_spans, bands, window), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _window_fingerprints(window: int, block: pa.Table) -> np.ndarray:
    words = Words(block["text"])
    return sequence_hashes(words.hashes(), words.window_starts(window), window)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that word positions are the same in every pass."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_candidate_windows(
    sketch: CountMinSketch, window: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return the windows that the sketch flags as possible duplicates, keyed by target slice.

    Duplicates within the block are resolved locally, and only their positions are routed through
    the slice with the same number as the block. This limits skew: even a passage that makes up a
    third of the corpus is sent to its slice only once per block.
    """
    block = _sort_block(block)
    words = Words(block["text"])
    hashes = words.hashes()
    positions = words.window_starts(window)
    fingerprints = sequence_hashes(hashes, positions, window)
    candidate_indices = np.flatnonzero(sketch.estimates(fingerprints, replies) > 1)
    positions = positions[candidate_indices]
    slices = sketch.slice_of(fingerprints[candidate_indices])
    doc_indices = words.owners()[positions]
    check_hashes = sequence_hashes(hashes, positions, window, seed=1)
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices]
    starts = positions - words.offsets[doc_indices]
    block_id = block["block"][0].as_py()
    is_local_duplicate = _has_earlier_duplicate(check_hashes, doc_ids, starts)
    entries = {
        "block": np.full(len(positions), block_id),
        "slice": np.where(is_local_duplicate, block_id, slices),
        "checks": np.where(is_local_duplicate, 0, check_hashes),
        "doc_ids": doc_ids,
        "starts": np.where(is_local_duplicate, _RESOLVED_MARKER, starts),
        "places": positions.astype(np.int32),
    }
    return sketch.bands.rows(entries)


def _find_duplicate_windows(entries: EntryArrays) -> EntryArrays:
    """Group one slice's candidates exactly and return each duplicate's block and position."""
    is_duplicate = entries["starts"] == _RESOLVED_MARKER
    unresolved = np.flatnonzero(~is_duplicate)
    windows = [entries[name][unresolved] for name in ("checks", "doc_ids", "starts")]
    is_duplicate[unresolved] = _has_earlier_duplicate(*windows)
    return {
        name: entries[name][is_duplicate]
        for name in ("block", "slice", *_DUPLICATE_FIELDS)
    }


def _has_earlier_duplicate(
    check_hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at a smaller ``(doc_id, start)``."""
    group_ids, unique_hashes = pd.factorize(check_hashes)

    def is_group_min(values: np.ndarray) -> np.ndarray:
        group_min = np.full(len(unique_hashes), _MAX_DOC_ID)
        np.minimum.at(group_min, group_ids, values)
        return values == group_min[group_ids]

    return ~is_group_min(np.where(is_group_min(doc_ids), starts, _MAX_DOC_ID))


def _remove_duplicate_spans(
    bands: BandLayout, window: int, block: pa.Table, repeats: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    words = Words(block["text"])
    positions = bands.entries(repeats, _DUPLICATE_FIELDS)["places"].astype(np.int64)
    starts, ends = merge_spans(positions, positions + window)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    offsets = np.searchsorted(np.flatnonzero(keep_mask), words.offsets)
    kept_words = pa.ListArray.from_arrays(
        offsets.astype(np.int32), words.spellings().filter(keep_mask)
    )
    result = {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(offsets),
        "kept_text": pc.binary_join(kept_words, b" "),
    }
    return pa.table(result)
