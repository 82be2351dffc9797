"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts the open windows (bins) at each fill level and places each piece so as to
minimize the sum of the squared counts. This keeps windows spread across fill levels, so almost
every piece finds a window it fills exactly. The corpus is hash-partitioned into shards, and each
shard is packed online in random order.

By default, only documents longer than a window are split. Some length distributions pack poorly
that way, such as many copies of a text just over half a window long. If a shard exceeds the
optional padding limit, its least-filled windows are redistributed into the largest remaining gaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, struct

from spreadloom.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    segment_sums,
    unpack,
)
from spreadloom.llm.texts import doc_id, map_texts, text_bytes, with_random_key
from spreadloom.llm.tokenizing import TokenizerFile

SHARD_BYTES = 32 << 20

_CHUNK_BYTES = 6 << 20
_ROW_BYTES = 64
_BATCH_TOKENS = 1 << 20
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to fixed-size windows and never moves them."""

    def __init__(self, window: int) -> None:
        self.window, self.n_windows = window, 0
        self._counts = np.zeros(window + 1)
        self._waiting: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its window index and its offset within that window."""
        level = self._best_level(length)
        if level:
            window_idx = self._waiting[level].pop()
            self._counts[level] -= 1
        else:
            window_idx, self.n_windows = self.n_windows, self.n_windows + 1
        if level + length < self.window:
            self._waiting[level + length].append(window_idx)
            self._counts[level + length] += 1
        return window_idx, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares, preferring the fullest on ties.

        Moving a window from a level with count ``a`` to one with count ``b`` adds
        (1 - 2a) + (2b + 1). New and full windows are not counted, so each omits one of these terms.
        """
        from_counts = self._counts[: self.window - length + 1]
        to_counts = self._counts[length:]
        delta = np.where(from_counts > 0, 1 - 2 * from_counts, np.inf)
        delta[0] = 0
        delta[:-1] += 2 * to_counts[:-1] + 1
        return len(delta) - 1 - int(delta[::-1].argmin())


class Placement(NamedTuple):
    """Per-piece arrays: document index, start in the document, length, window index and offset."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    def take(self, indexer: np.ndarray) -> Placement:
        return Placement(*(field[indexer] for field in self))


def place_documents(doc_tokens: np.ndarray, window: int) -> Placement:
    """Split each document into full windows plus a remainder, and pack the pieces in order."""
    n_pieces = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    packer = SumOfSquaresPacker(window)
    positions = np.array([packer.place(length) for length in lengths.tolist()])
    return Placement(doc_indices, starts, lengths, *positions.T)


def limit_padding(pieces: Placement, window: int, max_padding: float) -> Placement:
    """Drop the fewest windows needed to bring padding within the limit, and repack their pieces.

    Padding ends up at most ``max_padding`` per token, or less than one window in total. Moved pieces
    are concatenated and split at gap boundaries, so each gap causes at most one split. All other
    pieces stay in place, and the windows are renumbered consecutively.
    """
    levels = np.bincount(pieces.window, pieces.length).astype(np.int64)
    min_windows = levels.sum() / window
    n_kept = max(
        math.ceil(min_windows), int(min(min_windows * (1 + max_padding), len(levels)))
    )
    dropped_windows, kept_windows = np.split(
        np.argsort(levels, kind="stable"), [len(levels) - n_kept]
    )
    is_moved = np.isin(pieces.window, dropped_windows)
    moved = pieces.take(is_moved)

    piece_bounds = lengths_to_offsets(moved.length)
    gap_bounds = lengths_to_offsets(window - levels[kept_windows])
    bounds = np.union1d(piece_bounds, gap_bounds[gap_bounds < piece_bounds[-1]])
    split_points = bounds[:-1]
    piece_idx, gap_idx = (
        np.searchsorted(offsets, split_points, "right") - 1
        for offsets in (piece_bounds, gap_bounds)
    )
    repacked = Placement(
        owner=moved.owner[piece_idx],
        start=moved.start[piece_idx] + split_points - piece_bounds[piece_idx],
        length=np.diff(bounds),
        window=kept_windows[gap_idx],
        offset=levels[kept_windows[gap_idx]] + split_points - gap_bounds[gap_idx],
    )
    combined = Placement(*map(np.concatenate, zip(pieces.take(~is_moved), repacked)))
    return combined._replace(
        window=np.searchsorted(np.sort(kept_windows), combined.window)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
    max_padding: float = math.inf,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack into sequences of ``window`` token ids.

    Long documents are split into full windows plus a remainder. Each shard holds about
    ``shard_bytes`` of text and ends with on the order of a hundred partially filled windows, so
    larger shards produce less padding. If ``max_padding`` is set, more documents are split until
    each shard has at most that much padding per token, or less than one window of padding in total.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, ``ids`` as little-endian
    unsigned 32-bit integers, and the ordered ``pieces``. Each piece has its document's ``doc_id``
    and ``doc_tokens``, its ``start`` in the document, its ``length`` and its ``offset`` in the
    sequence. The ids are padded to the window size with ``pad_id``, unless ``n_tokens`` is a power
    of two. Results are deterministic regardless of input partitioning.

    A null or empty text produces only the end id. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    if not max_padding >= 0:
        raise ValueError("the limit on padding is zero or more")
    get_encoder = tokenizer.for_tasks(docs.sparkSession)
    rows = docs.select(doc_id(), text_bytes())
    total_bytes = rows.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)

    def encode(chunk: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder().encode(chunk["text"])
        return {
            "ids": pack(ids, offsets),
            "id_bytes": np.full(len(chunk), ids.itemsize),
        }

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _PackedShard(
            pa.Table.from_batches(batches), end_id, window, max_padding
        )
        windows_per_batch = math.ceil(_BATCH_TOKENS / window)
        for start, end in pairwise(
            [*range(0, shard.n_windows, windows_per_batch), shard.n_windows]
        ):
            id_column = {"sequence_id": np.arange(start, end) * n_shards + shard.number}
            yield pa.record_batch(id_column | shard.sequences(start, end, pad_id))

    keyed = with_random_key(rows).select(struct("doc_id", "draw").alias("row"), "text")
    encoded = map_texts(keyed, encode, "ids binary, id_bytes byte", _CHUNK_BYTES)
    sharded = encoded.select("row.*", "ids", "id_bytes").withColumn(
        "shard", pmod("draw", n_shards)
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _SEQUENCES_SCHEMA)


class _PackedShard:
    """One shard's documents, split and packed into windows, with pieces stored in output order."""

    def __init__(
        self, documents: pa.Table, end_id: int, window: int, max_padding: float
    ) -> None:
        documents = documents.sort_by(
            [(name, "ascending") for name in ("draw", "doc_id", "ids")]
        )
        self.number = documents["shard"][0].as_py()
        self._end_id = end_id
        self._window = window
        self._ids, offsets = unpack(documents["ids"], f"<u{documents['id_bytes'][0]}")
        doc_tokens = np.diff(offsets) + 1
        placement = limit_padding(
            place_documents(doc_tokens, window), window, max_padding
        )
        placement = placement.take(np.lexsort((placement.offset, placement.window)))
        self._firsts = lengths_to_offsets(np.bincount(placement.window))
        self.n_windows = len(self._firsts) - 1
        self._sources = offsets[placement.owner] + placement.start
        pieces = {
            "doc_id": documents["doc_id"].combine_chunks().take(placement.owner),
            "start": placement.start,
            "length": placement.length,
            "doc_tokens": doc_tokens[placement.owner],
            "offset": placement.offset,
        }
        self._pieces = pa.record_batch(pieces)

    def sequences(self, start_window: int, end_window: int, pad_id: int) -> dict:
        """Build the ``n_tokens``, ``ids`` and ``pieces`` columns for a half-open range of windows."""
        piece_slice = slice(self._firsts[start_window], self._firsts[end_window])
        pieces = self._pieces[piece_slice]
        bounds = self._firsts[start_window : end_window + 1] - piece_slice.start
        start, length, doc_tokens, offset = (
            column.to_numpy() for column in pieces.columns[1:]
        )
        n_tokens = segment_sums(length, bounds)
        sequence_offsets = lengths_to_offsets(
            np.where(n_tokens & n_tokens - 1, self._window, n_tokens)
        )
        dest_starts = np.repeat(sequence_offsets[:-1], np.diff(bounds)) + offset
        is_last = start + length == doc_tokens
        ids = np.full(sequence_offsets[-1], pad_id, "<u4")
        copy_lengths = length - is_last
        ids[concat_ranges(dest_starts, copy_lengths)] = self._ids[
            concat_ranges(self._sources[piece_slice], copy_lengths)
        ]
        ids[(dest_starts + copy_lengths)[is_last]] = self._end_id
        piece_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), pieces.to_struct_array()
        )
        return {
            "n_tokens": n_tokens,
            "ids": pack(ids, sequence_offsets),
            "pieces": piece_lists,
        }
