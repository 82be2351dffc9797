"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates on a large corpus and reports everything as a
duplicate. This one is hash-partitioned into slices, and no process holds more than one at a time.
The corpus is partitioned into blocks. Each block emits a sparse local sketch: four bytes and a
count per distinct fingerprint. Each slice merges these and returns to every block its entries with
an estimated count above one. ``bands`` batches entries to keep per-row overhead low in both
shuffles, regardless of the number of slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from spreadloom.llm.arrays import mix64
from spreadloom.llm.bands import BandLayout, EntryArrays, take
from spreadloom.llm.texts import doc_id, text_or_empty, row_key, text_bytes

BLOCK_BYTES = 4 << 20
# A block writes at most one shuffle row per this many bytes of text (over a hundred words).
BAND_BYTES = 1 << 10

_MIN_BLOCK_BYTES = 256 << 10
_ROW_BYTES = 32
# A depth of three at a 25% load factor gives a false positive rate of about 1% for unique entries.
_SKETCH_DEPTH = 3
_COUNTERS_PER_ENTRY = 4
_MAX_COUNT = np.iinfo(np.uint16).max
_COUNTER_FIELDS = {"probes": np.uint32, "counts": np.uint16}


class DocumentBlocks:
    """Documents randomly partitioned into ``count`` blocks for processing in multiple passes.

    Each block is passed to Python as a table of ``block``, ``doc_id``, ``text_hash`` and ``text``.
    All passes within one query plan reuse the same shuffle. Duplicate texts are spread across
    all blocks.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        total_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 1
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
        )
        self.bands = BandLayout(self.count, block_bytes // BAND_BYTES)
        rows = docs.select(
            doc_id(), row_key()["text_hash"].alias("text_hash"), text_bytes()
        )
        row_hash = xxhash64("doc_id", "text_hash", spark_partition_id())
        partitioned = rows.withColumn(
            "block", pmod(row_hash, lit(self.count))
        ).repartition("block")
        self._grouped = partitioned.groupBy(col("block"))

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._grouped.applyInArrow(lambda block: func(block), schema)

    def map_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``replies`` by block and apply ``func`` to each pair."""
        cogrouped = self._grouped.cogroup(replies.groupBy(col("block")))
        return cogrouped.applyInArrow(
            lambda block, block_replies: func(block, block_replies), schema
        )


class CountMinSketch:
    """A sketch of 64-bit fingerprints. With one slice per block, each slice is block-sized."""

    def __init__(self, bands: BandLayout) -> None:
        self.bands = bands

    def replies(
        self, blocks: DocumentBlocks, fingerprint_fn: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Build the sketch over all blocks and return the rows that ``estimates`` reads."""

        def sketch_block(block: pa.Table) -> pa.Table:
            addresses = self._addresses(fingerprint_fn(block))
            addresses, counts = np.unique(addresses, return_counts=True)
            entries = {
                "block": np.full(len(counts), block["block"][0].as_py()),
                "slice": addresses >> 32,
                "probes": addresses.astype(np.uint32),
                "counts": np.minimum(counts, _MAX_COUNT).astype(np.uint16),
            }
            return self.bands.rows(entries)

        block_sketches = blocks.map(sketch_block, self.bands.schema(_COUNTER_FIELDS))
        return self.bands.answer(
            block_sketches, _COUNTER_FIELDS, _merge_slice_sketches, _COUNTER_FIELDS
        )

    def estimates(self, fingerprints: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return an upper bound on the count of each fingerprint in a block, capped at 65,535.

        All blocks get the same estimate for a fingerprint, and an estimate of one is exact.
        """
        duplicates = self.bands.entries(replies, _COUNTER_FIELDS)
        address_index = pd.Index(duplicates["slice"] << 32 | duplicates["probes"])
        counts = np.append(duplicates["counts"], np.uint16(1))
        return counts[address_index.get_indexer(self._addresses(fingerprints))]

    def slice_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return ((fingerprints >> 32) * np.uint64(self.bands.slices) >> 32).view(
            np.int64
        )

    def _addresses(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack the slice (high 32 bits) and the probe hash that selects counters (low 32 bits)."""
        return self.slice_of(fingerprints) << 32 | fingerprints.astype(np.uint32)


def _merge_slice_sketches(entries: EntryArrays) -> EntryArrays:
    """Merge the per-block sketches of one slice and return entries with an estimate above one."""
    hashes = entries["probes"].astype(np.uint64)
    counts = entries["counts"].astype(np.float64)
    width = np.uint64(_COUNTERS_PER_ENTRY * len(hashes))
    estimates = np.full(len(hashes), _MAX_COUNT, np.float64)
    for _ in range(_SKETCH_DEPTH):
        hashes = mix64(hashes)
        buckets = ((hashes >> 32) * width >> 32).view(np.int64)
        np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
    return take(
        entries | {"counts": estimates.astype(np.uint16)}, np.flatnonzero(estimates > 1)
    )
