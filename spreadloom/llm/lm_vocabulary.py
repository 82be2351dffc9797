"""Language model vocabulary: token keys, corpus counts and symbol ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log

from spreadloom.llm.arrays import mix64, unpack
from spreadloom.llm.gru import NUM_RARE_CLASSES
from spreadloom.llm.texts import iter_chunks
from spreadloom.llm.words import Words
from spreadloom.shared import spool

CHUNK_BYTES = 8 << 20

_END_KEY = 0
_CLASS_MASK = NUM_RARE_CLASSES - 1


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per lowercased word and end-of-text token, plus per-text offsets.

    The low bits of a key encode the suffix class, a hash of the word's last two bytes. Suffixes are
    a strong signal of language, inflection and punctuation, and are available for unseen words too.
    """
    words = Words(texts, lower=True)
    byte_pairs = np.ndarray(len(words.raw) - 1, "<u2", words.raw, strides=(1,))
    suffixes = byte_pairs[words.ends - 2]
    suffixes[words.ends - words.starts == 1] >>= 8
    suffix_classes = mix64(np.arange(1 << 16, dtype=np.uint64)) & _CLASS_MASK
    keys = words.hashes() & ~np.uint64(_CLASS_MASK) | suffix_classes[suffixes]
    keys = np.insert(keys.view(np.int64), words.offsets[1:], _END_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


def count_token_keys(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``key`` in the packed ``keys`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES, "keys"):
            keys, counts = np.unique(
                unpack(chunk["keys"], np.int64)[0], return_counts=True
            )
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = documents.select("keys").mapInArrow(
        count_partition, "key long, count long"
    )
    return spool(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "token-counts"
    )


class Vocabulary:
    """Counts of the most frequent tokens, plus corpus-wide totals per suffix class."""

    def __init__(
        self,
        shortlist: int,
        keys: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
        distinct: np.ndarray,
    ) -> None:
        self.shortlist = shortlist
        self.arrays = (keys, counts, tokens, distinct)
        self.n_tokens = int(tokens.sum())
        self.n_distinct = int(distinct.sum())
        self._index = pd.Index(keys)
        self._counts = np.append(counts, 0)

        # Apply add-one smoothing to every token and to one unseen word per class.
        top_counts = counts[:shortlist]
        classes = keys[:shortlist] & _CLASS_MASK
        self.symbol_counts = np.zeros(shortlist + NUM_RARE_CLASSES)
        self.symbol_counts[: len(top_counts)] = top_counts + 1
        shortlist_totals = np.bincount(
            classes, top_counts + (top_counts > 0), NUM_RARE_CLASSES
        )
        self.symbol_counts[shortlist:] = tokens + distinct + 1 - shortlist_totals

    @classmethod
    def most_frequent(cls, counts: DataFrame, size: int, shortlist: int) -> Vocabulary:
        """Build a vocabulary from the end token and all tokens above a count threshold.

        The threshold is chosen to keep at most ``size`` tokens besides the end token.
        """
        key, count = col("key"), col("count")
        # Log-scale buckets, each 2% wide, keep the histogram small for any corpus.
        bucket = floor(log(1.02, count))
        grouped = counts.groupBy(
            bucket.alias("band"), key.bitwiseAND(_CLASS_MASK).alias("ending")
        )
        histogram = grouped.agg(
            F.sum(count).alias("tokens"), F.count("*").alias("distinct")
        )
        histogram = histogram.toArrow().to_pandas()
        cumulative_distinct = (
            histogram.groupby("band")["distinct"].sum().iloc[::-1].cumsum()
        )
        cutoff_bucket = int(
            max(cumulative_distinct.index[cumulative_distinct > size], default=-1)
        )

        top_tokens = counts.where(
            (bucket > cutoff_bucket) | (key == _END_KEY)
        ).toArrow()
        keys = top_tokens["key"].to_numpy()
        key_counts = top_tokens["count"].to_numpy()
        if not len(keys):
            keys = np.array([_END_KEY])
            key_counts = np.array([0])
        order = np.lexsort((keys, -key_counts, keys != _END_KEY))
        totals = (
            histogram.groupby("ending")
            .sum()
            .reindex(range(NUM_RARE_CLASSES), fill_value=0)
        )
        tokens, distinct = totals[["tokens", "distinct"]].to_numpy().T
        return cls(shortlist, keys[order], key_counts[order], tokens, distinct)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol id and count. Out-of-vocabulary tokens have count zero."""
        ranks = self._index.get_indexer(keys)
        in_shortlist = (ranks >= 0) & (ranks < self.shortlist)
        symbols = np.where(in_shortlist, ranks, self.shortlist + (keys & _CLASS_MASK))
        return symbols.astype(np.int16), self._counts[ranks]
