"""Score documents with a GRU language model trained on the whole corpus.

The model predicts a shortlist of frequent tokens directly. For any other word it predicts the
suffix class, and the probability within that class comes from exact corpus counts with add-one
smoothing. Counts of frequent words are broadcast and the rest are joined, so the join has no hot
keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from spreadloom.llm.arrays import pack, segment_sums, unpack
from spreadloom.llm.gru import Gru, GruConfig
from spreadloom.llm.lm_training import train
from spreadloom.llm.lm_vocabulary import (
    CHUNK_BYTES,
    Vocabulary,
    count_token_keys,
    compute_token_keys,
)
from spreadloom.llm.texts import (
    iter_chunks,
    doc_id,
    map_texts,
    cache_per_worker,
    text_bytes,
    with_random_key,
)
from spreadloom.shared import spool

# Symbols must fit in 16 bits and class ids in 8, which caps the number of shortlist classes.
_MAX_SHORTLIST_SIDE = 180
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, "
    "rare_keys array<long>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden_size: int = 16,
    bptt_steps: int = 16,
    epochs: int = 1,
    broadcast_words: int = 1 << 20,
    shortlist: int = 1024,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document in full.

    Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end token.
    Tokens are identified by a 64-bit key. The model has ``hidden_size`` units and truncates
    backpropagation to ``bptt_steps`` tokens. ``shortlist`` is rounded down to a perfect square. At
    most ``broadcast_words`` counts are broadcast. The texts are scanned once, and partitioning does
    not affect scores beyond floating-point rounding.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from an add-one
    smoothed unigram baseline, and ``score`` from the model.

    A null or empty text consists of only the end token. A null ``held_out`` is treated as false.
    Duplicate rows are each used for training and scored. If there are no training documents, scores
    come from the untrained model. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= shortlist <= _MAX_SHORTLIST_SIDE**2:
        raise ValueError(f"the shortlist has from 1 to {_MAX_SHORTLIST_SIDE**2} tokens")
    config = GruConfig(hidden_size, math.isqrt(shortlist))
    tokenized = _tokenize_documents(docs, held_out)
    train_docs = tokenized.filter("NOT held_out")
    counts = count_token_keys(train_docs)
    vocabulary = Vocabulary.most_frequent(counts, broadcast_words, config.shortlist)
    get_vocabulary = cache_per_worker(
        docs.sparkSession, Vocabulary, config.shortlist, *vocabulary.arrays
    )
    initial_model = Gru.untrained(config, vocabulary.symbol_counts)
    model = train(
        initial_model,
        _encode_symbols(train_docs, get_vocabulary),
        vocabulary.n_tokens,
        bptt_steps,
        epochs,
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES, "keys"):
            scores = _compute_partial_scores(
                model, get_vocabulary(), *unpack(chunk["keys"], np.int64)
            )
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "held_out")} | scores
            )

    scored = tokenized.mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
    with_row_ids = spool(
        scored.withColumn("number", monotonically_increasing_id()), "lm-scores"
    )
    return _add_rare_counts(with_row_ids, counts, vocabulary)


def _tokenize_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Tokenize each document into packed ``keys``. This is the only scan of the texts."""
    row = struct(doc_id(), coalesce(held_out, lit(False)).alias("held_out")).alias(
        "row"
    )
    rows = docs.select(row, text_bytes())
    tokenized = map_texts(
        rows,
        lambda chunk: {"keys": pack(*compute_token_keys(chunk["text"]))},
        "keys binary",
    )
    return spool(tokenized.select("row.*", "keys"), "lm-tokens")


def _encode_symbols(
    documents: DataFrame, get_vocabulary: Callable[[], Vocabulary]
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES, "keys"):
            keys, offsets = unpack(chunk["keys"], np.int64)
            symbols = pack(get_vocabulary().look_up(keys)[0], offsets)
            yield pa.record_batch({"draw": chunk["draw"], "symbols": symbols})

    return with_random_key(documents).mapInArrow(
        encode_batches, "draw long, symbols binary"
    )


def _compute_partial_scores(
    model: Gru, vocabulary: Vocabulary, keys: np.ndarray, offsets: np.ndarray
) -> dict:
    """Score texts, treating words outside the broadcast vocabulary as unseen."""
    symbols, counts = vocabulary.look_up(keys)
    log_counts = np.log10(counts + 1)
    log_class_sizes = np.log10(np.maximum(vocabulary.symbol_counts, 1))
    word_log_probs = np.where(
        symbols < vocabulary.shortlist, 0, log_counts - log_class_sizes[symbols]
    )
    within_class_scores = segment_sums(word_log_probs, offsets)
    rare_idx = np.flatnonzero(counts == 0)
    rare_offsets = np.searchsorted(rare_idx, offsets)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "log_counts": segment_sums(log_counts, offsets),
        "score": model.log_likelihoods(symbols, offsets) / math.log(10)
        + within_class_scores,
        "rare_keys": pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), keys[rare_idx]
        ),
    }


def _add_rare_counts(
    scored: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Correct both scores using the actual counts of the rare words that were scored as unseen."""
    rare_counts = scored.select("number", explode("rare_keys").alias("key")).join(
        counts, "key"
    )
    corrections = rare_counts.groupBy("number").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("credit")
    )
    correction = coalesce("credit", lit(0.0))
    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    return scored.join(corrections, "number", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + correction - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("score") + correction).alias("score"),
    )
