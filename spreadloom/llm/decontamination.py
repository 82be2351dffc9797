"""Detect and remove benchmark contamination using an FM-index over each shard of the corpus.

The corpus is scanned once, regardless of benchmark size. Each shard is indexed once and searched
only for phrases whose fingerprints it contains. Matching compares the actual tokens, not hashes.

If the phrases' measured size is small enough, they are broadcast and each shard is indexed without
a shuffle. Otherwise, a Bloom filter rules out most documents, the remaining candidates are
partitioned into shards, and each shard is joined to its candidate phrases.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadloom.llm.arrays import merge_spans, concat_ranges, segment_sums
from spreadloom.llm.fm_index import FmIndex
from spreadloom.llm.phrases import (
    BenchmarkPhrases,
    passes,
    window_fingerprints,
    tokenize_words,
)
from spreadloom.llm.texts import (
    doc_id,
    map_texts,
    cache_per_worker,
    text_bytes,
    row_struct,
)
from spreadloom.llm.words import Words
from spreadloom.operators.joins import fits_broadcast, salted_join
from spreadloom.shared import spool

SHARD_BYTES = 2 << 20

_BOUNDARY, _FIRST_WORD = 1, 2
_MATCHES_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>,"
    " clean_text binary"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in the documents.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``window`` is matched as a
    single phrase. Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (sorted as
    strings), ``spans`` (merged word index ranges to remove), and ``clean_text`` (the text with
    those spans removed, or null if there are no matches).

    Null and empty texts have no words in either input. Duplicate items are listed once, and items
    with a null id still match but are omitted from ``item_ids``. Each document row is evaluated
    independently, regardless of its id. Other columns are ignored. Empty ``docs`` produces no
    rows, and an empty ``benchmark`` produces no matches.
    """
    matches = _find_matches(docs.select(doc_id(), text_bytes()), benchmark, window)
    return matches.withColumn("clean_text", col("clean_text").cast("string"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving all columns."""
    matches = _find_matches(docs.select(row_struct()), benchmark, window)
    return matches.where("n_hit = 0").select("row.*")


def _find_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return the first column of ``docs``, followed by the match columns."""
    if window < 1:
        raise ValueError("a window has at least one word")
    phrases = BenchmarkPhrases(benchmark, window)
    if fits_broadcast(docs.sparkSession, phrases.n_bytes):
        return _find_matches_locally(docs, phrases)
    return _search_candidates(_bloom_prefilter(docs, phrases), phrases)


def _find_matches_locally(docs: DataFrame, phrases: BenchmarkPhrases) -> DataFrame:
    get_phrase_table = cache_per_worker(
        docs.sparkSession, pa.table, phrases.rows.toArrow()
    )
    widths = phrases.widths

    def search_shard(shard: pa.RecordBatch) -> dict:
        words = tokenize_words(shard["text"])
        phrase_hashes = get_phrase_table()["fingerprint"]
        shard_hashes = pa.chunked_array(
            [hashes for _, hashes in window_fingerprints(words, widths)]
        )
        is_in_shard = pc.is_in(
            phrase_hashes, shard_hashes.filter(pc.is_in(shard_hashes, phrase_hashes))
        )
        return _build_match_columns(
            shard["text"], words, get_phrase_table().filter(is_in_shard)
        )

    return map_texts(docs, search_shard, _MATCHES_SCHEMA, SHARD_BYTES)


def _bloom_prefilter(docs: DataFrame, phrases: BenchmarkPhrases) -> DataFrame:
    """Return each row's ``fingerprints`` that pass the Bloom filter, and its ``text`` if any do."""
    get_bloom_filter = cache_per_worker(
        docs.sparkSession, np.asarray, phrases.bloom_filter()
    )
    widths = phrases.widths

    def prefilter_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_words(batch["text"])
        windows = map(np.array, window_fingerprints(words, widths))
        bloom_hits = np.hstack(
            [ngrams[:, passes(get_bloom_filter(), ngrams[1])] for ngrams in windows]
        )
        starts, fingerprints = bloom_hits[:, np.argsort(bloom_hits[0])]
        offsets = np.searchsorted(starts, words.offsets)
        candidate_indices = pa.array(np.arange(len(batch)), mask=np.diff(offsets) == 0)
        return {
            "n_words": words.counts,
            "fingerprints": pa.ListArray.from_arrays(
                offsets.astype(np.int32), fingerprints
            ),
            "text": batch["text"].take(candidate_indices),
        }

    prefiltered = map_texts(
        docs, prefilter_batch, "n_words long, fingerprints array<long>, text binary"
    )
    return spool(
        prefiltered.withColumn("number", monotonically_increasing_id()), "sifted"
    )


def _search_candidates(prefiltered: DataFrame, phrases: BenchmarkPhrases) -> DataFrame:
    passthrough_field = prefiltered.schema[0]
    match_schema = StructType.fromDDL(_MATCHES_SCHEMA)
    arrow_schema = to_arrow_schema(match_schema)

    def search_shard(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        texts = shard["text"]
        matches = pa.Table.from_pydict(
            _build_match_columns(texts, tokenize_words(texts), shard_phrases),
            arrow_schema,
        )
        return matches.add_column(
            0, shard.field(passthrough_field.name), shard[passthrough_field.name]
        )

    candidates = prefiltered.where("text IS NOT NULL")
    n_shards = math.ceil(
        (candidates.agg(F.sum(length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    shard_id = pmod(xxhash64("number"), n_shards).alias("shard")
    shard_fingerprints = candidates.select(
        shard_id, explode("fingerprints").alias("fingerprint")
    ).distinct()
    candidate_phrases = salted_join(
        spool(shard_fingerprints, "asked"), phrases.rows, ["fingerprint"], "shard"
    )
    shards = candidates.select(passthrough_field.name, "text", shard_id).groupBy(
        "shard"
    )
    cogrouped = shards.cogroup(
        candidate_phrases.select("shard", "phrase", "item_id")
        .distinct()
        .groupBy("shard")
    )
    results = cogrouped.applyInArrow(
        search_shard, StructType([passthrough_field, *match_schema])
    )
    no_match_cols = lit(0), array(), array(), lit(None)
    return results.union(
        prefiltered.where("text IS NULL").select(
            passthrough_field.name, "n_words", *no_match_cols
        )
    )


def _build_match_columns(texts: pa.Array, words: Words, phrases: pa.Table) -> dict:
    # The index has a separator after each document, so no match or span can cross documents.
    doc_starts = words.offsets + np.arange(len(words.offsets))
    starts, ends, item_ids = _find_occurrences(words, doc_starts, phrases)
    starts, ends = merge_spans(starts, ends)
    offsets = np.searchsorted(starts, doc_starts)
    shift = np.repeat(doc_starts[:-1], np.diff(offsets))
    starts, ends = starts - shift, ends - shift
    clean_texts = [None] * len(texts)
    for doc_index in np.flatnonzero(np.diff(offsets)):
        doc_spans = slice(offsets[doc_index], offsets[doc_index + 1])
        text = texts[doc_index].as_py()
        clean_texts[doc_index] = _remove_spans(
            text, words, doc_index, starts[doc_spans], ends[doc_spans]
        )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(ends - starts, offsets),
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
        "clean_text": clean_texts,
    }


def _find_occurrences(
    words: Words, doc_starts: np.ndarray, phrases: pa.Table
) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Index a shard and return the match starts, match ends and matched item ids per document."""
    encoded = words.spellings().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
        )
    )

    phrase_words = tokenize_words(phrases["phrase"])
    symbols = (
        pc.index_in(phrase_words.spellings(), encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    in_vocab = np.flatnonzero(segment_sums(symbols < 0, phrase_words.offsets) == 0)
    low, high = index.search(
        symbols + _FIRST_WORD,
        phrase_words.offsets[in_vocab],
        phrase_words.counts[in_vocab],
    )

    # Deduplicate phrases shared by several items so that each is located only once.
    matched_phrases = in_vocab[low < high]
    matches = np.stack(
        [low[low < high], high[low < high], phrase_words.counts[matched_phrases]]
    )
    (low, high, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    starts = index.locate(concat_ranges(low, high - low))
    match_ids = np.repeat(np.arange(len(low)), high - low)
    occurrences = pd.DataFrame(
        {"match": match_ids, "text": np.searchsorted(doc_starts, starts, "right") - 1}
    )
    phrase_item_ids = phrases["item_id"].take(matched_phrases).to_numpy()
    items = pd.DataFrame(
        {"match": phrase_to_match.ravel(), "item": phrase_item_ids}
    ).dropna()
    item_ids = [set() for _ in words.counts]
    for hit in (
        occurrences.drop_duplicates().merge(items.drop_duplicates()).itertuples()
    ):
        item_ids[hit.text].add(hit.item)
    return starts, starts + lengths[match_ids], item_ids


def _remove_spans(
    text: bytes, words: Words, doc_index: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove word spans from one document, leaving the surrounding text unchanged."""
    first_word = words.offsets[doc_index]
    first_byte = words.text_starts[doc_index]
    keep_ends = [*(words.starts[first_word + starts] - first_byte), len(text)]
    keep_starts = [0, *(words.ends[first_word + ends - 1] - first_byte)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
