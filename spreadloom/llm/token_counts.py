"""Cached token counting, so that the same content is encoded only once per tokenizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from spreadloom.llm.texts import content_digest, doc_id, map_texts, text_or_empty
from spreadloom.llm.tokenizing import TokenizerFile
from spreadloom.operators.joins import lookup_join, broadcast_if_small
from spreadloom.shared import materialize
from spreadloom.sources.saved import VersionedTable

_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


class CountCache:
    """Token counts keyed by tokenizer version and content digest, in a folder on shared storage.

    An append becomes visible only once it completes. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder)

    def read(self, version: str) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` rows for the given tokenizer version."""
        entries = self._table.read_if_saved()
        if entries is None:
            entries = self._table.spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        return entries.filter(col("tokenizer") == version).drop("tokenizer")

    def append(self, version: str, counts: DataFrame) -> None:
        self._table.append(
            counts.select(lit(version).alias("tokenizer"), "digest", "n_tokens")
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: CountCache,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the tokens in each full text, encoding only distinct content that is not yet cached.

    The content is the text with nulls replaced by empty strings, passed through ``normalize`` if
    given. No other normalization is applied by default, since any character can affect the count.
    Returns ``doc_id`` and the content's ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null and empty texts have zero tokens. Ids do not affect the counts, so null and duplicate ids
    are passed through. Other columns are ignored. Empty input returns no rows and caches nothing.
    """
    content = normalize(text_or_empty()) if normalize else text_or_empty()
    content = coalesce(content, lit("")).cast("binary")
    digest = content_digest(content).alias("digest")
    hashed_docs = docs.select(
        struct(doc_id()).alias("row"), digest, content.alias("text")
    )
    digests = materialize(
        hashed_docs.select("row", "digest", octet_length("text").alias("n_bytes"))
    )

    row_counts = digests.groupBy("digest", "row").count()
    representatives = row_counts.groupBy("digest").agg(
        F.min(struct("count", "row")).alias("holder")
    )
    cache_misses = representatives.join(
        cache.read(tokenizer.version), "digest", "left_anti"
    )
    cache_misses = materialize(cache_misses.select("digest", "holder.*"))
    if not cache_misses.isEmpty():
        cache.append(
            tokenizer.version,
            _compute_token_counts(
                _get_uncached_texts(cache_misses, hashed_docs), tokenizer
            ),
        )

    token_counts = cache.read(tokenizer.version).join(
        representatives, "digest", "left_semi"
    )
    with_counts = lookup_join(digests, token_counts, ["digest"], "row")
    return with_counts.select("row.doc_id", col("n_bytes").cast("long"), "n_tokens")


def _get_uncached_texts(cache_misses: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Return one text per uncached digest.

    Each text is read from its representative row, to avoid shuffling all copies to one task.
    """

    def lookup_texts(representatives: DataFrame) -> DataFrame:
        lookup_keys = broadcast_if_small(representatives.drop("count"))
        return hashed_docs.join(lookup_keys, ["digest", "row"], "left_semi").select(
            "digest", "text"
        )

    texts = lookup_texts(cache_misses.filter("count = 1"))
    duplicated_misses = cache_misses.filter("count > 1")
    if duplicated_misses.isEmpty():
        return texts
    return texts.unionByName(lookup_texts(duplicated_misses).dropDuplicates(["digest"]))


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.for_tasks(texts.sparkSession)
    return map_texts(
        texts,
        lambda chunk: {"n_tokens": np.diff(get_encoder().encode(chunk["text"])[1])},
        "n_tokens long",
    )
