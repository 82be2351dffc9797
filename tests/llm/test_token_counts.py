import pytest
import sentencepiece
from pyspark.sql.functions import trim

from spreadloom.llm.token_counts import CountCache, count_tokens
from spreadloom.llm.tokenizing import TokenizerFile
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    table,
)


@pytest.fixture(scope="module")
def pieces():
    return TokenizerFile("piece_bpe_32k.model")


@pytest.fixture
def cache(spark, tmp_path):
    return CountCache(spark, str(tmp_path / "cache"))


def test_edge_case_counts_match_sentencepiece(
    odd_docs, pieces, cache, without_broadcasts
):
    processor = sentencepiece.SentencePieceProcessor(model_proto=pieces.definition)
    rows = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        count_tokens(odd_docs, pieces, cache).collect()
    ) == to_sorted_tuples(expected)
    assert cache.read(pieces.version).count() == len({text for _, text in rows})


def test_encodes_only_cache_misses_and_caches_per_tokenizer(spark, pieces, cache):
    # No tokenizer produces this count, so it can only come from the cache.
    sentinel_df = spark.sql("SELECT unhex(sha2('old', 256)) AS digest, 99L AS n_tokens")
    cache.append(pieces.version, sentinel_df)
    docs_df = table(spark, make_document_rows(["old", " old ", "new", "new"]))

    def collect_counts(tokenizer):
        rows = count_tokens(docs_df, tokenizer, cache, normalize=trim).collect()
        return [row.n_tokens for row in sorted(rows)]

    assert collect_counts(pieces) == collect_counts(pieces) == [99, 99, 1, 1]
    assert cache.read(pieces.version).count() == 2
    assert collect_counts(TokenizerFile("byte_bpe_50k.json")) == [1, 1, 1, 1]


def test_empty_input_returns_no_rows(no_docs, pieces, cache):
    assert count_tokens(no_docs, pieces, cache).collect() == []
