"""Test the corpus queries against DuckDB on sample tables and plain Python on edge-case rows."""

import zlib
from collections import Counter
from itertools import batched

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spreadloom.llm import queries, sql
from spreadloom.llm.tokenizing import TokenizerFile
from tests.helpers import assert_tables_equal
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_edge_case_rows,
    id_text_pairs,
    table,
)

# Maps each query to its reference SQL and a predicate that confirms the result is non-trivial.
CASES = {
    "benchmark_contamination": (sql.BENCHMARK_CONTAMINATION_SQL, "contaminated"),
    "repeated_passages": (sql.REPEATED_PASSAGES_SQL, "n_removed > 0"),
    "near_duplicate_texts": (sql.NEAR_DUPLICATE_TEXTS_SQL, "component_id < doc_id"),
    "spelling_variants": (sql.SPELLING_VARIANTS_SQL, "root <> word"),
    "filter_interactions": (
        sql.FILTER_INTERACTIONS_SQL,
        "redundant > 0 AND good_lost > 0",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, sample_dir, name):
    reference_sql, predicate = CASES[name]
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "labels"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'")
        expected = connection.sql(reference_sql).to_arrow_table()
        assert (
            0 < len(connection.from_arrow(expected).filter(predicate)) < len(expected)
        )
    assert_tables_equal(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


# Synthetic vectors with cosine similarity of about 0.935 and 0.925 to the first, plus some that
# cannot match.
VECTORS = [
    *(
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.38], 0),
        (3, [1.0, -0.41], 0),
        (4, [1.0, 0.0], 1),
    ),
    *((5, None, 0), (6, [0.0, 0.0], 0), (7, [1.0, 0.0], None)),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the edge-case tables and collects the result."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    table(spark, make_edge_case_rows()).write.parquet(f"{data_dir}/documents.parquet")
    vectors_df = table(spark, VECTORS, "vec_id long, embedding array<float>, label int")
    vectors_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return lambda query: query(spark, str(data_dir)).collect()


def test_embedding_dedup_uses_93_percent_cosine_threshold(answer):
    result = answer(queries.embedding_near_duplicates)
    assert to_sorted_tuples(row[:4] for row in result) == to_sorted_tuples(
        brute.near_duplicate_vectors(VECTORS)
    )


def test_holds_out_one_in_seven_documents_by_id_checksum(answer):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    result = to_sorted_tuples(row[:5] for row in answer(queries.language_model_scores))
    expected = brute.compute_unigram_scores(
        id_text_pairs(make_edge_case_rows()), is_held_out
    )
    assert result == to_sorted_tuples(row[:5] for row in expected)


def test_token_counts_flag_texts_over_context_length(answer):
    processor = SentencePieceProcessor(
        model_proto=TokenizerFile("piece_bpe_32k.model").definition
    )
    counts = [
        (n, len((t or "").encode()), len(processor.encode(t or "")))
        for n, t, _ in make_edge_case_rows()
    ]
    result = [(*row[:3], row.over_limit) for row in answer(queries.token_counts)]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (*row, row[2] > 4096) for row in counts
    )


def test_quality_scores_keep_prose_and_drop_junk(answer):
    kept_ids = {row.doc_id for row in answer(queries.quality_scores) if row.keep}
    junk_ids = {
        n
        for n, text, _ in make_edge_case_rows()
        if n and text in (None, "", "again " * 90, "x" * 3000)
    }
    assert kept_ids >= set(range(31)) and not kept_ids & junk_ids


def test_token_files_and_packed_sequences_match_token_id_checksums(answer, tokenizer):
    def length_and_checksum(ids):
        return len(ids), zlib.crc32(np.array(ids, "<u4"))

    reference_tokenizer = Tokenizer.from_buffer(tokenizer.definition)
    encoded = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 1])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    file_rows = [(row.doc_id, *row[2:]) for row in answer(queries.token_id_files)]
    assert to_sorted_tuples(file_rows) == to_sorted_tuples(
        (doc_id, *length_and_checksum(ids)) for doc_id, ids in encoded
    )
    assert to_sorted_tuples(
        row[:5] for row in answer(queries.packed_pieces)
    ) == to_sorted_tuples(
        (doc_id, 2048 * index, *length_and_checksum(piece), len(ids))
        for doc_id, ids in encoded
        for index, piece in enumerate(batched(ids, 2048))
    )


def test_sample_corpus_is_fully_packed_within_padding_limit(
    spark, sample_dir, tokenizer
):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.definition)
    texts = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    ids = {
        n: np.array([*reference_tokenizer.encode(text or "").ids, 1], "<u4")
        for n, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokens_read = Counter()
    for doc_id, start, length, checksum, *_ in sorted(pieces):
        assert (start, checksum) == (
            tokens_read[doc_id],
            zlib.crc32(ids[doc_id][start : start + length]),
        )
        tokens_read[doc_id] += length
    assert tokens_read == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert (
        2048 * len({piece.sequence_id for piece in pieces})
        <= 1.01 * tokens_read.total()
    )


def test_source_mix_matches_iterative_allocation_targets(answer):
    source_sizes = Counter()
    sampled_sizes = Counter()
    result = answer(queries.source_mix)
    for _, text, source in make_edge_case_rows():
        source_sizes[source] += len(brute.words(text))
    for row in result:
        sampled_sizes[row.source] += row.taken
    targets = brute.compute_mix_targets(source_sizes)
    assert {row.source: row.target for row in result} == pytest.approx(targets)
    for source, target in targets.items():
        max_size = max(
            row.size * result.count(row) for row in result if row.source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_size / 2
