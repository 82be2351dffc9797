import random
from collections import Counter
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from spreadloom.llm.packing import (
    SumOfSquaresPacker,
    limit_padding,
    pack_documents,
    place_documents,
)
from spreadloom.llm.texts import with_random_key
from tests.llm import brute
from tests.llm.corpora import make_document_rows, make_edge_case_rows, table

END_ID, PAD_ID = 70_000, 9


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    packer = SumOfSquaresPacker(12)
    tokens_per_window = Counter()
    for length, expected in zip(lengths, brute.sum_of_squares_offsets(lengths, 12)):
        window_index, offset = packer.place(length)
        assert offset == expected == tokens_per_window[window_index]
        tokens_per_window[window_index] += length


def test_padding_is_under_one_percent_for_typical_lengths():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(2048)
    lengths = [int(rng.lognormvariate(6, 1)) % 2048 + 1 for _ in range(15_000)]
    for length in lengths:
        packer.place(length)
    assert sum(lengths) > 0.99 * 2048 * packer.n_windows


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=60),
    st.sampled_from([0, 0.125, 0.5]),
)
def test_limit_padding_preserves_tokens_and_splits_at_most_once_per_window(
    doc_tokens, max_padding
):
    before = place_documents(np.array(doc_tokens), 12)
    after = limit_padding(before, 12, max_padding)
    tokens_per_doc = Counter()
    tokens_per_window = Counter()
    for doc_index, start, length in sorted(zip(after.owner, after.start, after.length)):
        assert start == tokens_per_doc[doc_index] and length > 0
        tokens_per_doc[doc_index] += length
    for window_index, offset, length in sorted(
        zip(after.window, after.offset, after.length)
    ):
        assert offset == tokens_per_window[window_index]
        tokens_per_window[window_index] += length
    assert list(tokens_per_doc.values()) == doc_tokens
    assert (
        list(tokens_per_window) == list(range(len(tokens_per_window)))
        and max(tokens_per_window.values()) <= 12
    )
    assert 12 * len(tokens_per_window) - sum(doc_tokens) <= max(
        11, max_padding * sum(doc_tokens)
    )
    assert len(after.owner) - len(before.owner) < len(tokens_per_window)


def test_limit_padding_is_noop_when_within_limit():
    placements = place_documents(
        np.random.default_rng(0).integers(1, 3000, 20_000), 2048
    )
    assert np.array_equal(limit_padding(placements, 2048, 0.05), placements)


def test_documents_just_over_half_window_are_split_to_meet_padding_limit(
    spark, tokenizer
):
    text = "a b c d e f g h i j"
    docs_df = table(spark, make_document_rows([text] * 200))
    assert pack_documents(docs_df, tokenizer, END_ID, 20).count() == 200
    sequences = pack_documents(
        docs_df, tokenizer, END_ID, 20, max_padding=0.01
    ).collect()
    assert len(sequences) == 111
    chunks = sorted(
        (doc_id, start, row.ids[4 * offset : 4 * (offset + length)])
        for row in sequences
        for doc_id, start, length, _, offset in row.pieces
    )
    token_ids = (
        Tokenizer.from_buffer(tokenizer.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    reassembled_ids = np.frombuffer(b"".join(chunk[2] for chunk in chunks), "<u4")
    assert reassembled_ids.tolist() == [*token_ids, END_ID] * 200


@pytest.mark.parametrize(("window", "shard_bytes"), [(100, 20_000), (2048, 1 << 25)])
def test_each_edge_case_token_is_packed_exactly_once(
    odd_docs, tokenizer, window, shard_bytes
):
    sequences = pack_documents(
        odd_docs, tokenizer, END_ID, window, PAD_ID, shard_bytes
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual, expected = Counter(), Counter()
    for row in sequences:
        token_ids = tuple(np.frombuffer(row.ids, "<u4").tolist())
        *offsets, total = accumulate((chunk.length for chunk in row.pieces), initial=0)
        assert (
            offsets == [chunk.offset for chunk in row.pieces]
            and total == row.n_tokens <= window
        )
        assert token_ids[total:] == (PAD_ID,) * (
            0 if total.bit_count() == 1 else window - total
        )
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            actual[doc_id, doc_tokens, start, token_ids[offset : offset + length]] += 1
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.definition)
    for doc_id, text, _ in make_edge_case_rows():
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        for chunk_index, chunk in enumerate(batched(token_ids, window)):
            expected[doc_id, len(token_ids), chunk_index * window, chunk] += 1
    assert actual == expected


def test_pads_only_non_power_of_two_lengths(spark, tokenizer):
    for n_words, expected_lengths in [(7, [8]), (8, [12]), (11, [12]), (12, [1, 12])]:
        sequences_df = pack_documents(
            table(spark, make_document_rows(["a " * n_words])), tokenizer, END_ID, 12
        )
        assert (
            sorted(len(row.ids) // 4 for row in sequences_df.collect())
            == expected_lengths
        )


def test_packing_is_independent_of_input_partitioning(odd_docs, tokenizer):
    original, repartitioned = (
        sorted(pack_documents(docs_df, tokenizer, END_ID, shard_bytes=50_000).collect())
        for docs_df in (odd_docs, odd_docs.repartition(7))
    )
    assert original == repartitioned


def test_random_key_salts_skewed_null_ids(spark, without_broadcasts):
    doc_id_col = when(col("id") % 3 > 0, col("id") % 10).alias("doc_id")
    keys_df = with_random_key(
        spark.range(6000, numPartitions=6).select(doc_id_col)
    ).distinct()
    key_counts = dict(keys_df.groupBy("doc_id").count().collect())
    assert key_counts == {None: 6, **dict.fromkeys(range(10), 1)}


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer, END_ID).collect() == []
