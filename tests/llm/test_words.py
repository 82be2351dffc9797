from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm.arrays import merge_spans, pack, segment_sums, unpack
from spreadloom.llm.count_min import DocumentBlocks, CountMinSketch
from spreadloom.llm.texts import iter_chunks
from spreadloom.llm.words import ASCII_NON_ALPHANUMERIC, Words, sequence_hashes
from tests.llm import brute
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

TEXTS = st.lists(st.text("aAbé字\x00\x1c_ \n\v ", max_size=30), max_size=6)


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    cases = [
        (Words(to_binary_array(texts)), brute.words),
        (
            Words(to_binary_array(texts), ASCII_NON_ALPHANUMERIC, lower=True),
            brute.alphanumeric_words,
        ),
    ]
    for words, split in cases:
        assert words.spellings().to_pylist() == [
            w.encode() for t in texts for w in split(t)
        ]
        assert words.counts.tolist() == [len(split(text)) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_are_equal_iff_windows_are_equal(texts, width):
    words = Words(to_binary_array(texts))
    hashes = sequence_hashes(words.hashes(), words.window_starts(width), width).tolist()
    windows = [
        window for text in texts for window in brute.ngrams(brute.words(text), width)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "a" * position + "b" + "a" * suffix_length
        for position in range(70)
        for suffix_length in (0, 5, 60)
    ]
    assert len(set(Words(to_binary_array(words)).hashes())) == len(words)


def test_handles_empty_segments_and_sliced_packed_arrays():
    values = np.arange(5, dtype=np.uint32)
    offsets = np.array([0, 0, 2, 2, 5, 5])
    assert segment_sums(values, offsets).tolist() == [0, 1, 0, 9, 0]
    unpacked = unpack(pack(values, offsets)[2:], np.uint32)
    assert [array.tolist() for array in unpacked] == [[2, 3, 4], [0, 0, 3, 3]]


def test_merges_nested_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(
        np.array([20, 0, 2, 9, 12]), np.array([21, 10, 3, 12, 15])
    )
    assert list(zip(starts, ends)) == [(0, 15), (20, 21)]


def test_chunks_split_on_text_boundaries():
    texts = ["a" * size for size in (0, 4, 4, 4, 50, 1, 0)]
    chunks = list(iter_chunks([pa.record_batch({"text": to_binary_array(texts)})], 10))
    assert [len(chunk) for chunk in chunks] == [4, 1, 2]


def test_sketch_never_underestimates_and_rarely_overestimates(odd_docs, either_route):
    blocks = DocumentBlocks(odd_docs, block_bytes=20_000)
    sketch = CountMinSketch(blocks.bands)
    replies_df = sketch.replies(blocks, lambda block: Words(block["text"]).hashes())

    def estimate_counts(block, block_replies):
        words = Words(block["text"])
        estimates = sketch.estimates(words.hashes(), block_replies).astype(np.int64)
        return pa.table({"word": words.spellings(), "estimate": estimates})

    result = (
        blocks.map_with(replies_df, estimate_counts, "word binary, estimate long")
        .distinct()
        .collect()
    )
    counts = Counter(
        word for _, text, _ in make_edge_case_rows() for word in brute.words(text)
    )
    errors = [estimate - counts[word.decode()] for word, estimate in result]
    assert len(errors) == len(counts)
    assert min(errors) == 0 and np.mean(np.array(errors) > 0) < 0.03


def test_bands_limit_rows_per_block_to_sqrt_of_slice_count(spark):
    blocks = DocumentBlocks(
        table(spark, make_document_rows([generate_text(0, 400)] * 100)),
        block_bytes=2500,
    )
    replies_df = CountMinSketch(blocks.bands).replies(
        blocks, lambda block: Words(block["text"]).hashes()
    )
    max_rows_per_block = max(
        Counter(row.block for row in replies_df.collect()).values()
    )
    assert blocks.count > 80 and max_rows_per_block <= blocks.count**0.5 + 1
