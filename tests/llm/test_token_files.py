import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from spreadloom.llm import tokenizing
from spreadloom.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from spreadloom.llm.token_files import read_token_files, write_token_files
from spreadloom.llm.tokenizing import Encoder, TokenizerFile, WordEncoder
from tests.helpers import make_mounted_session, collect_sorted_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    table,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aΣ'sé1. \n\v\x1c\x85 ́字", "<|endoftext|>", "'ll"]
)


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return [
        encoder_cls(tokenizer.library, tokenizer.definition)
        for encoder_cls in (Encoder, WordEncoder)
    ]


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(EDGE_CASE_FRAGMENTS).map("".join) | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    column = pa.array([text.encode() for text in texts], pa.binary())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
        by_text, by_word = (
            [part.tolist() for part in encoder.encode(column)] for encoder in encoders
        )
    assert by_word == by_text


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TokenizerFile("byte_bpe_50k.json", by_word=True)


def test_frames_support_random_access_and_standard_zstd_decompression():
    contents = [b"first" * 50, b"", b"third"]
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in contents:
        writer.add(content)
    writer.finish(b"about")
    reader = FrameReader(stream)
    file_bytes = stream.getvalue()
    assert [reader.content(n) for n in (2, 1, 0)] == contents[
        ::-1
    ] and reader.metadata == b"about"
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)
    # These files are intentionally corrupted.
    altered = [file_bytes.replace(word, b"wrong") for word in (b"about", b"third")]
    for corrupted in (file_bytes[:-3], b"", *altered):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(corrupted)).content(2)


def test_edge_case_rows_round_trip_in_id_order(spark, odd_docs, tokenizer, tmp_path):
    manifest_df = write_token_files(
        odd_docs, tokenizer, str(tmp_path), end_id=1, file_tokens=4000
    )
    result = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 1])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        (row.doc_id, get_token_ids(row)) for row in result
    ) == to_sorted_tuples(expected)

    doc_ids = [row.doc_id for row in result]
    counts = [len(get_token_ids(row)) for row in result]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.n_tokens for row in result] == counts
    assert [row.start for row in result] == [0, *accumulate(counts[:-1])]
    assert manifest_df.count() > 5


def test_reads_only_requested_documents(spark, tokenizer, tmp_path):
    docs_df = table(spark, make_document_rows(["one", "two", "three"]))
    output_dir = str(tmp_path)
    entry = (
        write_token_files(docs_df, tokenizer, output_dir, end_id=70_000)
        .orderBy("start")
        .first()
    )
    # Intentionally corrupt the first frame.
    file_path = tmp_path / entry.name
    file_path.write_bytes(b"\0" + file_path.read_bytes()[1:])
    (row,) = read_token_files(spark, output_dir, [2, 99]).collect()
    assert (row.doc_id, row.start, get_token_ids(row)[1:]) == (2, 4, [70_000])
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, tokenizer, output_dir, end_id=1)


def test_seeded_order_is_deterministic_and_separates_duplicates(
    spark, tokenizer, tmp_path
):
    docs_df = table(spark, sorted(2 * make_document_rows(map(str, range(100)))))
    orders = []
    for name, input_df, seed in [
        ("a", docs_df, 1),
        ("b", docs_df.repartition(5), 1),
        ("c", docs_df, 2),
    ]:
        write_token_files(
            input_df, tokenizer, f"{tmp_path}/{name}", end_id=1, order_seed=seed
        )
        written_df = read_token_files(spark, f"{tmp_path}/{name}")
        orders.append(
            [doc_id for _, doc_id in collect_sorted_rows(written_df, "start", "doc_id")]
        )
    assert orders[0] == orders[1] != orders[2] and sorted(orders[0]) == sorted(
        2 * [*range(100)]
    )
    assert (np.diff(orders[0]) == 0).sum() < 6
    assert collect_sorted_rows(
        read_token_files(spark, f"{tmp_path}/a", [42]), "doc_id"
    ) == [(42,), (42,)]


def test_path_without_scheme_writes_frames_next_to_manifest(spark, tokenizer, tmp_path):
    session = make_mounted_session(spark, "/store", tmp_path)
    manifest_df = write_token_files(
        table(session, make_document_rows(["one"])), tokenizer, "/store/tokens", 1
    )
    names = {path.name for path in (tmp_path / "tokens").iterdir()}
    assert names == {"manifest", manifest_df.first().name}
    assert collect_sorted_rows(
        read_token_files(session, "/store/tokens"), "n_tokens"
    ) == [(2,)]


def test_empty_input_writes_empty_manifest(spark, no_docs, tokenizer, tmp_path):
    assert (
        write_token_files(no_docs, tokenizer, str(tmp_path), end_id=1).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
