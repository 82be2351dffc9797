import hashlib
import zlib
from itertools import accumulate

import pytest

import corpus_pipeline
from spreadloom.llm import queries
from spreadloom.llm.token_files import read_token_files
from spreadloom.shared import materialize
from tests.llm.corpora import (
    replace_words,
    to_sorted_tuples,
    make_document_rows,
    generate_text,
    table,
)

# Synthetic corpus: 40 clean texts, then low-quality texts, a duplicate, a near-duplicate, a contaminated text and a null.
BENCHMARK_ITEM = generate_text("item", 15)
CLEAN_TEXTS = [
    f"{generate_text(0, 120)} Mail a@example.org",
    *(generate_text(seed, 120) for seed in range(1, 40)),
]
DIRTY_TEXTS = [
    *("!! ".join(generate_text(seed, 80).split()).upper() for seed in range(50, 56)),
    *(
        CLEAN_TEXTS[3],
        replace_words(CLEAN_TEXTS[4], 0, 1),
        f"{generate_text(60, 90)} {BENCHMARK_ITEM}",
        None,
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, make_document_rows(CLEAN_TEXTS + DIRTY_TEXTS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(7, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_writes_only_clean_documents_to_token_files(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.TOKEN_OUTPUT_DIR_CONF_KEY, str(tmp_path))
    result = sorted(corpus_pipeline.run(session, folder).collect())
    assert {row.doc_id for row in result} == set(range(len(CLEAN_TEXTS)))
    assert len(result) == 1.5 * len(CLEAN_TEXTS)
    stored_rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [row.ids_crc32 for row in result] == [
        zlib.crc32(row.ids) for row in stored_rows
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, no_docs, folder, name, stage):
    result_df = materialize(stage(spark, no_docs, folder))
    assert result_df.isEmpty()
    assert result_df.columns == no_docs.columns or name == corpus_pipeline.STAGES[-1][0]


LONG = (1, generate_text("long", 40_000), "web")
TIED = [(2, generate_text(seed, 60), None) for seed in (70, 71)]
REPEATED = (3, CLEAN_TEXTS[1], "web")
NAMELESS = (None, CLEAN_TEXTS[2], "web")
EMPTY = (4, None, "web")
CONTAMINATED_ROW = (5, f"{generate_text('leak', 30_000)} {BENCHMARK_ITEM}", "web")
ODD = [LONG, *TIED, REPEATED, REPEATED, NAMELESS, EMPTY, CONTAMINATED_ROW]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", EMPTY),
        ("near_duplicates", REPEATED),
        ("decontamination", CONTAMINATED_ROW),
    ],
    ids=["quality", "near_duplicates", "decontamination"],
)
def test_filter_stage_drops_only_expected_edge_case_row(spark, folder, name, dropped):
    docs_df = table(spark, ODD)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        [dropped, *(row[:3] for row in filtered_df.collect())]
    ) == to_sorted_tuples(ODD)


def test_all_edge_case_rows_are_mixed_and_written(spark, folder):
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, table(spark, ODD), folder)
    )
    rows = [row[:3] for row in mixed_df.collect()]
    assert set(rows) == set(ODD) and {
        rows.count(row) / ODD.count(row) for row in ODD
    } == {1, 2}
    written_rows = corpus_pipeline.write_tokens(spark, mixed_df, folder).collect()
    written_rows.sort(key=lambda row: row.start)
    assert to_sorted_tuples(row[:1] for row in written_rows) == to_sorted_tuples(
        row[:1] for row in rows
    )
    assert [row.start for row in written_rows] == [
        0,
        *accumulate(row.n_tokens for row in written_rows[:-1]),
    ]


def test_contamination_and_pii_reports_include_match_digests(spark, folder):
    (contaminated_row,) = (
        queries.benchmark_contamination(spark, folder).filter("contaminated").collect()
    )
    assert contaminated_row == (48, 105, 15, 1, hashlib.sha256(b"7").hexdigest(), True)
    (pii_row,) = queries.personal_data(spark, folder).filter("spans != ''").collect()
    span = f"email:{len(CLEAN_TEXTS[0]) - 13}:{len(CLEAN_TEXTS[0])}"
    assert pii_row == (0, 1, 0, 0, 0, hashlib.sha256(span.encode()).hexdigest(), span)
