import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm import phrases
from spreadloom.llm.decontamination import drop_contaminated, find_contamination
from spreadloom.llm.fm_index import FmIndex, build_suffix_array
from tests.helpers import collect_sorted_rows
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    id_text_pairs,
    generate_text,
    table,
)

SYMBOLS = st.integers(1, 5)
BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic items: long, short, without words, duplicated, and with duplicate or null IDs.
BENCHMARK_ITEMS = [
    (10, generate_text("passage", 60).upper()),
    (9, generate_text("passage", 25).replace(" ", ", ")),
    (9, "Two-words"),
    *[(11, "again " * 12)] * 2,
    (12, None),
    (13, " ... "),
    (None, generate_text(2, 12)),
    (14, generate_text("absent", 30)),
    (15, "ba"),
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=200), st.sampled_from([1, 1 << 25]))
def test_suffix_array_is_sorted(text, scale):
    terminated_text = [*text, 0]
    expected = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert build_suffix_array(np.array(terminated_text) * scale).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=300), st.lists(SYMBOLS, min_size=1, max_size=3))
def test_fm_index_locates_all_occurrences(text, phrase):
    text = [*text, 1, 2, 3, 4, 5] * 5
    index = FmIndex(np.array(text))
    (low,), (high,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.fixture(params=["spark", "without_broadcasts"])
def either_size(request):
    """Run with and without broadcasting the phrases, covering the small- and large-benchmark paths."""
    request.getfixturevalue(request.param)


def test_edge_cases_match_brute_force_in_single_scan(spark, odd_docs, either_size):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = odd_docs.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    result_df = find_contamination(
        docs_df, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    expected = brute.contamination(
        id_text_pairs(make_edge_case_rows()), BENCHMARK_ITEMS
    )
    assert to_sorted_tuples(row[:4] for row in result_df.collect()) == to_sorted_tuples(
        expected
    )
    assert rows_read.value == len(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    benchmark_phrases = phrases.BenchmarkPhrases(
        table(spark, [(1, generate_text("many", 5000))], BENCHMARK_SCHEMA), 10
    )
    known_fingerprints = benchmark_phrases.rows.toArrow()["fingerprint"].to_numpy()
    random_fingerprints = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, 100_000
    )
    full_size_filter = benchmark_phrases.bloom_filter()
    assert (
        phrases.passes(full_size_filter, known_fingerprints).all()
        and phrases.passes(full_size_filter, random_fingerprints).mean() < 1e-3
    )
    monkeypatch.setattr(phrases, "_MOST_BLOCKS", 300)
    assert phrases.passes(benchmark_phrases.bloom_filter(), known_fingerprints).all()


def test_spans_merge_within_but_not_across_documents(spark, either_size):
    docs_df = table(
        spark, make_document_rows(["É: A b, c d! keep a b c", "b c d; a b", "c d"])
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, table(spark, [(1, "a b c d")], BENCHMARK_SCHEMA), window=3
    )
    actual = [
        (to_sorted_tuples(row.spans), row.clean_text)
        for row in sorted(result_df.collect())
    ]
    assert actual == [([(1, 5), (6, 9)], "É: ! keep "), ([(0, 3)], "; a b"), ([], None)]


def test_searches_all_shards_in_partition(spark, either_size):
    filler = "unrelated-words-of-some-length " * 20_000
    texts = [filler + ("Two words" if i % 3 == 0 else "") for i in range(10)]
    docs_df = table(spark, make_document_rows(texts)).coalesce(1)
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    hits = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "n_hit"
    )
    assert hits == [(i, 0 if i % 3 else 2) for i in range(10)]


def test_drops_only_contaminated_rows(spark, odd_docs, either_size):
    clean_df = drop_contaminated(
        odd_docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    hits = brute.contamination(id_text_pairs(make_edge_case_rows()), BENCHMARK_ITEMS)
    expected = [
        row for row, (_, _, n_hit, _) in zip(make_edge_case_rows(), hits) if not n_hit
    ]
    assert clean_df.columns == odd_docs.columns
    assert to_sorted_tuples(row[:3] for row in clean_df.collect()) == to_sorted_tuples(
        expected
    )


def test_handles_empty_documents_or_benchmark(spark, odd_docs, no_docs, either_size):
    assert (
        find_contamination(
            no_docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        odd_docs, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(make_edge_case_rows())
