import random

import pytest

from spreadloom.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    id_text_pairs,
    generate_text,
    table,
)


def get_shuffle_sizes(plan):
    """Return the bytes written by each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffle_sizes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffle_sizes(plan.plan())
    node_sizes = (
        [plan.metrics().apply("shuffleBytesWritten").value()]
        if node_name == "Exchange"
        else []
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return node_sizes + [
        size for child in children for size in get_shuffle_sizes(child)
    ]


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 22])
def test_edge_case_rows_match_brute_force_for_any_block_size(odd_docs, block_bytes):
    result = remove_repeated_passages(odd_docs, block_bytes=block_bytes).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.repeated_passages(id_text_pairs(make_edge_case_rows()))
    )


def test_dense_overlapping_repeats_match_brute_force(spark, either_route):
    rng = random.Random(1)
    rows = make_document_rows(
        " ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(80)
    )
    result = remove_repeated_passages(
        table(spark, rows), window=5, block_bytes=500
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.repeated_passages(id_text_pairs(rows), 5)
    )


def test_keeps_first_occurrence_and_shuffles_texts_once(spark, either_route):
    rows = make_document_rows(["a b c d", "x a\nb  c y", "a b", "p q r p q r", "A b c"])
    result_df = remove_repeated_passages(table(spark, rows), window=3, block_bytes=40)
    kept_texts = {row.doc_id: row.kept_text for row in result_df.collect()}
    assert kept_texts == {0: "a b c d", 1: "x y", 2: "a b", 3: "p q r", 4: "A b c"}
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("Scan ") == 1


def test_shuffle_size_stays_bounded_when_blocks_have_few_windows_per_slice(spark):
    rows = make_document_rows(generate_text(seed % 900, 400) for seed in range(1000))
    docs_df = table(spark, rows)
    expected = to_sorted_tuples(brute.repeated_passages(id_text_pairs(rows)))

    def measure_shuffles(n_blocks):
        block_bytes = sum(len(text) for _, text, _ in rows) // n_blocks
        result_df = remove_repeated_passages(docs_df, block_bytes=block_bytes)
        assert to_sorted_tuples(result_df.collect()) == expected
        return get_shuffle_sizes(result_df._jdf.queryExecution().executedPlan())

    sizes_few_blocks = measure_shuffles(8)
    sizes_many_blocks = measure_shuffles(200)
    assert len(sizes_many_blocks) == len(sizes_few_blocks) == 5
    assert sum(sizes_many_blocks) < 1.25 * sum(sizes_few_blocks)


def test_empty_input_returns_no_rows(no_docs, either_route):
    assert remove_repeated_passages(no_docs).collect() == []
