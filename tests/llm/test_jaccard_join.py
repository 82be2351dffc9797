import random

import pytest

from spreadloom.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from tests.llm import brute
from tests.llm.corpora import (
    replace_words,
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    id_text_pairs,
    generate_text,
    table,
)


def test_edge_cases_match_brute_force(odd_docs, either_route):
    result = cluster_similar_documents(odd_docs, block_bytes=30_000).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.find_similar_documents(id_text_pairs(make_edge_case_rows()))
    )


def test_skewed_join_keys_preserve_all_links(spark, without_broadcasts):
    original = generate_text("family", 120)
    near_duplicates = [replace_words(original, seed, seed % 5) for seed in range(150)]
    rows = make_document_rows(
        [
            *near_duplicates,
            *[original] * 60,
            *(generate_text(seed, 50) for seed in range(20)),
        ]
    )
    result_df = cluster_similar_documents(
        table(spark, rows), block_bytes=20_000, tile_shingles=3000
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute.find_similar_documents(id_text_pairs(rows))
    )


def test_sets_near_threshold_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 10))) for _ in range(400)
    ]
    rows = make_document_rows([*texts, "1 2 3 4", "1 2 3 4 5", "6 7 8", "6 7 8 9"])
    result = cluster_similar_documents(
        table(spark, rows), shingle_words=1, tile_shingles=2000
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.find_similar_documents(id_text_pairs(rows), width=1)
    )
    assert [row.component_id for row in sorted(result)[-4:]] == [400, 400, 402, 403]


def test_edge_case_link_counts_match_brute_force(odd_docs):
    result = cluster_similar_documents(odd_docs, with_links=True).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.find_similar_documents(
            id_text_pairs(make_edge_case_rows()), with_links=True
        )
    )


def test_pairs_sharing_multiple_join_keys_and_tiles_are_counted_once(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(4, 13))) for _ in range(400)
    ]
    rows = make_document_rows(texts)
    result_df = cluster_similar_documents(
        table(spark, rows), 1, 70, with_links=True, tile_shingles=9000
    )
    expected = brute.find_similar_documents(id_text_pairs(rows), 1, 70, with_links=True)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(odd_docs)
    clustered_rows = list(zip(rows, brute.find_similar_documents(id_text_pairs(rows))))
    representatives = {
        row
        for row, (doc_id, size, component_id) in clustered_rows
        if size and doc_id == component_id
    }
    rows_without_words = [row for row, (_, size, _) in clustered_rows if not size]
    assert deduplicated_df.columns == odd_docs.columns
    assert to_sorted_tuples(
        row[:3] for row in deduplicated_df.collect()
    ) == to_sorted_tuples([*representatives, *rows_without_words])


@pytest.mark.parametrize("with_links", [False, True])
def test_empty_input_returns_no_rows(no_docs, with_links):
    assert cluster_similar_documents(no_docs, with_links=with_links).collect() == []


def test_rejects_fractional_threshold(no_docs):
    with pytest.raises(ValueError, match="percentage"):
        cluster_similar_documents(no_docs, percent=0.8)
