import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from spreadloom.llm.embedding_dedup import find_near_duplicate_vectors
from spreadloom.llm.multi_index import MultiIndex
from tests.llm import brute
from tests.llm.corpora import to_sorted_tuples, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(cluster_sizes, noise, width=16):
    """Generate vectors with Gaussian noise around each cluster centroid, alternating between two labels."""
    rng = np.random.default_rng(0)
    centroids = np.repeat(
        rng.standard_normal((len(cluster_sizes), width)), cluster_sizes, axis=0
    )
    vectors = centroids + noise * rng.standard_normal(centroids.shape)
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def test_nearest_cells_are_ordered_by_distance():
    points = np.random.default_rng(0).standard_normal((200, 7))
    index = MultiIndex.fit(points, 5)
    first_codebook, second_codebook = index.codebooks
    centroids = np.array([[*a, *b] for a in first_codebook for b in second_codebook])
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    for n_probes in (1, 3, 25):
        assert (index.nearest_cells(points, n_probes) == expected[:, :n_probes]).all()


def test_exhaustive_search_is_exact_on_edge_cases_and_skewed_cells(
    spark, without_broadcasts
):
    rows = make_clustered_vectors([200, *[4] * 20], noise=0.17)
    base_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *(
            [invalid_value, *base_vector[1:]]
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    rows += [
        (1000 + i, vector, 0)
        for i, vector in enumerate(2 * invalid_vectors + 40 * [base_vector])
    ]
    rows += [
        rows[201],
        (None, base_vector, 0),
        (None, None, None),
        (2000, base_vector, None),
        (2001, base_vector, None),
    ]
    rows += [
        (2002, [*base_vector, 0.0], 0),
        (2003, [3.0], 0),
        (2004, [1e30], 0),
        (3, [-1.0], 0),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), target_recall=1, tile_rows=24
    )
    actual = [row[:4] for row in result_df.collect()]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute.near_duplicate_vectors(rows)
    )


def test_search_expands_until_target_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "cells_for_recall", lambda *args: 1)
    rows = make_clustered_vectors([6] * 150, noise=0.26, width=32)
    result = sorted(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)).collect()
    )
    expected = np.array([row[1] for row in brute.near_duplicate_vectors(rows)])
    actual = np.array([row.n_links for row in result])
    assert (actual <= expected).all() and actual.sum() >= 0.96 * expected.sum() > 500
    assert result[0].measured_recall >= 0.98


def test_finds_rare_pairs_near_threshold_in_low_rank_vectors(spark):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    rng = np.random.default_rng(1)
    n_points = 20_000
    n_pairs = 200
    points = normalize(rng.standard_normal((n_points, 24)))
    directions = rng.standard_normal((n_pairs, 24))
    directions = normalize(
        directions
        - points[:n_pairs] * (directions * points[:n_pairs]).sum(axis=1, keepdims=True)
    )
    points = np.vstack(
        [points, 0.931 * points[:n_pairs] + math.sqrt(1 - 0.931**2) * directions]
    )
    vectors = points @ np.linalg.qr(rng.standard_normal((96, 24)))[0].T
    arrow_table = pa.table(
        {"vec_id": np.arange(len(points)), "embedding": list(vectors.astype("f4"))}
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(arrow_table).withColumn("label", lit(0))
    )
    matches = result_df.filter(
        col("vec_id") - col("component_id") == n_points
    ).collect()
    assert len(matches) >= 0.95 * n_pairs
    assert (
        matches[0].recall_links > 100
        and 0.9 < matches[0].recall_at_least < matches[0].measured_recall
    )


def test_cosine_threshold_is_inclusive_and_recall_is_null_without_links(spark):
    vectors_df = table(
        spark, [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0)], EMBEDDINGS_SCHEMA
    )
    linked_row, unlinked_row = (
        find_near_duplicate_vectors(vectors_df, threshold).first()
        for threshold in (0.6, 0.6 + 1e-12)
    )
    assert (
        linked_row.n_links,
        linked_row.measured_recall,
        linked_row.recall_links,
    ) == (1, 1, 2)
    assert linked_row.recall_at_least < 0.5
    assert (unlinked_row.n_links, *unlinked_row[4:]) == (0, None, None, 0)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
