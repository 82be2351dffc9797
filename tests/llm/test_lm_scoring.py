import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spreadloom.llm import lm_training
from spreadloom.llm.arrays import lengths_to_offsets
from spreadloom.llm.gru import END_SYMBOL, Gru, GruConfig, ForwardPass
from spreadloom.llm.lm_scoring import score_documents
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    id_text_pairs,
    table,
)

LAYOUT = GruConfig(hidden=3, side=8)
HIDDEN, SYMBOLS = LAYOUT.hidden, LAYOUT.symbols


@pytest.fixture
def model():
    """Return a GRU with random double-precision weights."""
    n_weights = Gru.untrained(LAYOUT, np.ones(SYMBOLS)).weights.size
    return Gru(LAYOUT, np.random.default_rng(0).normal(0, 0.7, n_weights))


def test_gradient_matches_finite_differences(model):
    symbols = np.random.default_rng(1).choice(
        [END_SYMBOL, 1, 40, 41, SYMBOLS - 1], (7, 4)
    )
    hidden_state = np.full((HIDDEN, 4), 0.3)

    def compute_loss(weights):
        forward_pass = ForwardPass(
            Gru(LAYOUT, weights), symbols[:-1], symbols[1:], hidden_state
        )
        return -forward_pass.log_probabilities.sum()

    gradient = ForwardPass(model, symbols[:-1], symbols[1:], hidden_state).gradient()
    for step in np.random.default_rng(2).normal(0, 1e-6, (8, len(gradient))):
        central_difference = (
            compute_loss(model.weights + step) - compute_loss(model.weights - step)
        ) / 2
        assert gradient @ step == pytest.approx(central_difference, rel=1e-5)


def test_symbol_probabilities_sum_to_one(model):
    targets = np.arange(SYMBOLS)[None]
    forward_pass = ForwardPass(
        model, np.full_like(targets, 5), targets, np.zeros((HIDDEN, SYMBOLS))
    )
    assert np.exp(forward_pass.log_probabilities).sum() == pytest.approx(1)


def test_windowed_log_likelihoods_match_sequential_reference(model):
    rng = np.random.default_rng(3)
    documents = [
        np.append(rng.integers(1, SYMBOLS, length), END_SYMBOL)
        for length in (40, 0, 9000, 3, 3, 700)
    ]
    log_likelihoods = model.log_likelihoods(
        np.concatenate(documents), lengths_to_offsets([*map(len, documents)])
    )
    for symbols, log_likelihood in zip(documents, log_likelihoods):
        assert log_likelihood == pytest.approx(
            brute.recurrent_log_likelihood(model, symbols)
        )


@pytest.mark.parametrize("broadcast_words", [30, 1 << 20])
def test_edge_case_counts_and_base_scores_match_brute_force(odd_docs, broadcast_words):
    scored_df = score_documents(
        odd_docs, col("doc_id").isin(2, 9), broadcast_words=broadcast_words
    )
    result = to_sorted_tuples(scored_df.collect())
    expected = to_sorted_tuples(
        brute.compute_unigram_scores(
            id_text_pairs(make_edge_case_rows()), lambda doc_id: doc_id in (2, 9)
        )
    )
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5] for row in result] == pytest.approx([row[5] for row in expected])
    assert all(-math.inf < row[6] < 0 for row in result)


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    rng = random.Random(4)
    phrases = [f"a{i} b{i} c{i} d{i}" for i in range(12)]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(2000)]
    texts[0] = " ".join(reversed(texts[1].split()))
    scored_df = score_documents(
        table(spark, make_document_rows(texts)), col("doc_id") < 20
    )
    reversed_row, *held_out = sorted(scored_df.filter("held_out").collect())
    assert all(row.score > 0.6 * row.base_score for row in held_out)
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(held_out[0].base_score)
    )


def test_scores_are_independent_of_partitioning_and_training_uses_all_tokens(
    odd_docs, monkeypatch
):
    original_average = lm_training.average
    trained_token_counts = []

    def spy_average(replicas_df, count):
        token_counts = [row.tokens for row in replicas_df.cache().collect()]
        assert len(token_counts) <= count
        trained_token_counts.extend(token_counts)
        return original_average(replicas_df, count)

    def compute_scores(docs_df):
        scored_df = score_documents(docs_df, col("doc_id") % 7 == 2, shortlist=100)
        return np.array([row[4:] for row in to_sorted_tuples(scored_df.collect())])

    monkeypatch.setattr(lm_training, "SHARD_TOKENS", 4500)
    coalesced_scores = compute_scores(odd_docs.coalesce(2))
    monkeypatch.setattr(lm_training, "average", spy_average)
    assert compute_scores(odd_docs.repartition(16)) == pytest.approx(
        coalesced_scores, rel=1e-5
    )
    assert (
        sum(trained_token_counts) == coalesced_scores[0, 0]
        and len(trained_token_counts) > 4
    )


def test_tree_aggregation_matches_weighted_average(spark, monkeypatch):
    monkeypatch.setattr(lm_training, "FAN_IN", 5)
    weights = np.random.default_rng(0).random((40, 6), np.float32)
    token_counts = range(1, 41)
    rows = [
        (n_tokens + 3, n_tokens, shard_weights.tobytes())
        for n_tokens, shard_weights in zip(token_counts, weights)
    ]
    replicas_df = spark.createDataFrame(rows, "shard long, tokens long, weights binary")
    assert lm_training.average(replicas_df, 40) == pytest.approx(
        np.average(weights, 0, token_counts)
    )


def test_training_rounds_grow_with_data_and_shard_size_stays_bounded():
    schedules = [
        lm_training.TrainingSchedule.for_tokens(10**exponent)
        for exponent in (7, 9, 11, 13)
    ]
    assert all(
        larger.n_turns > 2 * smaller.n_turns for smaller, larger in pairwise(schedules)
    )
    assert 10**13 / schedules[-1].n_shards < 1 << 24


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    (row,) = score_documents(
        table(spark, make_document_rows(["a b"])), lit(True)
    ).collect()
    assert row[:6] == (0, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(no_docs, lit(False)).collect() == []
