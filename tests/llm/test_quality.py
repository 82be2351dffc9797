"""Tests for quality classification. Low-quality samples are deliberately corrupted prose."""

import base64
import math
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from spreadloom.errors import NotConvergedError
from spreadloom.llm import quality
from spreadloom.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabelModel,
    TextProfile,
)
from spreadloom.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from spreadloom.llm.words import Words
from tests.llm import brute, brute_quality
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

CORRUPTIONS = (
    lambda words: " ".join(word + "$#*"[len(word) % 3] * 3 for word in words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(25)),
    lambda words: (" ".join(words[:9]) + "\n") * 15,
)


def make_labelled_texts(seeds):
    """Yield (text, is_good) pairs, corrupting the text when its seed is a multiple of five."""
    for seed in seeds:
        text = generate_text(seed, 40 + seed % 150)
        yield (
            (text, True)
            if seed % 5
            else (CORRUPTIONS[seed // 5 % 5](text.split()), False)
        )


def make_assorted_texts():
    blob = base64.b64encode(random.Random(0).randbytes(500)).decode()
    short_texts = [
        "a",
        "go go go go",
        "ba ce ba ce",
        "Über 12 Äpfel!\n\nÜber 12 Äpfel!",
        "字" * 100,
    ]
    return [
        *(text for text, _ in make_labelled_texts(range(30))),
        *short_texts,
        blob,
        f"see {blob[:60]} here",
    ]


@cache
def word_hash(word):
    return int(Words(pa.array([word])).hashes()[0])


def compute_feature_frequencies(text, n_features):
    """Return feature counts normalized by word count. Only the hashing is shared with the library."""
    feature_codes = []
    for (
        is_code,
        word,
        shape,
        word_gap,
        trigram_gap,
    ) in brute_quality.extract_word_features(text):
        repetition_codes = (
            quality._WORD_GAP + word_gap,
            quality._TRIGRAM_GAP + trigram_gap,
        )
        word_codes = word_hash(word), int.from_bytes(shape), *repetition_codes
        feature_codes.append([quality._CODE] * 4 if is_code else word_codes)
    feature_indices = quality._hash_feature(np.array(feature_codes, np.uint64).ravel())
    return np.bincount(feature_indices, minlength=n_features) / len(feature_codes)


def reference_score(frequencies, weights, bias):
    return 1 / (1 + math.exp(-bias - (frequencies * weights).sum()))


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in make_labelled_texts(range(600))]
    return fit_quality_model(table(spark, make_document_rows(texts)), sample_texts=400)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.8, 0.6, 0.4, 0.7], [0.99, 0.96, 0.98, 0.97, 0.995]])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.01)
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    expected = [
        brute.posterior_of_good(doc_votes, *label_model) for doc_votes in votes[:200]
    ]
    assert label_model.posterior(votes[:200]) == pytest.approx(expected)


def test_text_metrics_match_brute_force_individually_and_in_batch():
    texts = make_assorted_texts()
    batch_metrics = TextProfile(pa.array([text.encode() for text in texts])).measures()
    for i, text in enumerate(texts):
        single_metrics = TextProfile(pa.array([text.encode()])).measures()
        expected = pytest.approx(brute_quality.measures(text))
        assert {name: values[i] for name, values in batch_metrics.items()} == expected
        assert {name: values[0] for name, values in single_metrics.items()} == expected


def test_scores_match_reference_logistic_regression(spark, model):
    texts, (_, weights, bias) = make_assorted_texts(), model
    result = sorted(
        classify_quality(table(spark, make_document_rows(texts)), model).collect()
    )
    expected = [
        reference_score(compute_feature_frequencies(text, len(weights)), weights, bias)
        for text in texts
    ]
    assert [row.quality_score for row in result] == pytest.approx(expected, abs=1e-4)


def test_reference_loss_gradient_is_near_zero_at_fitted_weights(spark):
    texts = sorted(set(make_assorted_texts()))
    label_model, weights, bias = fit_quality_model(
        table(spark, make_document_rows(texts))
    )
    targets = [
        brute.posterior_of_good(
            brute_quality.votes(text, LABELLING_FUNCTIONS), *label_model
        )
        for text in texts
    ]
    examples = list(
        zip(
            (compute_feature_frequencies(text, len(weights)) for text in texts), targets
        )
    )
    prior = np.zeros(len(weights))
    for feature_code, weight in quality._PRIOR_WEIGHTS.items():
        prior[quality._hash_feature(np.array([feature_code]))] = weight

    def gradient_norm(candidate_weights):
        data_gradient = sum(
            (reference_score(features, candidate_weights, bias) - target) * features
            for features, target in examples
        )
        return np.linalg.norm(
            data_gradient + quality._L2_PENALTY * (candidate_weights - prior)
        )

    assert gradient_norm(weights) < 0.01 * gradient_norm(prior)


def test_classifies_held_out_texts_and_keeps_short_prose(spark, model):
    texts, labels = zip(
        *make_labelled_texts(range(1000, 1300)),
        *((generate_text(n, n), True) for n in range(1, 20)),
    )
    result = sorted(
        classify_quality(table(spark, make_document_rows(texts)), model).collect()
    )
    assert [row.keep for row in result] == list(labels)


def test_rejects_blobs_and_short_junk_but_keeps_prose_without_spaces(spark, model):
    rng = random.Random(0)
    junk_texts = [
        base64.b64encode(rng.randbytes(750_000)).decode(),
        *("$#@!%^&*" * 100_000, "Home|About|Login" * 5000, "字" * 3000),
        *(
            "ba*** ce###",
            "di | fo | gu |",
            "ha ha je je ki ki lo lo",
            "buy buy buy buy",
        ),
    ]
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(50_000))
    good_texts = [
        cjk_text,
        cjk_text[:30],
        generate_text(1, 300).replace(" ", ""),
        "Ba ce.",
        "Di fo, gu!",
    ]
    result = sorted(
        classify_quality(
            table(spark, make_document_rows(junk_texts + good_texts)), model
        ).collect()
    )
    assert [row.keep for row in result] == [False] * len(junk_texts) + [True] * len(
        good_texts
    )


def test_fit_raises_if_not_converged_within_max_passes(odd_docs):
    with pytest.raises(NotConvergedError):
        fit_quality_model(odd_docs, max_passes=1)


def test_keeps_all_rows_of_clean_corpus(spark):
    docs_df = table(
        spark, make_document_rows(generate_text(seed, 3 + seed) for seed in range(150))
    )
    assert drop_low_quality(docs_df).count() == 150


def test_all_edge_cases_are_scored_and_texts_without_words_score_zero(odd_docs):
    result = classify_quality(odd_docs).collect()
    assert to_sorted_tuples(row[:1] for row in result) == to_sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )
    ids_without_words = {
        doc_id for doc_id, text, _ in make_edge_case_rows() if not brute.words(text)
    }
    assert {row.doc_id for row in result if row.quality_score == 0} == ids_without_words


def test_filtering_preserves_full_rows(odd_docs, model):
    filtered_df = drop_low_quality(odd_docs, model)
    texts = [row.text for row in filtered_df.collect()]
    assert filtered_df.columns == odd_docs.columns
    assert (
        texts.count(make_edge_case_rows()[5][1]) == 3
        and generate_text("long", 30_000) in texts
    )
    assert not {None, "", "again " * 90} & set(texts)


def test_empty_input_returns_no_rows(no_docs):
    assert classify_quality(no_docs).collect() == []
