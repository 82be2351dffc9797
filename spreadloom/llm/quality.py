"""A quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document, and a label model estimates their accuracies
from corpus-wide agreement counts. Its posteriors are the soft labels for a logistic regression on
hashed features, which also scores texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, xxhash64

from spreadloom.errors import NotConvergedError
from spreadloom.llm.arrays import pack, segment_sums, mix64, unpack
from spreadloom.llm.labellers import (
    LABELLING_FUNCTIONS,
    SYMBOLS,
    LabelModel,
    TextProfile,
    sigmoid,
)
from spreadloom.llm.texts import iter_chunks, doc_id, map_texts, text_bytes, row_struct

_FEATURE_BITS = 16
# These feature types use disjoint value ranges, above the range of the three-byte word shape.
_WORD_GAP = 1 << 24
_TRIGRAM_GAP = 2 << 24
_CODE = 3 << 24
# Regularise these weights towards the given values and all others towards zero, so that junk too
# rare to be sampled is still detected by its code tokens or consecutive repeated words.
_PRIOR_WEIGHTS = {_CODE: -2.0, _WORD_GAP + 1: -24.0}
_L2_PENALTY = 0.02
_TOLERANCE = 1e-5
_CHAR_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b"#": SYMBOLS.replace(b"!", b""),
}
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(shape * len(chars) for shape, chars in _CHAR_CLASSES.items()),
)


class QualityModel(NamedTuple):
    """The label model, plus the weights and bias of the scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    sample_texts: int = 8192,
    sample_bytes: int = 32 << 20,
    max_passes: int = 200,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on a bounded sample.

    The sample holds at most ``sample_texts`` distinct, untruncated texts and about
    ``sample_bytes`` bytes. Sampling is by text hash, so refitting is deterministic. A model fitted
    on no texts accepts everything.
    Raises ``NotConvergedError`` if the scorer has not converged after ``max_passes``.
    """
    texts = docs.select(text_bytes())
    vote_stats = texts.mapInArrow(_count_votes, "votes binary, n_bytes long").groupBy(
        "votes"
    )
    vote_stats = vote_stats.agg(
        count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")
    )
    vote_stats = vote_stats.toArrow().sort_by("votes")
    counts = vote_stats["n"].to_numpy()
    n_bytes = vote_stats["n_bytes"].to_numpy().sum()
    votes = unpack(vote_stats["votes"], np.int8)[0].reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(votes, counts)

    sample_fraction = min(
        sample_texts / max(counts.sum(), 1), sample_bytes / max(n_bytes, 1)
    )
    hashed_texts = texts.select(
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"), "text"
    )
    examples = map_texts(
        hashed_texts.filter(col("draw") <= float(sample_fraction)),
        lambda chunk: _build_training_examples(label_model, chunk["text"]),
        "label double, features binary, shares binary",
    )
    sample = examples.filter(length("features") > 0).dropDuplicates(["draw"])
    return _train_scorer(
        label_model, sample.orderBy("draw").limit(sample_texts).toArrow(), max_passes
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Score the full text of each document, fitting a model on ``docs`` if none is given.

    Returns ``doc_id``, ``quality_score`` (the probability that the text is good) and ``keep``,
    which is true when the score is at least ``threshold``.

    Null texts and texts without words score zero. All others are scored the same way regardless
    of length. A run without spaces counts as one word per 12 bytes, so an encoded blob fails while
    prose in a script without spaces passes. Scores depend only on the text, so null ids and
    duplicate rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    scored = _with_quality_score(
        docs.select(doc_id(), text_bytes()), model or fit_quality_model(docs)
    )
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their original columns."""
    scored = _with_quality_score(
        docs.select(row_struct()), model or fit_quality_model(docs)
    )
    return scored.filter(col("quality_score") >= threshold).select("row.*")


def _with_quality_score(df: DataFrame, model: QualityModel) -> DataFrame:
    _, weights, bias = model

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        profile = TextProfile(chunk["text"])
        word_counts = profile.words.counts
        weight_sums = segment_sums(
            sum(weights[ids] for ids in _extract_features(profile)),
            profile.words.offsets,
        )
        return {
            "quality_score": sigmoid(bias + weight_sums / np.maximum(word_counts, 1))
            * (word_counts > 0)
        }

    return map_texts(df, score_chunk, "quality_score double")


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        profile = TextProfile(chunk["text"])
        offsets = np.arange(len(chunk) + 1) * len(LABELLING_FUNCTIONS)
        votes = pack(profile.votes().astype(np.int8).ravel(), offsets)
        yield pa.record_batch(
            {"votes": votes, "n_bytes": np.diff(profile.words.text_starts)}
        )


def _extract_features(profile: TextProfile) -> list[np.ndarray]:
    """Return four hashed features per word: spelling, shape, word repeats and trigram repeats."""
    words = profile.words
    shapes = np.frombuffer(words.raw.translate(_SHAPE_TRANSLATION_TABLE), np.uint8)
    first, second_last, last = (
        shapes[positions].astype(np.uint64)
        for positions in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    raw_features = (
        profile.hashes,
        first << 16 | second_last << 8 | last,
        np.minimum(profile.word_gaps, 2) | _WORD_GAP,
        np.minimum(profile.trigram_gaps, 1) | _TRIGRAM_GAP,
    )
    return [
        _hash_feature(np.where(words.is_code, _CODE, feature))
        for feature in raw_features
    ]


def _hash_feature(values: np.ndarray) -> np.ndarray:
    return (mix64(values.view(np.uint64)) >> 64 - _FEATURE_BITS).view(np.int64)


def _build_training_examples(label_model: LabelModel, texts: pa.Array) -> dict:
    """Return each text's soft label, distinct features and per-word feature frequencies."""
    profile = TextProfile(texts)
    keys = [profile.owners << _FEATURE_BITS | ids for ids in _extract_features(profile)]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = keys >> _FEATURE_BITS
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    frequencies = counts / profile.words.counts[text_indices]
    return {
        "label": label_model.posterior(profile.votes()),
        "features": pack(keys.astype(np.uint16), offsets),
        "shares": pack(frequencies.astype(np.float32), offsets),
    }


def _train_scorer(
    label_model: LabelModel, sample: pa.Table, max_passes: int
) -> QualityModel:
    """Minimise full-batch cross-entropy against the soft labels using damped Newton steps."""
    features, offsets = unpack(sample["features"], np.uint16)
    features, frequencies = (
        features.astype(np.intp),
        unpack(sample["shares"], np.float32)[0],
    )
    targets = sample["label"].to_numpy()
    prior = np.zeros(1 << _FEATURE_BITS)
    prior[_hash_feature(np.array(list(_PRIOR_WEIGHTS)))] = list(_PRIOR_WEIGHTS.values())
    bias = math.log(label_model.good_share / (1 - label_model.good_share))

    def sum_by_text(weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[features] * frequencies, offsets)

    def sum_by_feature(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            features, np.repeat(errors, np.diff(offsets)) * frequencies, len(prior)
        )

    def compute_loss(weights: np.ndarray, log_odds: np.ndarray) -> float:
        penalty = _L2_PENALTY / 2 * np.square(weights - prior).sum()
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + penalty

    def compute_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return _solve_conjugate_gradient(
            lambda step: sum_by_feature(curvature * sum_by_text(step))
            + _L2_PENALTY * step,
            gradient,
        )

    weights, log_odds = prior, bias + sum_by_text(prior)
    for _ in range(max_passes):
        scores = sigmoid(log_odds)
        gradient = sum_by_feature(scores - targets) + _L2_PENALTY * (weights - prior)
        step = compute_newton_step(gradient, scores * (1 - scores))
        if gradient @ step <= _TOLERANCE * len(targets):
            return QualityModel(label_model, weights.astype(np.float32), bias)
        log_odds_step = sum_by_text(step)
        current_loss = compute_loss(weights, log_odds)
        while compute_loss(weights - step, log_odds - log_odds_step) > current_loss:
            step, log_odds_step = step / 2, log_odds_step / 2
        weights, log_odds = weights - step, log_odds - log_odds_step
    raise NotConvergedError(
        f"the quality scorer was still improving after {max_passes} passes"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.25."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > rhs @ rhs / 16:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
