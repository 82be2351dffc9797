"""Calm and stressed regimes, learned from spreads alone by a two-state hidden Markov model.

All panels share one model. Each Baum-Welch iteration is one Spark job: tasks run the
forward-backward algorithm on their panels, and Spark aggregates the sufficient statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, inline, ln, pandas_udf

from spreadloom.errors import NotConvergedError
from spreadloom.functions.panel import PANEL_KEYS, SERIES_KEYS
from spreadloom.models.storage import save_model
from spreadloom.operators.panel import pack_series
from spreadloom.operators.runs import with_row_numbers, runs
from spreadloom.shared import materialize
from spreadloom.sources.workspace import Workspace

# The fit has converged once an iteration improves the log-likelihood per month by less than this.
TOLERANCE = 1e-3

_MIN_DEVIATION = 0.01
# Stress is clipped to this magnitude so that an erroneous outlier cannot get a state of its own.
_INPUT_RANGE = 1.0
_PANEL_BATCH_SIZE = 512
_SUFFICIENT_STATS = (
    "log_likelihood n_panels starts_stressed squares calm stressed calm_total stressed_total "
    "stays_calm leaves_calm leaves_stress stays_stressed"
).split()


class RegimeModel(NamedTuple):
    """State means, shared standard deviation, and initial and monthly transition probabilities."""

    calm_mean: float = -0.05
    stressed_mean: float = 0.35
    deviation: float = 0.2
    start_stressed: float = 0.2
    enter_stress: float = 0.05
    leave_stress: float = 0.15


def compute_monthly_stress(closes: DataFrame) -> DataFrame:
    """Compute the mean log ratio of closing spreads to their series medians, per panel and month.

    Ratios are scale-invariant: the same in percent and basis points, and in tight and wide markets.
    """
    median = F.median("close_value").over(Window.partitionBy(*SERIES_KEYS))
    return (
        closes.where(col("close_value") > 0)
        .withColumn("log_ratio", ln("close_value") - ln(median))
        .groupBy("panel_id", "month_start")
        .agg(avg("log_ratio").alias("stress"))
    )


def fit_stress_regimes(workspace: Workspace, stress: DataFrame) -> DataFrame:
    """Fit and save the model, then return the stress probability for each panel and month.

    Probabilities are smoothed over the full history, so they suit shading but not forecasting.
    """
    histories = materialize(pack_series(stress, "month_start", "stress", PANEL_KEYS))
    model = RegimeModel(
        **save_model(workspace, "stress_regimes", fit(histories)._asdict())
    )

    @pandas_udf("array<double>")
    def predict_probabilities(batch: pd.Series) -> pd.Series:
        chunks = batched(batch, _PANEL_BATCH_SIZE)
        return pd.Series(
            [p for chunk in chunks for p in _forward_backward(model, chunk)[0]]
        )

    months = arrays_zip(
        col("dates").alias("month_start"), col("values").alias("stress"), "probability"
    )
    return (
        histories.withColumn("probability", predict_probabilities("values"))
        .select("panel_id", inline(months))
        .withColumn("is_stressed", col("probability") > 0.5)
    )


def find_stress_spans(regimes: DataFrame) -> DataFrame:
    """Merge consecutive stressed months into intervals, in the format used to shade recessions."""
    months = with_row_numbers(regimes.withColumnRenamed("month_start", "obs_date"))
    spans = runs(
        months.where("is_stressed"), PANEL_KEYS, F.max("stress").alias("peak_stress")
    )
    return spans.drop("last_date").withColumnRenamed("n_rows", "n_months")


def fit(histories: DataFrame, max_passes: int = 1000) -> RegimeModel:
    """Maximize the likelihood of all panels' ``values`` by expectation-maximization.

    Raises ``NotConvergedError`` if the fit does not converge within ``max_passes`` iterations.
    """
    model = RegimeModel()
    prev_log_likelihood = -math.inf
    for _ in range(max_passes):
        stats = _expectation_step(histories, model)
        if not stats.n_panels:
            return model
        model = _maximization_step(model, stats)
        log_likelihood = stats.log_likelihood / (stats.calm + stats.stressed)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return model
        prev_log_likelihood = log_likelihood
    raise NotConvergedError(
        f"the regime model still improves after {max_passes} passes"
    )


def _expectation_step(histories: DataFrame, model: RegimeModel) -> Row:
    def compute_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunks = batched(batch["values"], _PANEL_BATCH_SIZE)
            yield pd.DataFrame([_forward_backward(model, chunk)[1] for chunk in chunks])

    stats = histories.select("values").mapInPandas(
        compute_stats, ", ".join(f"{s} double" for s in _SUFFICIENT_STATS)
    )
    return stats.agg(*[F.sum(name).alias(name) for name in _SUFFICIENT_STATS]).first()


def _maximization_step(model: RegimeModel, stats: Row) -> RegimeModel:
    """Re-estimate the model from sufficient statistics. A pseudocount keeps empty states defined."""
    calm_mean = (stats.calm_total + model.calm_mean) / (stats.calm + 1)
    stressed_mean = (stats.stressed_total + model.stressed_mean) / (stats.stressed + 1)
    squared_error = (
        stats.squares
        + calm_mean * (calm_mean * stats.calm - 2 * stats.calm_total)
        + stressed_mean * (stressed_mean * stats.stressed - 2 * stats.stressed_total)
    )
    return RegimeModel(
        calm_mean,
        stressed_mean,
        math.sqrt(
            max(squared_error / (stats.calm + stats.stressed), _MIN_DEVIATION**2)
        ),
        (stats.starts_stressed + 1) / (stats.n_panels + 2),
        (stats.leaves_calm + 1) / (stats.leaves_calm + stats.stays_calm + 2),
        (stats.leaves_stress + 1) / (stats.leaves_stress + stats.stays_stressed + 2),
    )


def _forward_backward(
    model: RegimeModel, histories: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[float]]:
    """Return each month's posterior stress probability and the statistics in ``_SUFFICIENT_STATS``.

    Arrays are indexed by month, panel and state to vectorize across panels. Shorter histories are
    padded with months that are equally likely under both states.
    """
    lengths = np.array([len(history) for history in histories])
    is_observed = np.arange(lengths.max())[:, None] < lengths
    stress = np.zeros(is_observed.shape)
    stress.T[is_observed.T] = np.concatenate(histories).clip(
        -_INPUT_RANGE, _INPUT_RANGE
    )
    z_scores = (
        stress[..., None] - [model.calm_mean, model.stressed_mean]
    ) / model.deviation
    density = (
        np.exp(-0.5 * z_scores**2) / (model.deviation * math.sqrt(2 * math.pi)) + 1e-100
    )
    emissions = np.where(is_observed[..., None], density, 1.0)
    p_enter = model.enter_stress
    p_leave = model.leave_stress
    transition_matrix = np.array([[1 - p_enter, p_enter], [p_leave, 1 - p_leave]])

    forward = np.empty_like(emissions)
    scales = np.empty((*is_observed.shape, 1))
    prior = np.array([1 - model.start_stressed, model.start_stressed])
    for month, emission in enumerate(emissions):
        scales[month] = (prior * emission).sum(axis=1, keepdims=True)
        forward[month] = prior * emission / scales[month]
        prior = forward[month] @ transition_matrix
    emissions /= scales
    backward = np.ones_like(emissions)
    for month in range(len(emissions) - 1, 0, -1):
        backward[month - 1] = (emissions[month] * backward[month]) @ transition_matrix.T

    posteriors = forward * backward * is_observed[..., None]
    weighted_backward = emissions * backward * is_observed[..., None]
    transition_counts = (
        np.einsum("tpi,tpj->ij", forward[:-1], weighted_backward[1:])
        * transition_matrix
    )
    stats = [
        np.log(scales).sum(),
        len(lengths),
        posteriors[0, :, 1].sum(),
        (stress**2).sum(),
    ]
    stats += [
        *posteriors.sum(axis=(0, 1)),
        *np.einsum("tp,tpi->i", stress, posteriors),
        *transition_counts.ravel(),
    ]
    return [
        posteriors[:n, panel, 1].clip(0, 1) for panel, n in enumerate(lengths)
    ], stats
