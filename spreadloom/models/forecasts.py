"""Forecasts pooled across panels: recession probability, the Baa yield and next month's spread.

Each uses a time-based train/test split, fits on the training rows, saves the model and scores every
row with the saved copy. Some series arrive in the wrong unit and others contain outliers, so each
fit is made robust through bounded features, sample weights or quantiles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lit,
    month,
    percentile_approx,
    tanh,
    when,
    year,
)

from spreadloom.functions.numbers import clip, null_if_not_finite
from spreadloom.functions.panel import RECESSION_THRESHOLD, date_ordered_window
from spreadloom.models import linear
from spreadloom.models.storage import save_model
from spreadloom.operators.panel import forward_fill
from spreadloom.operators.resample import adjacent_month_value, get_month_end_rows
from spreadloom.shared import materialize
from spreadloom.sources.workspace import Workspace

RECESSION_TEST_FROM = date(2022, 1, 1)
TEST_FROM = date(2024, 1, 1)

# Typical (location, scale), in percent, used to standardize each input of the recession model.
RECESSION_INPUTS = {
    "twos_tens": (0.0, 2.0),
    "ig_oas": (1.2, 2.0),
    "hy_ig_spread": (3.0, 4.0),
}

# Beyond about this many percentage points, a row's influence on the nowcast falls as its moves grow.
MOVE_SCALE = 1.0

# Forecast errors scale with the spread level; this is the floor on that scale, in percent.
MIN_SPREAD_SCALE = 0.01

_MAX_LOG_ODDS = 30.0


def recession_probability(
    workspace: Workspace, panel: DataFrame, test_from: date = RECESSION_TEST_FROM
) -> DataFrame:
    """Predict, for each panel and month, the probability of being in recession twelve months later."""
    month_index = year("month_start") * 12 + month("month_start")
    year_ahead_window = (
        Window.partitionBy("panel_id").orderBy(month_index).rangeBetween(12, 12)
    )
    features = {
        f"squashed_{c}": coalesce(tanh((col(c) - loc) / scale), lit(0.0))
        for c, (loc, scale) in RECESSION_INPUTS.items()
    }
    output_columns = ["panel_id", "month_start", "twos_tens", "label", "split"]
    dataset = materialize(
        get_month_end_rows(panel)
        .withColumn(
            "label", F.max("usrec").over(year_ahead_window) > RECESSION_THRESHOLD
        )
        .filter(col("twos_tens").isNotNull())
        .withColumns(
            {"split": _split_label("label", "month_start", test_from), **features}
        )
        .select(*output_columns, *features)
    )
    model = linear.fit_logistic(_filter_train_rows(dataset), list(features), "label")
    log_odds = linear.linear_score(save_model(workspace, "recession", model))
    probability = 1 / (1 + exp(-clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    return dataset.select(*output_columns, probability.alias("probability"))


def baa_nowcast(
    workspace: Workspace, aligned: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Estimate each Baa yield as the previous value plus a move predicted from higher-frequency series.

    Every training row is used, with a Geman-McClure weight based on its largest move. This bounds
    the influence of a bad value or a series in the wrong unit, in either a feature or the target.
    """
    window = date_ordered_window()
    features = {f"{c}_move": col(c) - lag(c).over(window) for c in ("dgs10", "ig_oas")}
    output_columns = ["panel_id", "obs_date", "actual", "carried", "split"]
    dataset = materialize(
        forward_fill(aligned.withColumnRenamed("baa_yield", "actual"))
        .filter(col("actual").isNotNull())
        .withColumns({"carried": lag("actual").over(window), **features})
        .withColumn("split", _split_label("actual", "obs_date", test_from))
        .select(
            *output_columns,
            *features,
            (col("actual") - col("carried")).alias("baa_move"),
        )
        .dropna()
    )
    max_abs_move = greatest(*[F.abs(c) for c in [*features, "baa_move"]])
    weight = (1 + (max_abs_move / MOVE_SCALE) ** 2) ** -2
    model = linear.fit_least_squares(
        _filter_train_rows(dataset), list(features), "baa_move", weight
    )
    predicted_move = linear.linear_score(save_model(workspace, "baa_nowcast", model))
    estimate = coalesce(null_if_not_finite(col("carried") + predicted_move), "carried")
    return dataset.select(*output_columns, estimate.alias("estimate"))


def spread_forecast(
    workspace: Workspace,
    closes: DataFrame,
    coverage: float = 0.8,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Forecast next month's close and a prediction interval from quantiles of past relative moves."""
    close = col("close_value")
    scale = greatest(F.abs(close), lit(MIN_SPREAD_SCALE))
    dataset = materialize(
        closes.withColumn("actual", adjacent_month_value("close_value", 1))
        .withColumn("split", _split_label("actual", "month_start", test_from))
        .drop("series")
    )
    quantile_levels = {
        "forecast": 0.5,
        "lower_bound": (1 - coverage) / 2,
        "upper_bound": (1 + coverage) / 2,
    }
    quantiles_expr = percentile_approx(
        (col("actual") - close) / scale, list(quantile_levels.values())
    )
    move_quantiles = _filter_train_rows(dataset).agg(quantiles_expr).first()[0] or [
        0.0
    ] * len(quantile_levels)
    model = save_model(
        workspace, "spread_forecast", dict(zip(quantile_levels, move_quantiles))
    )
    return dataset.withColumns(
        {name: close + scale * model[name] for name in quantile_levels}
    )


def _split_label(target_column: str, date_column: str, test_from: date) -> Column:
    return (
        when(col(target_column).isNull(), "unlabelled")
        .when(col(date_column) < test_from, "train")
        .otherwise("test")
    )


def _filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")
