"""Models fitted from aggregates: per-spread mean reversion and PCA factors of the rating ladder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    ln,
    pandas_udf,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from spreadloom.functions.numbers import clip, snap_to_zero
from spreadloom.functions.panel import SERIES_KEYS
from spreadloom.operators.markets import with_market
from spreadloom.operators.panel import pivot_series
from spreadloom.operators.resample import adjacent_month_value
from spreadloom.series import RATING_BUCKETS, get_column_names

MIN_PAIRS = 12
MIN_VECTORS = 24

# A slope this close to 0 or 1 gives no meaningful half-life or long-run level.
_SLOPE_MARGIN = 1e-6


def fit_mean_reversion(closes: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Fit an AR(1) model to each series' monthly closes to estimate long-run level and half-life."""
    slope = col("slope")
    intercept = col("intercept")
    is_mean_reverting = (slope > _SLOPE_MARGIN) & (slope < 1 - _SLOPE_MARGIN)
    estimates = {
        "slope": slope,
        "intercept": intercept,
        "long_run_level": when(is_mean_reverting, try_divide(intercept, 1 - slope)),
        "half_life_months": when(
            is_mean_reverting, try_divide(ln(lit(0.5)), ln(slope))
        ),
    }
    return (
        closes.withColumn("before", adjacent_month_value("close_value", -1))
        .where(col("before").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            regr_slope("close_value", "before").alias("slope"),
            regr_intercept("close_value", "before").alias("intercept"),
        )
        .where((col("n_pairs") >= min_pairs) & slope.isNotNull())
        .select(
            *SERIES_KEYS,
            "n_pairs",
            *[snap_to_zero(expr).alias(name) for name, expr in estimates.items()],
        )
    )


def ladder_factors(
    moves: DataFrame, panels: DataFrame, min_vectors: int = MIN_VECTORS
) -> DataFrame:
    """Compute the principal components of the rating buckets' monthly moves, pooled by market.

    Moves are clipped to one percentage point so that an outlier cannot dominate a component. Spark
    aggregates the covariances; only one 4x4 matrix per market is passed to NumPy.
    """

    @pandas_udf("array<struct<component int, variance double, loadings array<double>>>")
    def decompose(matrices: pd.Series) -> pd.Series:
        return matrices.map(_principal_components)

    bucket_columns = get_column_names(RATING_BUCKETS)
    clipped = moves.withColumn("value", clip(col("move"), -1.0, 1.0))
    vectors = pivot_series(
        clipped, ["panel_id", "month_start"], RATING_BUCKETS
    ).dropna()
    cov_matrix = [
        array(*[covar_pop(*sorted((a, b))) for b in bucket_columns])
        for a in bucket_columns
    ]
    return (
        with_market(vectors, panels)
        .groupBy("market")
        .agg(count("*").alias("n_vectors"), array(*cov_matrix).alias("covariances"))
        .where(col("n_vectors") >= min_vectors)
        .select("market", "n_vectors", inline(decompose("covariances")))
        .withColumn("variance", snap_to_zero(col("variance")))
        .select("market", "component", "n_vectors", "variance", "loadings")
    )


def _principal_components(covariances: np.ndarray) -> list[dict]:
    variances, eigvecs = np.linalg.eigh(np.stack(covariances))
    return [
        {
            "component": rank,
            "variance": variances[-rank],
            "loadings": eigvecs[:, -rank].tolist(),
        }
        for rank in range(1, len(variances) + 1)
    ]
