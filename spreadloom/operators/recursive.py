"""Recursive and iterative per-series statistics that cannot be expressed in SQL.

Spark partitions the work and collects each series (at most one value per day) into a single row.
NumPy then processes Arrow batches of these rows, so the UDF is invoked once per batch rather than
once per series.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spreadloom.functions.numbers import EPSILON, snap_to_zero, null_if_not_finite
from spreadloom.functions.panel import SERIES_KEYS
from spreadloom.operators.panel import pack_series

DECAY = 0.94
CLIP_DEVIATIONS = 3.0
SEGMENT_PENALTY = 2.0


def compute_ewma(quotes: DataFrame, decay: float = DECAY) -> DataFrame:
    """Compute the exponentially weighted moving average and volatility of moves at each quote."""

    def compute_ewm_stats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms = pd.DataFrame(
            np.column_stack([values, np.diff(values, prepend=np.nan) ** 2])
        )
        level, variance = terms.ewm(alpha=1 - decay, adjust=False).mean().to_numpy().T
        return level, np.sqrt(variance)

    result = _apply_per_series(
        compute_ewm_stats, "smoothed array<double>, volatility array<double>"
    )
    points = arrays_zip(
        col("dates").alias("obs_date"),
        col("values").alias("value"),
        "smoothed",
        "volatility",
    )
    return (
        pack_series(quotes, "obs_date", "value")
        .withColumn("result", result)
        .select("*", "result.*")
        .select(*SERIES_KEYS, inline(points))
        .withColumn("volatility", null_if_not_finite(col("volatility")))
    )


def compute_clipped_baselines(
    quotes: DataFrame, n_sigma: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute each series' mean and standard deviation, sigma clipping until no outliers remain."""

    def sigma_clip(values: np.ndarray) -> tuple[int, int, int, float, float]:
        inliers, n_iterations = values, 0
        while True:
            mean, std = inliers.mean(), inliers.std()
            is_outlier = np.abs(inliers - mean) > n_sigma * std + EPSILON
            if not is_outlier.any():
                return len(values), len(inliers), n_iterations, mean, std
            inliers = inliers[~is_outlier]
            n_iterations = n_iterations + 1

    schema = "n_values bigint, n_kept bigint, n_rounds int, baseline double, deviation double"
    return (
        quotes.groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list("value")).alias("values"))
        .select(*SERIES_KEYS, _apply_per_series(sigma_clip, schema).alias("result"))
        .select(*SERIES_KEYS, "result.*")
        .withColumns({c: snap_to_zero(col(c)) for c in ("baseline", "deviation")})
    )


def detect_change_points(
    closes: DataFrame, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Find the minimum-cost piecewise-constant segmentation of each series' monthly closes."""
    result = _apply_per_series(
        lambda v: find_optimal_partition(v, penalty), "cost double, starts array<int>"
    )
    start_dates = transform("result.starts", lambda index: get("dates", index))
    return (
        pack_series(closes, "month_start", "close_value")
        .withColumn("result", result)
        .select(
            *SERIES_KEYS,
            size("values").cast("long").alias("n_months"),
            "result.cost",
            size("result.starts").alias("n_segments"),
            start_dates.alias("segment_starts"),
        )
    )


def find_optimal_partition(
    values: np.ndarray, penalty: float
) -> tuple[float, list[int]]:
    """Return the cost and segment start indices from optimal partitioning (Jackson et al., 2005).

    The cost is the squared error plus a penalty per segment. A running mean and squared error are
    maintained for every candidate last segment. Prefix-sum differences would be simpler, but lose
    floating-point precision after a spike.
    """
    n_values = len(values)
    min_cost = np.zeros(n_values + 1)
    last_start = np.zeros(n_values + 1, dtype=int)
    means = np.zeros(n_values)
    squared_errors = np.zeros(n_values)
    for end, value in enumerate(values, start=1):
        delta = value - means[:end]
        means[:end] += delta / np.arange(end, 0, -1)
        squared_errors[:end] += delta * (value - means[:end])
        costs = min_cost[:end] + squared_errors[:end]
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]] + penalty
    starts = [int(last_start[n_values])]
    while starts[-1] > 0:
        starts.append(int(last_start[starts[-1]]))
    return float(min_cost[n_values]), starts[::-1]


def _apply_per_series(func: Callable[[np.ndarray], tuple], schema: str) -> Column:
    """Apply ``func`` to each row's ``values`` array and return a struct with the given schema.

    An Arrow UDF keeps input and output arrays in flat buffers, whereas a pandas UDF would box every
    number it returns. NaN results are converted to null.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        results = [
            func(series.values.to_numpy(zero_copy_only=False)) for series in batch
        ]
        return pa.array(results, arrow_type, from_pandas=True)

    return apply("values")
