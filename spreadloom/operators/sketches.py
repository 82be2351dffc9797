"""Approximate aggregations with mergeable sketches; tasks shuffle one sketch per group, not rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    size,
    xxhash64,
    year,
)

from spreadloom.functions.panel import SERIES_KEYS
from spreadloom.operators.joins import lookup_join
from spreadloom.operators.markets import with_market
from spreadloom.operators.panel import to_long
from spreadloom.series import CREDIT_SPREADS, RATE_SERIES
from spreadloom.shared import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
PERCENTILE_STEPS = 400
# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14


def estimate_yearly_quantiles(aligned: DataFrame, panels: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each rate series per market and year."""
    keys = ["market", "series", "obs_year"]
    estimates = percentile_approx("value", list(QUANTILES.values()), SKETCH_ACCURACY)
    quantile_cols = [
        get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    enriched_df = with_market(aligned, panels).withColumn("obs_year", year("obs_date"))
    return (
        to_long(enriched_df, RATE_SERIES, keep=["market", "obs_year"])
        .groupBy(*keys)
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select(*keys, "n_values", *quantile_cols)
    )


def estimate_market_percentiles(aligned: DataFrame, panels: DataFrame) -> DataFrame:
    """Estimate each current value's percentile rank among all values of that series in its market."""
    keys = ["market", "series"]
    probabilities = lit((np.arange(PERCENTILE_STEPS) + 0.5) / PERCENTILE_STEPS)
    quantile_grid = percentile_approx("value", probabilities, SKETCH_ACCURACY)
    per_series = to_long(aligned, CREDIT_SPREADS).groupBy(*SERIES_KEYS)
    histories = per_series.agg(
        max_by("value", "obs_date").alias("value"),
        collect_list("value").alias("history"),
    )
    histories = materialize(with_market(histories, panels))
    distributions = histories.select(*keys, explode("history").alias("value")).groupBy(
        *keys
    )
    distributions = distributions.agg(
        count("*").alias("n_pool"), quantile_grid.alias("grid")
    )
    grid_rank = size(F.filter("grid", lambda quantile: quantile <= col("value")))
    return lookup_join(
        histories.drop("history"), distributions, keys, "panel_id"
    ).select(
        *SERIES_KEYS,
        "market",
        col("value").alias("current_value"),
        "n_pool",
        (grid_rank / PERCENTILE_STEPS).alias("percentile"),
    )


def estimate_store_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct panel and point counts per series, by year and over ``all`` years.

    HyperLogLog sketches are built once per series and year, then merged to get the totals.
    """
    sketch_inputs = {
        "approx_panels": "panel_id",
        "approx_points": xxhash64("panel_id", "obs_date"),
    }
    return (
        observations.groupBy("series", year("obs_date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(expr, HLL_PRECISION).alias(c)
                for c, expr in sketch_inputs.items()
            ],
        )
        .withColumn("period", explode(array(col("year").cast("string"), lit("all"))))
        .groupBy("series", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in sketch_inputs],
        )
    )
