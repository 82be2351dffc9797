"""Stress tests that apply a market's historical recession shocks to its panels' current spreads.

Panels are first aggregated to one row per market and month, so sort sizes are bounded by the number
of months, regardless of how many panels a market has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    max_by,
    row_number,
    try_divide,
    when,
)

from spreadloom.functions.dates import month_start, subtract_years
from spreadloom.functions.panel import (
    RECESSION_THRESHOLD,
    SERIES_KEYS,
    date_ordered_window,
)
from spreadloom.operators.joins import lookup_join
from spreadloom.operators.markets import build_spread_index, with_market
from spreadloom.operators.panel import align_series, to_long
from spreadloom.series import GRADES, RECESSION
from spreadloom.shared import spool

_SCENARIO_KEYS = ["first_month", "last_month"]


def run_stress_test(observations: DataFrame, panels: DataFrame) -> DataFrame:
    """Multiply each grade's latest value by the ``shock_factor`` of every recession in its market."""
    aligned = spool(align_series(observations, [*GRADES, RECESSION]), "aligned")
    grades = to_long(aligned, GRADES)
    recessions = find_market_recessions(to_long(aligned, [RECESSION]), panels)
    shocks = compute_shock_factors(recessions, build_spread_index(grades, panels))
    current = grades.groupBy(*SERIES_KEYS).agg(
        max_by("value", "obs_date").alias("current_value")
    )
    stressed = (col("current_value") * col("shock_factor")).alias("stressed_value")
    return lookup_join(
        with_market(current, panels), shocks, ["market", "series"], "panel_id"
    ).select(
        *SERIES_KEYS,
        *_SCENARIO_KEYS,
        "market",
        "shock_factor",
        "current_value",
        stressed,
    )


def find_market_recessions(indicators: DataFrame, panels: DataFrame) -> DataFrame:
    """Find runs of months that over half of a market's reporting panels ended in recession."""
    ends_in_recession = max_by("value", "obs_date") > RECESSION_THRESHOLD
    panel_months = indicators.groupBy(
        "panel_id", month_start("obs_date").alias("month_start")
    )
    # Gaps and islands: subtracting the row number maps consecutive months to the same run key.
    run_key = add_months(
        "month_start",
        -row_number().over(date_ordered_window(["market"], "month_start")),
    )
    return (
        with_market(panel_months.agg(ends_in_recession.alias("is_on")), panels)
        .groupBy("market", "month_start")
        .agg((2 * count_if("is_on") > count("*")).alias("has_majority"))
        .filter("has_majority")
        .withColumn("run", run_key)
        .groupBy("market", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
        .drop("run")
    )


def compute_shock_factors(recessions: DataFrame, spread_index: DataFrame) -> DataFrame:
    """Divide the index's peak in each recession by its low in the prior year, where both exist."""
    month = col("month_start")
    first_month = col("first_month")
    index_value = col("index_value")
    peak = F.max(when(month >= first_month, index_value))
    low = F.min(when(month < first_month, index_value))
    return (
        recessions.join(spread_index, "market")
        .filter(month.between(subtract_years(first_month, 1), col("last_month")))
        .groupBy("market", "series", *_SCENARIO_KEYS)
        .agg(try_divide(peak, low).alias("shock_factor"))
        .filter(col("shock_factor").isNotNull())
    )
