"""Data quality checks: panel freshness, stale series, gaps and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    median,
    row_number,
    when,
)

from spreadloom.functions.numbers import EPSILON
from spreadloom.functions.panel import (
    SERIES_KEYS,
    date_ordered_window,
    has,
    cumulative_window,
    stack_rows,
    series_col,
)
from spreadloom.series import STANDARD_SERIES
from spreadloom.shared import materialize

GAP_FACTOR = 5
SPIKE_FACTOR = 10.0


def compute_freshness(aligned: DataFrame) -> DataFrame:
    """Compute each panel's date range and its lag in days behind the most up-to-date panel."""
    panel_stats = materialize(
        aligned.groupBy("panel_id").agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("as_of_date"),
            count("*").alias("n_rows"),
            bit_count(F.max("series_mask")).cast("long").alias("n_series"),
            F.max("last_fetched").alias("last_fetched"),
        )
    )
    max_as_of_date = panel_stats.agg(F.max("as_of_date")).scalar()
    return panel_stats.withColumn("days_behind", datediff(max_as_of_date, "as_of_date"))


def compute_staleness(aligned: DataFrame) -> DataFrame:
    """Compute each series' last quote date, trailing forward-fill length and last change date."""
    obs_date = col("obs_date")
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {"row_no": row_number().over(date_ordered_window())}
    agg_exprs = []
    for name in STANDARD_SERIES:
        is_quoted = series_col(name).isNotNull()
        has_changed = is_quoted & ~series_col(name).eqNullSafe(col(f"{name}_before"))
        window_cols[f"{name}_before"] = last(series_col(name), ignorenulls=True).over(
            preceding_window
        )
        agg_exprs += [
            F.max(when(is_quoted, obs_date)).alias(f"{name}_quoted"),
            F.max(when(is_quoted, col("row_no"))).alias(f"{name}_row"),
            F.max(when(has_changed, obs_date)).alias(f"{name}_moved"),
        ]
    stacked = stack_rows(
        {
            "series": name,
            "as_of_date": col("as_of_date"),
            "last_quoted": col(f"{name}_quoted"),
            "days_stale": datediff("as_of_date", f"{name}_quoted"),
            "rows_carried": col("n_rows") - col(f"{name}_row"),
            "unchanged_since": col(f"{name}_moved"),
            "is_present": has(name),
        }
        for name in STANDARD_SERIES
    )
    return (
        aligned.withColumns(window_cols)
        .groupBy("panel_id", "series_mask")
        .agg(
            F.max(obs_date).alias("as_of_date"), count("*").alias("n_rows"), *agg_exprs
        )
        .select("panel_id", stacked)
        .filter("is_present")
        .drop("is_present")
    )


def find_gaps(quotes: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Find gaps between quotes longer than ``factor`` times the series' (lower) median interval."""
    series_window = date_ordered_window(SERIES_KEYS)
    previous_date = lag("obs_date").over(series_window)
    median_interval = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_days)")
    return (
        quotes.withColumns(
            {
                "gap_start": previous_date,
                "gap_days": datediff("obs_date", previous_date),
                "jump": col("value") - lag("value").over(series_window),
            }
        )
        .withColumn(
            "usual_days",
            median_interval.over(Window.partitionBy(*SERIES_KEYS)).cast("int"),
        )
        .filter(col("gap_days") > factor * col("usual_days"))
        .selectExpr(
            *SERIES_KEYS,
            "gap_start",
            "obs_date AS gap_end",
            "gap_days",
            "usual_days",
            "jump",
        )
    )


def find_spikes(quotes: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find values above or below both neighbours by more than ``factor`` times the median move.

    The median is taken over the absolute sizes of the series' non-zero moves. A genuine level shift
    differs from only one neighbour, so it is not flagged.
    """
    return _with_spike_flags(quotes, factor).filter("is_spike").drop("is_spike")


def replace_spikes(quotes: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Replace each spike (see ``find_spikes``) with the last non-spike value before it."""
    last_valid = last(when(~col("is_spike"), col("value")), ignorenulls=True)
    value = last_valid.over(cumulative_window(SERIES_KEYS)).alias("value")
    return _with_spike_flags(quotes, factor).select(*SERIES_KEYS, "obs_date", value)


def _with_spike_flags(quotes: DataFrame, factor: float) -> DataFrame:
    series_window = date_ordered_window(SERIES_KEYS)
    value = col("value")
    diff_prev = value - col("previous_value")
    diff_next = value - col("next_value")
    median_move = median(when(diff_prev != 0, F.abs(diff_prev))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    exceeds_threshold = (
        least(F.abs(diff_prev), F.abs(diff_next)) > factor * col("usual_move") + EPSILON
    )
    return (
        quotes.select(
            *SERIES_KEYS,
            "obs_date",
            value,
            lag(value).over(series_window).alias("previous_value"),
            lead(value).over(series_window).alias("next_value"),
        )
        .withColumn("usual_move", median_move)
        .withColumn(
            "is_spike",
            coalesce((diff_prev * diff_next > 0) & exceeds_threshold, lit(False)),
        )
    )
