"""Metrics that compare a spread with its own history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    lag,
    ln,
    max_by,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from spreadloom.functions.numbers import EPSILON, snap_to_zero, safe_divide
from spreadloom.functions.panel import (
    SERIES_KEYS,
    full_partition_window,
    date_ordered_window,
    in_trailing_years,
    stack_rows,
    series_col,
)
from spreadloom.operators import rolling
from spreadloom.operators.selection import with_as_of_date
from spreadloom.series import HEADLINE_METRICS, RANGE_YEARS, get_column_names


def compute_rolling_moments(
    panel: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute the 90-row rolling count, mean and standard deviation per non-null metric value."""
    return _unpivot_metrics(
        rolling.with_moments(panel, get_column_names(metrics)),
        metrics,
        lambda c: {
            "n_values": col(f"{c}_n"),
            "rolling_mean": snap_to_zero(col(f"{c}_mean")),
            "rolling_std": snap_to_zero(col(f"{c}_std")),
        },
    )


def compute_calendar_zscores(
    panel: DataFrame, days: int = 90, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute each non-null metric value's z-score over the trailing ``days`` calendar days."""
    return _unpivot_metrics(
        rolling.with_moments(
            panel, get_column_names(metrics), rolling.trailing_days_frame(days)
        ),
        metrics,
        lambda c: {"n_values": col(f"{c}_n"), "z": rolling.zscore_of(c)},
    )


def compute_year_ranges(
    panel: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute the trailing one-year high, low and range position per non-null metric value."""
    ranges = _unpivot_metrics(
        rolling.with_extremes(panel, get_column_names(metrics)),
        metrics,
        lambda c: {"high_1y": col(f"{c}_high"), "low_1y": col(f"{c}_low")},
    )
    low = col("low_1y")
    return ranges.withColumn(
        "range_position", safe_divide(col("value") - low, col("high_1y") - low)
    )


def compute_current_percentiles(
    panel: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute each metric's current percentile rank and its median in every trailing window.

    A window holds at most one value per day, so it is collected into a sorted array. Spark's
    ``median`` would keep an on-heap hash map per window and need a separate row for every value.
    """
    window_flags = {
        f"in_{label}": in_trailing_years(years) for label, years in RANGE_YEARS.items()
    }
    agg_exprs, row_specs = [], []
    for metric, c in zip(metrics, get_column_names(metrics)):
        agg_exprs.append(max_by(c, "obs_date").alias(f"{c}_current"))
        for label in RANGE_YEARS:
            window_values = collect_list(when(col(f"in_{label}"), col(c)))
            agg_exprs.append(sort_array(window_values).alias(f"{c}_{label}"))
            row_specs.append(
                {
                    "metric": metric,
                    "range_label": label,
                    "current": col(f"{c}_current"),
                    "values": col(f"{c}_{label}"),
                }
            )
    current = col("current")
    count = size("values")
    n_at_or_below = size(F.filter("values", lambda value: value <= current + EPSILON))
    lower_median, upper_median = (
        get("values", shiftright(n, 1)) for n in (count - 1, count)
    )
    return (
        with_as_of_date(panel)
        .withColumns(window_flags)
        .groupBy("panel_id")
        .agg(*agg_exprs)
        .select("panel_id", stack_rows(row_specs))
        .filter(current.isNotNull())
        .select(
            "panel_id",
            "metric",
            "range_label",
            snap_to_zero(current).alias("current_value"),
            count.cast("long").alias("n_values"),
            (n_at_or_below / count).alias("percentile"),
            snap_to_zero(lower_median / 2 + upper_median / 2).alias("median_value"),
        )
    )


def find_max_widenings(quotes: DataFrame) -> DataFrame:
    """Find each series' largest trough-to-peak widening and the date it returned to the trough."""
    preceding_window = date_ordered_window(SERIES_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    obs_date = col("obs_date")
    value = col("value")
    # The negated date breaks ties: min picks the latest trough, and max the earliest peak.
    tiebreaker = (-unix_date(obs_date)).alias("backwards")
    trough = F.min(struct(value, tiebreaker, obs_date)).over(preceding_window)
    widening = struct(
        (value - col("trough.value")).alias("size"), tiebreaker, obs_date, "trough"
    )
    is_recovered = (obs_date > col("worst.obs_date")) & (
        value <= col("worst.trough.value")
    )
    return (
        quotes.withColumn("trough", trough)
        .withColumn("worst", F.max(widening).over(full_partition_window(SERIES_KEYS)))
        .filter(col("worst.size") > 0)
        .groupBy(
            *SERIES_KEYS,
            col("worst.size").alias("widening"),
            col("worst.trough.obs_date").alias("trough_date"),
            col("worst.obs_date").alias("peak_date"),
        )
        .agg(F.min(when(is_recovered, obs_date)).alias("recovery_date"))
    )


def compute_widening_var(
    series_df: DataFrame, quotes: DataFrame, confidence: float = 0.99
) -> DataFrame:
    """Compute and backtest each series' one-step-ahead value at risk (VaR) of spread widening.

    Regardless of distribution, the next move exceeds the maximum of the last 99 with probability
    1/100. That maximum is the 99% VaR, which is null for a series with fewer moves. Each move is
    backtested against the VaR known before it, and ``kupiec`` is the likelihood ratio statistic of
    Kupiec (1995): above 3.84, the breach rate differs significantly from the expected rate.

    Every series in ``series_df`` gets a row with its ``n_moves``, even if it has no quotes.
    """
    series_window = date_ordered_window(SERIES_KEYS)
    moves = quotes.withColumn(
        "move", col("value") - lag("value").over(series_window)
    ).dropna()
    frame = rolling.RowFrame(max(1, round(confidence / (1 - confidence))))
    var_limit = when(row_number().over(series_window) >= frame.size, col("move_high"))
    n_tested = col("n_tested")
    n_breaches = col("n_breaches")

    def log_ratio_term(count: Column, probability: float) -> Column:
        return when(count > 0, count * ln(count / (n_tested * probability))).otherwise(
            0.0
        )

    log_ratio = log_ratio_term(n_breaches, 1 - confidence) + log_ratio_term(
        n_tested - n_breaches, confidence
    )
    backtest = (
        rolling.with_extremes(moves, ["move"], frame, keys=SERIES_KEYS)
        .withColumn("limit", var_limit)
        .withColumn("limit_before", lag("limit").over(series_window))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_moves"),
            max_by("limit", "obs_date").alias("value_at_risk"),
            F.count("limit_before").alias("n_tested"),
            count_if(col("move") > col("limit_before") + EPSILON).alias("n_breaches"),
        )
        .withColumn("kupiec", when(n_tested > 0, 2 * log_ratio))
    )
    all_series = (
        series_df.select(*SERIES_KEYS)
        .distinct()
        .join(backtest, list(SERIES_KEYS), "left")
    )
    return all_series.fillna(0, ["n_moves", "n_tested", "n_breaches"])


def _unpivot_metrics(
    panel: DataFrame,
    metrics: Sequence[str],
    build_fields: Callable[[str], Mapping[str, Column]],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per non-null metric value, adding the columns from ``build_fields``."""
    stacked = stack_rows(
        {"metric": m, "value": series_col(m), **build_fields(m.lower())}
        for m in metrics
    )
    long_df = panel.select("panel_id", "obs_date", *passthrough_cols, stacked).filter(
        col("value").isNotNull()
    )
    key_cols = ["panel_id", "metric", "obs_date"]
    return long_df.select(*key_cols, *[c for c in long_df.columns if c not in key_cols])
