"""Detect runs of consecutive rows (gaps and islands): recessions, inversions and other episodes.

Rows are numbered once and then filtered to those in an episode. Runs are identified from the row
numbers, so only the small filtered subset is sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from spreadloom.functions.numbers import EPSILON, snap_to_zero
from spreadloom.functions.panel import (
    PANEL_KEYS,
    RECESSION_THRESHOLD,
    full_partition_window,
    date_ordered_window,
    in_trailing_years,
    in_recession,
    stack_rows,
    series_col,
)
from spreadloom.operators.selection import with_as_of_date
from spreadloom.series import (
    HEADLINE_METRICS,
    RANGE_YEARS,
    RECESSION,
    ZSCORE_THRESHOLD,
    ZSCORES,
    get_range_years,
)

POSITION_COLUMNS = ("as_of_date", "row_no", "next_date")


def with_row_numbers(df: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Add ``row_no`` and ``next_date``, which is null on a group's last row."""
    window = date_ordered_window(keys)
    return df.withColumns(
        {
            "row_no": row_number().over(window),
            "next_date": lead("obs_date").over(window),
        }
    )


def with_positions(panel: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` so that downstream steps do not depend on row order."""
    return with_row_numbers(with_as_of_date(panel))


def with_run_id(filtered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run_id`` shared by consecutive rows in a filtered subset of numbered rows."""
    return filtered.withColumn(
        "run_id", col("row_no") - row_number().over(date_ordered_window(keys))
    )


def runs(filtered: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate a filtered subset of numbered rows to one row per consecutive run.

    ``span_start`` and ``last_date`` are the run's first and last dates. ``span_end`` is the date of
    the first row after the run or, if the run ``is_open``, its last date.
    """
    return (
        with_run_id(filtered, keys)
        .groupBy(*keys, "run_id")
        .agg(
            F.min("obs_date").alias("span_start"),
            F.max(coalesce("next_date", "obs_date")).alias("span_end"),
            F.max("obs_date").alias("last_date"),
            bool_or(col("next_date").isNull()).alias("is_open"),
            count("*").alias("n_rows"),
            *aggregates,
        )
        .drop("run_id")
    )


def find_recession_spans(
    df: DataFrame, skip_nulls: bool = True, keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Return recession intervals. A null indicator ends a recession unless ``skip_nulls`` is set."""
    if skip_nulls:
        df = df.filter(series_col(RECESSION).isNotNull())
    return runs(with_row_numbers(df, keys).filter(in_recession()), keys).drop(
        "last_date"
    )


def window_recession_spans(
    panel: DataFrame, range_labels: Sequence[str] = tuple(RANGE_YEARS)
) -> DataFrame:
    """Return the recession intervals in each trailing window, clipped to the window's first row."""
    windows = stack_rows(
        {"range_label": label, "years": get_range_years(label)}
        for label in range_labels
    )
    recession_rows = (
        with_positions(panel)
        .filter(in_recession())
        .select("*", windows)
        .filter(in_trailing_years(col("years")))
    )
    return runs(recession_rows, ["panel_id", "range_label"]).drop("last_date", "n_rows")


def zscore_episodes(
    scored: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Find periods when a headline metric's z-score stayed beyond the threshold on the same side."""
    zscores = stack_rows(
        {"metric": metric, "z": series_col(name)} for name, metric in ZSCORES.items()
    )
    outliers = (
        with_row_numbers(scored)
        .select("*", zscores)
        .filter(F.abs("z") > threshold)
        .withColumn("side", when(col("z") > 0, "high").otherwise("low"))
    )
    peak = max_by("z", F.abs("z")).alias("peak_z")
    return runs(outliers, ["panel_id", "metric", "side"], peak).selectExpr(
        "panel_id",
        "metric",
        "span_start AS first_date",
        "last_date",
        "side",
        "n_rows",
        "peak_z",
        "is_open",
    )


def curve_inversions(panel: DataFrame) -> DataFrame:
    """Find periods with the ten-year yield below the two-year, and the next recession after each."""
    is_onset = in_recession() & ~lag(in_recession(), 1, False).over(
        date_ordered_window()
    )
    # Sorting descending turns the lookahead into a running frame, which Spark evaluates in one pass.
    lookahead_window = Window.partitionBy("panel_id").orderBy(desc("obs_date"))
    lookahead_window = lookahead_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inverted = (
        with_row_numbers(panel)
        .withColumn("onset", when(is_onset, col("obs_date")))
        .withColumn("next_onset", F.min("onset").over(lookahead_window))
        .filter(col("dgs10") < col("dgs2"))
    )
    spans = runs(
        inverted,
        PANEL_KEYS,
        F.min("twos_tens").alias("deepest"),
        F.min("next_onset").alias("next_recession"),
    )
    lead_days = datediff("next_recession", "span_start")
    return spans.drop("last_date", "n_rows").withColumn("lead_days", lead_days)


def compute_recession_stats(
    panel: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute each metric's entry, mean and peak per recession, plus its non-recession mean."""
    is_expansion = series_col(RECESSION) <= RECESSION_THRESHOLD
    panel_window = full_partition_window()
    baseline_means = {
        f"{m}_calm": avg(when(is_expansion, series_col(m))).over(panel_window)
        for m in metrics
    }
    recession_rows = with_run_id(
        with_row_numbers(panel).withColumns(baseline_means).filter(in_recession()),
        PANEL_KEYS,
    )
    span_start = F.min("obs_date").over(Window.partitionBy("panel_id", "run_id"))
    values = stack_rows(
        {"metric": m, "value": series_col(m), "calm_mean": col(f"{m}_calm")}
        for m in metrics
    )
    keys = ["panel_id", "metric", "span_start"]
    is_peak = col("peak") - col("value") <= EPSILON
    return (
        recession_rows.withColumn("span_start", span_start)
        .select("panel_id", "span_start", "obs_date", values)
        .filter(col("value").isNotNull())
        .withColumn("peak", F.max("value").over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            snap_to_zero(min_by("value", "obs_date")).alias("entry_value"),
            snap_to_zero(avg("value")).alias("mean_value"),
            snap_to_zero(F.max("value")).alias("peak_value"),
            F.min(when(is_peak, col("obs_date"))).alias("peak_date"),
            snap_to_zero(F.max("calm_mean")).alias("calm_mean"),
        )
    )
