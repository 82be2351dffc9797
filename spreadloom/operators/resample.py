"""Resample panels to business-day or monthly frequency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    unix_date,
    weekday,
    when,
)

from spreadloom.functions.dates import month_start
from spreadloom.functions.numbers import snap_to_zero
from spreadloom.functions.panel import (
    SERIES_KEYS,
    full_partition_window,
    date_ordered_window,
    series_col,
)
from spreadloom.operators.panel import (
    forward_fill,
    latest_value,
    to_long,
    clean_series_rows,
)
from spreadloom.series import STANDARD_SERIES, get_column_names

_FRIDAY = 4


def resample_business_days(aligned: DataFrame) -> DataFrame:
    """Forward-fill each panel onto every weekday in its date range, carrying over weekend values.

    Each row is exploded into the days before the next row, which avoids a calendar table join.
    """
    n_quoted = reduce(
        add, [series_col(name).isNotNull().cast("int") for name in STANDARD_SERIES]
    )
    end_date = coalesce(
        date_sub(lead("obs_date").over(date_ordered_window()), 1), "obs_date"
    )
    day = col("day")
    return (
        forward_fill(aligned.withColumn("n_quoted", n_quoted))
        .withColumn("until", end_date)
        .withColumn("day", explode(sequence(unix_date("obs_date"), unix_date("until"))))
        .withColumn("day", date_from_unix_date(day))
        .filter(weekday(day) <= _FRIDAY)
        .select(
            "panel_id",
            day.alias("obs_date"),
            when(day == col("obs_date"), col("n_quoted"))
            .otherwise(0)
            .alias("n_quoted"),
            *get_column_names(STANDARD_SERIES),
        )
    )


def adjacent_month_value(
    column: str, offset: int, keys: Sequence[str] = SERIES_KEYS
) -> Column:
    """Return a column's value in the previous (-1) or next (1) calendar month, or null if absent."""
    window = date_ordered_window(keys, "month_start")
    is_adjacent = lead("month_start", offset).over(window) == add_months(
        "month_start", offset
    )
    return when(is_adjacent, lead(column, offset).over(window))


def monthly_bars(aligned: DataFrame) -> DataFrame:
    """Compute each series' monthly open, high, low, close, mean and close-to-close change."""
    with_month = aligned.withColumn("month_start", month_start("obs_date"))
    return (
        to_long(with_month, STANDARD_SERIES, keep=["month_start"])
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(
            min_by("value", "obs_date").alias("open_value"),
            F.max("value").alias("high_value"),
            F.min("value").alias("low_value"),
            max_by("value", "obs_date").alias("close_value"),
            snap_to_zero(avg("value")).alias("mean_value"),
            count("*").alias("n_values"),
        )
        .withColumn(
            "change",
            snap_to_zero(col("close_value") - adjacent_month_value("close_value", -1)),
        )
    )


def compute_monthly_closes(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return monthly closes from each series' latest snapshot, pre-aggregating before the shuffle."""
    return (
        clean_series_rows(observations, series)
        .groupBy(*SERIES_KEYS, month_start("obs_date").alias("month_start"))
        .agg(latest_value().alias("close_value"), F.max("snapshot_date").alias("seen"))
        .withColumn(
            "newest",
            F.max("seen").over(full_partition_window(SERIES_KEYS, "month_start")),
        )
        .filter("seen = newest AND close_value IS NOT NULL")
        .drop("seen", "newest")
    )


def compute_monthly_moves(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute the month-over-month ``move`` in each close, where the previous month has a close."""
    move = col("close_value") - adjacent_month_value("close_value", -1)
    moves = compute_monthly_closes(observations, series).withColumn("move", move)
    return moves.filter(col("move").isNotNull()).drop("close_value")


def get_month_end_rows(panel: DataFrame) -> DataFrame:
    """Return each panel's last row per calendar month, with a ``month_start`` column."""
    next_date = lead("obs_date").over(date_ordered_window())
    is_last = coalesce(next_date > last_day("obs_date"), lit(True))
    month_ends = (
        panel.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")
    )
    return month_ends.withColumn("month_start", month_start("obs_date"))
