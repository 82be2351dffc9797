"""Incremental updates published between snapshots: new quotes, corrections and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lead,
    struct,
    to_date,
    when,
)

from spreadloom.functions.dates import seconds_between
from spreadloom.functions.numbers import EPSILON
from spreadloom.functions.panel import (
    SERIES_KEYS,
    date_ordered_window,
    cumulative_window,
)
from spreadloom.operators.joins import lookup_join
from spreadloom.operators.panel import (
    get_current_observations,
    forward_fill,
    pivot_series,
    clean_series_rows,
    with_spreads,
)
from spreadloom.operators.rolling import with_moments, zscore_of
from spreadloom.series import GRADES, STANDARD_SERIES, ZSCORE_THRESHOLD
from spreadloom.shared import spool
from spreadloom.sizing import spread, estimate_stored_bytes

POINT_KEYS = [*SERIES_KEYS, "obs_date"]
LATE_AFTER_SECONDS = 3600
LONG_WEEKEND_HOURS = 96


def rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    return when(col("obs_date").isNull(), "no_date").when(
        ~col("series").isin(*STANDARD_SERIES), "unknown_series"
    )


def publication_order() -> Column:
    """Return a struct that sorts updates in publication order, regardless of arrival time."""
    return struct("published_at", "update_id", "withdrawn", "value")


def get_latest_updates(
    updates: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Return the latest update for each panel, series and date.

    Withdrawals are kept as tombstones so that a late-arriving older update cannot undo them.
    Applying this to earlier results plus new updates is equivalent to applying it to all updates.
    """
    return (
        clean_series_rows(updates, series)
        .filter(col("obs_date").isNotNull())
        .groupBy(*POINT_KEYS)
        .agg(F.max(publication_order()).alias("winner"))
        .select(*POINT_KEYS, "winner.*")
    )


def get_active_values(
    updates: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Return the latest update per point, excluding withdrawn points. Values may be null."""
    return get_latest_updates(updates, series).filter(~col("withdrawn"))


def find_feed_mismatches(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile each series' latest snapshot with the update feed and return the mismatched dates.

    Only updates published before the snapshot date are used, and each series is compared from the
    earliest date they cover. Both sides are first deduplicated to one row per date. They are matched
    with a union and group-by, which unlike a join shares one shuffle with the per-series window.
    """
    current_df = spool(get_current_observations(observations), "current")
    snapshot_dates = current_df.select(*SERIES_KEYS, "snapshot_date").distinct()
    is_before_snapshot = to_date("published_at") < col("snapshot_date")
    latest_updates = get_latest_updates(
        lookup_join(updates, snapshot_dates, SERIES_KEYS, "update_id").filter(
            is_before_snapshot
        )
    )
    withdrawn = col("withdrawn")
    snapshot_value = col("snapshot_value")
    feed_value = col("feed_value")
    feed_df = latest_updates.withColumn("feed_value", when(~withdrawn, col("value")))
    in_snapshot = col("snapshot_date").isNotNull()
    in_feed = col("published_at").isNotNull()
    values_differ = (snapshot_value.isNull() != feed_value.isNull()) | (
        F.abs(snapshot_value - feed_value) > EPSILON
    )
    verdict = (
        when(~in_feed, "snapshot_only")
        .when(withdrawn, when(in_snapshot, "not_withdrawn"))
        .when(~in_snapshot, "feed_only")
        .when(values_differ, "differs")
    )
    combined_df = current_df.withColumnRenamed("value", "snapshot_value").unionByName(
        feed_df, allowMissingColumns=True
    )
    return (
        spread(
            combined_df,
            estimate_stored_bytes(observations) + estimate_stored_bytes(updates),
            *SERIES_KEYS,
        )
        .groupBy(*POINT_KEYS)
        .agg(*[F.max(c).alias(c) for c in combined_df.columns if c not in POINT_KEYS])
        .withColumns(
            {
                "verdict": verdict,
                "is_covered": F.max(in_feed).over(cumulative_window(SERIES_KEYS)),
            }
        )
        .filter("is_covered AND verdict IS NOT NULL")
        .select(*POINT_KEYS, "verdict", "snapshot_value", "feed_value", "update_id")
    )


def get_latest_moves(updates: DataFrame) -> DataFrame:
    """Return each series' latest non-null value and its change from the previous one."""
    series_window = date_ordered_window(SERIES_KEYS)
    return (
        get_active_values(updates)
        .filter(col("value").isNotNull())
        .select(
            *POINT_KEYS,
            "value",
            "update_id",
            lag("obs_date").over(series_window).alias("previous_date"),
            (col("value") - lag("value").over(series_window)).alias("change"),
            lead("obs_date").over(series_window).isNull().alias("is_latest"),
        )
        .filter("is_latest")
        .drop("is_latest")
    )


def compute_published_spread(updates: DataFrame) -> DataFrame:
    """Return HY OAS, IG OAS and their difference, forward-filled over the union of their dates."""
    aligned = pivot_series(
        get_active_values(updates, GRADES), ["panel_id", "obs_date"], GRADES
    )
    return with_spreads(forward_fill(aligned)).select(
        "panel_id", "obs_date", "hy_oas", "ig_oas", "hy_ig_spread"
    )


def find_zscore_alerts(
    updates: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the published spreads whose absolute rolling z-score exceeds ``threshold``."""
    values_df = get_active_values(updates, GRADES).select(*POINT_KEYS, "value").dropna()
    moments_df = with_moments(values_df, ["value"], keys=SERIES_KEYS)
    return moments_df.select(*values_df.columns, zscore_of("value").alias("z")).filter(
        F.abs("z") > threshold
    )


def to_activity_intervals(updates: DataFrame) -> DataFrame:
    """Convert each update to a zero-length activity interval for ``aggregate_daily_activity``."""
    return updates.selectExpr(
        *SERIES_KEYS, "published_at AS first_at", "published_at AS last_at"
    )


def aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Return each series' first and last activity time per day, enough to detect multi-day gaps."""
    grouped = activity.groupBy(*SERIES_KEYS, col("first_at").cast("date").alias("day"))
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return grouped.agg(*bounds).drop("day")


def find_activity_gaps(activity: DataFrame) -> DataFrame:
    """Return each series' closed gaps above the threshold, plus its open gap of any length."""
    resumed_at = lead("first_at").over(date_ordered_window(SERIES_KEYS, "first_at"))
    return (
        aggregate_daily_activity(activity)
        .select(
            *SERIES_KEYS,
            col("last_at").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(col("resumed_at").isNull() | _exceeds_gap_threshold(col("resumed_at")))
    )


def find_outages(activity_gaps: DataFrame) -> DataFrame:
    """Return gaps in standard series that exceed a long weekend, as of the feed's latest update."""
    latest_update_at = activity_gaps.agg(F.max("silent_from")).scalar()
    gap_end = col("until")
    return (
        activity_gaps.filter(col("series").isin(*STANDARD_SERIES))
        .withColumn("until", coalesce("resumed_at", latest_update_at))
        .filter(_exceeds_gap_threshold(gap_end))
        .withColumn(
            "silent_seconds",
            _floor_seconds(seconds_between(col("silent_from"), gap_end)),
        )
        .drop("until")
    )


def count_daily_updates(updates: DataFrame) -> DataFrame:
    """Count valid, quarantined, withdrawn and late updates per publication day in deduplicated input."""
    is_valid = rejection_reason().isNull()
    delay = when(is_valid, seconds_between(col("published_at"), col("received_at")))
    return updates.groupBy(col("published_at").cast("date").alias("published_on")).agg(
        count_if(is_valid).alias("n_logged"),
        count_if(~is_valid).alias("n_quarantined"),
        count_if(is_valid & col("withdrawn")).alias("n_withdrawn"),
        count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
        _floor_seconds(F.max(delay)).alias("max_delay_seconds"),
    )


def _exceeds_gap_threshold(gap_end: Column) -> Column:
    return seconds_between(col("silent_from"), gap_end) > LONG_WEEKEND_HOURS * 3600


def _floor_seconds(seconds: Column) -> Column:
    return floor(seconds).cast("long")
