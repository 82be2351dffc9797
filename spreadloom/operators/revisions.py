"""Track data changes between consecutive snapshots.

These operators read every snapshot, and a frequently fetched panel may have thousands. Only its
list of snapshot dates is ever sorted in full. Observations are first pivoted to one wide row per
snapshot date and observation date, which also deduplicates them, and are then keyed by one of those
two dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from spreadloom.functions.dates import subtract_years
from spreadloom.functions.panel import (
    SERIES_KEYS,
    full_partition_window,
    date_ordered_window,
    has,
    get_available_series,
    series_bitmask,
    series_bit,
    cumulative_window,
    stack_rows,
    series_col,
)
from spreadloom.operators.joins import (
    fits_broadcast,
    measure_bytes,
    salted_join,
    broadcast_if_small,
)
from spreadloom.operators.panel import (
    forward_fill,
    aggregate_panel_days,
    pivot_series,
    clean_series_rows,
    with_spreads,
)
from spreadloom.operators.selection import filter_trailing_window
from spreadloom.operators.summary import STAT_COLUMNS, compute_year_stats
from spreadloom.series import (
    HEADLINE_METRICS,
    RATE_SERIES,
    STANDARD_SERIES,
    UNIT_FACTORS,
    get_column_names,
    get_input_series,
)
from spreadloom.shared import materialize

FETCH_KEYS = ["panel_id", "snapshot_date"]
SNAPSHOT_KEYS = [*SERIES_KEYS, "snapshot_date"]

# A value that changes by a factor in this range has most likely changed its unit.
UNIT_CHANGE_FACTORS = (50, 200)

# Lower bounds, in days, of the revision profile's age bands.
AGE_BANDS = (0, 7, 30, 90, 365)


def fetched_rows(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Pivot to one row per panel, snapshot and date; ``row_mask`` flags the series with a row."""
    cleaned = clean_series_rows(observations, series)
    return pivot_series(
        cleaned, [*FETCH_KEYS, "obs_date"], series, bit_or("bit").alias("row_mask")
    )


def get_snapshot_transitions(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Return each transition from ``previous_snapshot`` to the next, with a mask of its series.

    ``age`` is the number of later snapshots of those series, so it is 0 for the latest.
    """
    window = date_ordered_window(SERIES_KEYS, "snapshot_date")
    age = count("*").over(
        full_partition_window(SERIES_KEYS, "snapshot_date")
    ) - row_number().over(window)
    return (
        clean_series_rows(observations, series)
        .select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns(
            {"previous_snapshot": lag("snapshot_date").over(window), "age": age}
        )
        .groupBy(*FETCH_KEYS, "previous_snapshot", "age")
        .agg(bit_or(series_bit(series)).alias("series_mask"))
    )


def compare_snapshots(snapshot_rows: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return old and new values and any ``change`` per transition, series and date on either side.

    Each row is the new side of the transition into its snapshot and the old side of the transition
    out of it. A single aggregation pairs the two sides, which avoids an outer self-join.
    """
    series = get_available_series(snapshot_rows, STANDARD_SERIES)
    keys = [*FETCH_KEYS, "obs_date", "previous_snapshot", "age"]
    sides = stack_rows(
        [
            {"is_new": True, "fetched": col("snapshot_date")},
            {"is_new": False, "fetched": col("previous_snapshot")},
        ]
    )
    agg_exprs = []
    for side, predicate in [("new", "is_new"), ("old", "NOT is_new")]:
        agg_exprs.append(
            f"bit_or(if({predicate}, row_mask & series_mask, 0)) AS {side}_mask"
        )
        agg_exprs += [
            f"max({c}) FILTER (WHERE {predicate}) AS {side}_{c}"
            for c in get_column_names(series)
        ]
    unpivoted = stack_rows(
        {
            "series": name,
            "in_old": has(name, "old_mask"),
            "in_new": has(name, "new_mask"),
            "old_value": series_col(f"old_{name}"),
            "new_value": series_col(f"new_{name}"),
        }
        for name in series
    )
    change = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_value").eqNullSafe(col("new_value")), "revised")
    )
    return (
        snapshot_rows.withColumnRenamed("snapshot_date", "fetched")
        .join(transitions.select("*", sides), ["panel_id", "fetched"])
        .repartition("panel_id", "obs_date")
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .select(*keys, unpivoted)
        .filter("in_old OR in_new")
        .select(
            *SNAPSHOT_KEYS, *keys[2:], change.alias("change"), "old_value", "new_value"
        )
    )


def find_revisions(observations: DataFrame) -> DataFrame:
    """Return the dates each snapshot added, removed or revised, excluding initial snapshots."""
    transitions = get_snapshot_transitions(observations).filter(
        "previous_snapshot IS NOT NULL"
    )
    compared = compare_snapshots(fetched_rows(observations), transitions)
    return compared.filter("change IS NOT NULL").drop("age")


def build_value_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of published values with ``valid_from`` and ``valid_to`` dates.

    Each change to a date closes the previous version and, unless it is a removal, opens a new one.
    """
    version_window = date_ordered_window([*SERIES_KEYS, "obs_date"], "snapshot_date")
    return (
        compare_snapshots(
            fetched_rows(observations), get_snapshot_transitions(observations)
        )
        .filter("change IS NOT NULL")
        .select(
            *SERIES_KEYS,
            "obs_date",
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(version_window).alias("valid_to"),
            col("new_value").alias("value"),
            (col("age") - lead("age", 1, -1).over(version_window)).alias("n_snapshots"),
            "change",
        )
        .filter(col("change") != "removed")
        .drop("change")
    )


def get_history_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Reconstruct each series' latest snapshot on or before ``as_of`` from the value history."""
    is_valid = (col("valid_from") <= as_of) & (
        col("valid_to").isNull() | (col("valid_to") > as_of)
    )
    return history.filter(is_valid).select(*SERIES_KEYS, "obs_date", "value")


def detect_unit_changes(observations: DataFrame) -> DataFrame:
    """Find the snapshots in which most values switched between percent and basis points."""
    transitions = get_snapshot_transitions(observations, RATE_SERIES).filter(
        "previous_snapshot IS NOT NULL"
    )
    transitions = materialize(transitions)
    n_common, n_up, n_down = _unit_change_counts()
    return (
        compare_snapshots(
            fetched_rows(
                _prune_single_snapshot_series(observations, transitions), RATE_SERIES
            ),
            transitions,
        )
        .groupBy(*SNAPSHOT_KEYS, "previous_snapshot")
        .agg(
            when(n_up > n_down, "to_bps").otherwise("to_percent").alias("direction"),
            n_common.alias("n_common"),
            greatest(n_up, n_down).alias("n_scaled"),
            (F.max("age") == 0).alias("is_current"),
        )
        .filter(col("n_scaled") * 2 > col("n_common"))
    )


def _prune_single_snapshot_series(
    observations: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Filter out series with only one snapshot before the shuffles, as there is nothing to compare.

    Pruning is skipped if the lookup of remaining series is too large to broadcast. The comparison
    ignores single-snapshot series either way.
    """
    panel_masks = transitions.groupBy("panel_id").agg(
        bit_or("series_mask").alias("_compared")
    )
    if not fits_broadcast(transitions.sparkSession, measure_bytes(panel_masks)):
        return observations
    is_compared = col("_compared").bitwiseAND(series_bit()) != 0
    return (
        observations.join(broadcast(panel_masks), "panel_id")
        .filter(is_compared)
        .drop("_compared")
    )


def find_bps_periods(unit_changes: DataFrame) -> DataFrame:
    """Return the snapshot date ranges [``since``, ``until``) in which a series was in basis points.

    A null bound is open-ended: a series whose first unit change is to percent began in basis points.
    """
    window = date_ordered_window(SERIES_KEYS, "snapshot_date")
    snapshot_date = col("snapshot_date")
    is_to_bps = col("direction") == "to_bps"
    periods = unit_changes.select(
        *SERIES_KEYS,
        when(is_to_bps, snapshot_date).alias("since"),
        when(is_to_bps, lead(snapshot_date).over(window))
        .otherwise(snapshot_date)
        .alias("until"),
        (is_to_bps | (row_number().over(window) == 1)).alias("is_rescaled"),
    )
    return periods.filter("is_rescaled")


def stitch_snapshot_history(observations: DataFrame) -> DataFrame:
    """Take each date from the latest snapshot starting on or before it, or drop it if absent there.

    That snapshot is the latest to contain any date up to this one, so a running maximum of the
    last-seen snapshot dates finds it without a join. ``is_restored`` flags dates that are missing
    from the series' latest snapshot.
    """
    columns = get_column_names(STANDARD_SERIES)
    windows = {"deciding": cumulative_window(), "newest": full_partition_window()}
    max_snapshot_exprs = {
        f"{c}_{k}": F.max(f"{c}_seen").over(w)
        for k, w in windows.items()
        for c in columns
    }
    unpivoted = stack_rows(
        {
            "series": name,
            "value": col(c),
            "snapshot_date": expr(f"if({c}_seen = {c}_deciding, {c}_seen, NULL)"),
            "is_restored": expr(f"{c}_seen < {c}_newest"),
        }
        for name, c in zip(STANDARD_SERIES, columns)
    )
    daily = aggregate_panel_days(observations).withColumns(max_snapshot_exprs)
    return daily.select("panel_id", "obs_date", unpivoted).filter(
        "snapshot_date IS NOT NULL"
    )


def repaired_history(observations: DataFrame) -> DataFrame:
    """Return each series' full history, restoring truncated early dates and reverting unit changes."""
    history = stitch_snapshot_history(observations)
    snapshot_date = col("snapshot_date")
    value = col("value")
    periods = find_bps_periods(detect_unit_changes(observations))
    periods = broadcast_if_small(
        periods.withColumnsRenamed({key: f"of_{key}" for key in SERIES_KEYS})
    )
    join_conditions = [
        *[col(key) == col(f"of_{key}") for key in SERIES_KEYS],
        col("since").isNull() | (snapshot_date >= col("since")),
        col("until").isNull() | (snapshot_date < col("until")),
    ]
    is_rescaled = col("is_rescaled").isNotNull()
    return history.join(periods, join_conditions, "left").select(
        *SERIES_KEYS,
        "obs_date",
        when(is_rescaled, value / UNIT_FACTORS["bps"]).otherwise(value).alias("value"),
        "snapshot_date",
        is_rescaled.alias("is_rescaled"),
        "is_restored",
    )


def _unit_change_counts() -> tuple[Column, Column, Column]:
    """Count dates that are non-zero on both sides, scaled up by a unit factor, and scaled down."""
    old, new = col("old_value"), col("new_value")
    return (
        count_if((old != 0) & (new != 0)),
        count_if(try_divide(new, old).between(*UNIT_CHANGE_FACTORS)),
        count_if(try_divide(old, new).between(*UNIT_CHANGE_FACTORS)),
    )


def compute_revision_profile(observations: DataFrame) -> DataFrame:
    """Summarise how published values change in the next snapshot, by series and age band.

    Of ``n_compared`` dates, counts those revised, changed to or from null, or removed. Revision size
    is relative to the larger of the two absolute values, so it is unit-independent. Snapshots that
    change the unit say nothing about revisions, so their dates only count towards ``n_unit_slips``.
    """
    old = col("old_value")
    new = col("new_value")
    change = col("change")
    age = datediff("previous_snapshot", "obs_date")
    age_band = greatest(*[when(age >= days, days).otherwise(0) for days in AGE_BANDS])
    revision_size = when(
        old != new, F.abs(new - old) / greatest(F.abs(old), F.abs(new))
    )
    revision_aggs = {
        "n_compared": count("*"),
        "n_revised": count(revision_size),
        "n_null_changes": count_if((change == "revised") & revision_size.isNull()),
        "n_removed": count_if(change == "removed"),
        "total_size": F.sum(revision_size),
    }
    unit_change_aggs = dict(zip(("n_common", "n_up", "n_down"), _unit_change_counts()))
    n_common, n_up, n_down = (
        F.sum(c).over(Window.partitionBy(*SNAPSHOT_KEYS)) for c in unit_change_aggs
    )
    is_unit_change = col("is_slip")
    n_compared = col("n_compared")
    n_changed = col("n_revised") + col("n_null_changes") + col("n_removed")
    transitions = get_snapshot_transitions(observations).filter(
        "previous_snapshot IS NOT NULL"
    )
    return (
        compare_snapshots(fetched_rows(observations), transitions)
        .filter(~change.eqNullSafe("added"))
        .groupBy(*SNAPSHOT_KEYS, age_band.alias("min_age_days"))
        .agg(
            *[
                agg.alias(name)
                for name, agg in (revision_aggs | unit_change_aggs).items()
            ]
        )
        .withColumn("is_slip", greatest(n_up, n_down) * 2 > n_common)
        .groupBy("series", "min_age_days")
        .agg(
            *[
                F.sum(when(is_unit_change, 0).otherwise(col(name))).alias(name)
                for name in revision_aggs
            ],
            F.sum(when(is_unit_change, n_compared).otherwise(0)).alias("n_unit_slips"),
        )
        .select(
            "*",
            try_divide("n_revised", n_compared).alias("share_revised"),
            try_divide(n_changed, n_compared).alias("share_changed"),
            try_divide("total_size", "n_revised").alias("mean_revision"),
        )
        .drop("total_size")
    )


def get_effective_snapshots(observations: DataFrame) -> DataFrame:
    """Return each series' effective snapshot and the panel's as-of date for every fetch date."""
    last_dates = [
        expr(f"max(obs_date) FILTER (WHERE bit = {series_bitmask(s)}) AS {s}")
        for s in STANDARD_SERIES
    ]
    cleaned = clean_series_rows(observations).withColumn("bit", series_bit())
    fetches = cleaned.groupBy("panel_id", col("snapshot_date").alias("known_on")).agg(
        *last_dates
    )
    window = cumulative_window(order="known_on")
    end_dates = [last(s, ignorenulls=True).over(window) for s in STANDARD_SERIES]
    latest_snapshots = [
        F.max(when(col(s).isNotNull(), col("known_on"))).over(window).alias(s)
        for s in STANDARD_SERIES
    ]
    snapshots = stack_rows(
        {"bit": series_bitmask(s), "snapshot_date": col(s)} for s in STANDARD_SERIES
    )
    return (
        fetches.select(
            "panel_id",
            "known_on",
            greatest(*end_dates).alias("as_of_date"),
            *latest_snapshots,
        )
        .select("panel_id", "known_on", "as_of_date", snapshots)
        .groupBy(*FETCH_KEYS, "known_on", "as_of_date")
        .agg(bit_or("bit").alias("series_mask"))
    )


def replay_summaries(observations: DataFrame) -> DataFrame:
    """Compute each panel's unrounded point-in-time summary for every date on which it was fetched.

    Each panel version is a separate group and needs only its trailing year plus the values
    forward-filled into it. Earlier rows are collapsed into one in two passes: first the rows that no
    version of a snapshot needs, before the snapshot is replicated to its versions, and then the rest.
    A discontinued series stays effective on every later date, so the join is salted by year.
    """
    keys = ["panel_id", "known_on"]
    series = get_input_series(*HEADLINE_METRICS)

    def collapse_early_rows(
        df: DataFrame, group_keys: list[str], mask_col: str, *extra_aggs: Column
    ) -> DataFrame:
        """Merge rows up to the ``eve`` cutoff into one, keeping each masked series' last value."""
        latest_values = [
            max_by(
                c, when(has(name, mask_col) & col(c).isNotNull(), col("quoted_on"))
            ).alias(c)
            for name, c in zip(series, get_column_names(series))
        ]
        date_exprs = {
            "quoted_on": col("obs_date"),
            "obs_date": greatest("obs_date", "eve"),
        }
        return (
            df.withColumns(date_exprs)
            .groupBy(*group_keys, "obs_date")
            .agg(*latest_values, *extra_aggs)
        )

    cutoff_and_salt = {
        "eve": date_sub(subtract_years("as_of_date", 1), 1),
        "year": year("known_on"),
    }
    effective_snapshots = materialize(
        get_effective_snapshots(observations).withColumns(cutoff_and_salt)
    )
    min_cutoffs = effective_snapshots.groupBy(*FETCH_KEYS).agg(
        F.min("eve").alias("eve")
    )
    snapshot_rows = fetched_rows(observations).join(min_cutoffs, FETCH_KEYS)
    recent = collapse_early_rows(
        snapshot_rows, FETCH_KEYS, "row_mask", bit_or("row_mask").alias("row_mask")
    )
    replicated = salted_join(effective_snapshots, recent, FETCH_KEYS, "year")
    versions = collapse_early_rows(
        replicated.filter("row_mask & series_mask != 0"), keys, "series_mask"
    )
    versions = versions.withColumn("series_mask", lit(series_bitmask(*series)))
    labels = {metric: metric for metric in HEADLINE_METRICS}
    trailing_year = filter_trailing_window(
        with_spreads(forward_fill(versions, keys)), "1Y", keys
    )
    return (
        compute_year_stats(trailing_year, labels, keys)
        .filter(col("current_value").isNotNull())
        .select(*keys, "metric", "as_of_date", *STAT_COLUMNS)
    )


def diff_panels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` changeset between two filled panel tables."""
    keys = ["panel_id", "obs_date"]
    values = struct(*get_column_names(STANDARD_SERIES))
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select(*keys, values.alias("before"))
        .join(new.select(*keys, values.alias("after")), keys, "full")
        .filter(~before.eqNullSafe(after))
        .select(*keys, action.alias("action"), coalesce(after, before).alias("row"))
        .select(*keys, "action", "row.*")
    )
