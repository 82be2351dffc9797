"""Build aligned, forward-filled panels from the snapshot history.

``observations`` holds every retained snapshot of every series and can be heavily skewed by one
large panel or one duplicated row. Each operator therefore starts with an aggregation distributed
across many tasks. This reduces a panel to about one row per calendar day before its rows are
shuffled into a single partition for ordered window operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    col,
    collect_list,
    expr,
    floor,
    last,
    max_by,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from spreadloom.functions.dates import date_pair_sort_key
from spreadloom.functions.numbers import null_if_not_finite
from spreadloom.functions.panel import (
    PANEL_KEYS,
    SERIES_KEYS,
    full_partition_window,
    get_available_series,
    series_bitmask,
    series_bit,
    cumulative_window,
    stack_rows,
    series_col,
)
from spreadloom.operators.rolling import with_zscores
from spreadloom.operators.runs import POSITION_COLUMNS, with_positions
from spreadloom.series import (
    HEADLINE_METRICS,
    PANEL_COLUMNS,
    SPREADS,
    STANDARD_SERIES,
    get_column_names,
)
from spreadloom.sizing import (
    build_skewed_key_filter,
    is_large,
    spread,
    estimate_stored_bytes,
)

# Observations are aggregated per panel in buckets of this many days, whose rows compress well.
_DATE_BUCKET_DAYS = 128


def clean_series_rows(
    rows: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Filter long-format rows to ``series`` and replace NaN and infinite values with null."""
    return rows.filter(col("series").isin(*series)).withColumn(
        "value", null_if_not_finite(col("value"))
    )


def align_series(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Pivot the latest snapshot of each series in a panel, aligned on the union of their dates.

    Avoids a self-join by taking each series' most recently fetched value per date, then keeping
    that value only if it belongs to the series' latest snapshot.
    """
    return filter_latest_snapshots(aggregate_panel_days(observations, series))


def aggregate_panel_days(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Aggregate to one row per panel and date, keeping tasks bounded for later window operations.

    Spark merges partial aggregates in a fixed number of tasks regardless of table size, so a large
    table is repartitioned first, while its rows are still narrow. Skewed date buckets are salted
    with the input partition ID, aggregated separately and then merged by panel.
    """
    n_bytes = estimate_stored_bytes(observations)
    if not is_large(observations.sparkSession, n_bytes):
        return last_sightings(sightings(observations, series))
    keys = ["panel_id", "_lot"]
    date_bucket = floor(unix_date("obs_date") / _DATE_BUCKET_DAYS)
    rows = _with_series_bits(observations, series).withColumn("_lot", date_bucket)
    is_skewed = build_skewed_key_filter(rows, *keys)
    if is_skewed is not None:
        rows = rows.withColumn("_part", when(is_skewed, spark_partition_id()))
        keys.append("_part")
    wide_df = _to_wide(spread(rows, n_bytes, *keys), series, keys)
    days = spread(
        last_sightings(wide_df, keys).drop("_lot", "_part"), n_bytes, *PANEL_KEYS
    )
    return days if is_skewed is None else last_sightings(days)


def sightings(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Convert each observation to a wide row.

    ``<series>_seen`` holds the snapshot date for the row's own series and is null for the others.
    """
    return _to_wide(_with_series_bits(observations, series), series, PANEL_KEYS)


def last_sightings(rows: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Merge wide rows by ``keys`` and date, keeping each series' most recently fetched value."""
    agg_exprs = []
    for c in get_column_names(get_available_series(rows, STANDARD_SERIES)):
        agg_exprs.append(
            expr(f"max_by({c}, {c}_seen) FILTER (WHERE {c}_seen IS NOT NULL) AS {c}")
        )
        agg_exprs.append(
            expr(f"max({c}_seen) FILTER (WHERE {c}_seen IS NOT NULL) AS {c}_seen")
        )
    return rows.groupBy(*keys, "obs_date").agg(*agg_exprs)


def filter_latest_snapshots(days: DataFrame) -> DataFrame:
    """Keep only the daily values that belong to their series' latest snapshot."""
    bitmasks = {
        name.lower(): series_bitmask(name)
        for name in get_available_series(days, STANDARD_SERIES)
    }
    mask_sql = " + ".join(
        f"if({c}_newest IS NULL, 0, {bit})" for c, bit in bitmasks.items()
    )
    return (
        _with_latest_snapshot_dates(days)
        .filter(" OR ".join(f"{c}_seen = {c}_newest" for c in bitmasks))
        .select(
            "panel_id",
            "obs_date",
            *[expr(f"if({c}_seen = {c}_newest, {c}, NULL) AS {c}") for c in bitmasks],
            expr(mask_sql).alias("series_mask"),
            array_max(array(*[f"{c}_newest" for c in bitmasks])).alias("last_fetched"),
        )
    )


def get_current_observations(observations: DataFrame) -> DataFrame:
    """Return each series' latest snapshot as deduplicated long-format rows, including nulls."""
    stacked = stack_rows(
        {
            "series": name,
            "value": col(c),
            "snapshot_date": expr(f"if({c}_seen = {c}_newest, {c}_seen, NULL)"),
        }
        for name, c in zip(STANDARD_SERIES, get_column_names(STANDARD_SERIES))
    )
    days = _with_latest_snapshot_dates(aggregate_panel_days(observations))
    return days.select("panel_id", "obs_date", stacked).filter(
        "snapshot_date IS NOT NULL"
    )


def pivot_series(
    rows: DataFrame, keys: Sequence[str], series: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot long-format rows, unique on ``keys`` and ``series``, to one column per series."""
    value_aggs = [
        expr(
            f"max(value) FILTER (WHERE bit = {series_bitmask(name)}) AS {name.lower()}"
        )
        for name in series
    ]
    return (
        rows.withColumn("bit", series_bit(series))
        .groupBy(*keys)
        .agg(*value_aggs, *extra_aggs)
    )


def forward_fill(panel: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Forward-fill each series with no limit on gap length. Leading nulls are preserved."""
    fill_window = cumulative_window(keys)
    columns = get_column_names(get_available_series(panel, STANDARD_SERIES))
    return panel.withColumns(
        {c: last(c, ignorenulls=True).over(fill_window) for c in columns}
    )


def with_spreads(
    panel: DataFrame, spreads: Mapping[str, tuple[str, str]] = SPREADS
) -> DataFrame:
    """Add each spread whose two input columns are present. Call after forward-filling."""
    return panel.withColumns(
        {
            name.lower(): series_col(first) - series_col(second)
            for name, (first, second) in spreads.items()
            if len(get_available_series(panel, (first, second))) == 2
        }
    )


def build_filled_panel(observations: DataFrame) -> DataFrame:
    """Build aligned, forward-filled panels with spreads, the input to most analyses."""
    return with_spreads(forward_fill(align_series(observations)))


def build_complete_panel(aligned: DataFrame) -> DataFrame:
    """Forward-fill aligned panels and add all derived columns of the saved table.

    Row positions are included so that reports on the saved table avoid a shuffle by panel.
    """
    filled = with_spreads(with_positions(forward_fill(aligned)))
    return with_zscores(filled, get_column_names(HEADLINE_METRICS)).select(
        "panel_id",
        "obs_date",
        *get_column_names(PANEL_COLUMNS),
        "series_mask",
        *POSITION_COLUMNS,
    )


def latest_value(condition: Column | None = None) -> Column:
    """Aggregate a series' rows to the last non-null value of its latest snapshot."""
    value = col("value") if condition is None else when(condition, col("value"))
    quote_date = when(value.isNotNull(), col("obs_date"))
    return max_by(value, date_pair_sort_key(col("snapshot_date"), quote_date))


def get_last_panel_rows(observations: DataFrame) -> DataFrame:
    """Return the last row of each forward-filled panel without computing the earlier rows."""
    recency_key = date_pair_sort_key(col("snapshot_date"), col("obs_date"))
    latest = clean_series_rows(observations).groupBy(*SERIES_KEYS)
    latest = latest.agg(
        latest_value().alias("value"), max_by("obs_date", recency_key).alias("obs_date")
    )
    return pivot_series(
        latest,
        PANEL_KEYS,
        STANDARD_SERIES,
        F.max("obs_date").alias("obs_date"),
        bit_or("bit").alias("series_mask"),
    )


def to_long(
    panel: DataFrame,
    names: Sequence[str],
    name_column: str = "series",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the named columns to long format, dropping null values."""
    stacked = stack_rows(
        {name_column: name, "value": series_col(name)} for name in names
    )
    return panel.select("panel_id", "obs_date", *keep, stacked).filter(
        col("value").isNotNull()
    )


def quotes(
    observations: DataFrame, series: Sequence[str] = STANDARD_SERIES
) -> DataFrame:
    """Return the non-null values of each series' latest snapshot, without forward-filling.

    Rows are shuffled in wide format and unpivoted afterwards.
    """
    return to_long(align_series(observations, series), series)


def pack_series(
    rows: DataFrame, date: str, value: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Collect each series into one row with ``dates`` and ``values`` arrays sorted by date."""
    points = sort_array(collect_list(struct(date, value))).alias("points")
    packed = rows.groupBy(*keys).agg(points)
    return packed.selectExpr(
        *keys, f"points.{date} AS dates", f"points.{value} AS values"
    )


def _with_series_bits(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    rows = clean_series_rows(observations, series).withColumn("bit", series_bit(series))
    return rows.select("panel_id", "bit", "snapshot_date", "obs_date", "value")


def _to_wide(rows: DataFrame, series: Sequence[str], keys: Sequence[str]) -> DataFrame:
    select_exprs = []
    for name in series:
        select_exprs.append(f"value AS {name.lower()}")
        select_exprs.append(
            f"if(bit = {series_bitmask(name)}, snapshot_date, NULL) AS {name.lower()}_seen"
        )
    return rows.selectExpr(*keys, "obs_date", *select_exprs)


def _with_latest_snapshot_dates(days: DataFrame) -> DataFrame:
    panel_window = full_partition_window()
    columns = get_column_names(get_available_series(days, STANDARD_SERIES))
    return days.withColumns(
        {f"{c}_newest": F.max(f"{c}_seen").over(panel_window) for c in columns}
    )
