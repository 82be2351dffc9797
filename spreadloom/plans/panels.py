"""Queries that build, filter, convert, save and load panels from parsed observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadloom.jobs import panels as panel_jobs
from spreadloom.operators import metrics, panel, resample, selection
from spreadloom.plans import sql
from spreadloom.plans.common import SAVED_THROUGH, read_filled_panel, read_observations
from spreadloom.series import (
    RATE_SERIES,
    SPREADS,
    STANDARD_SERIES,
    ZSCORES,
    get_column_names,
)
from spreadloom.sources.workspace import Workspace

ROW_KEYS = ["panel_id", "obs_date"]
SERIES_COLUMNS = get_column_names(STANDARD_SERIES)


def align_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each panel's series to columns on the union of their dates, without filling nulls."""
    return panel.align_series(read_observations(spark, sf_dir)).select(
        *ROW_KEYS, *SERIES_COLUMNS
    )


ALIGN_PANEL_SQL = f"{sql.OBSERVATIONS_CTE} FROM aligned"


def forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the aligned panels with each series forward-filled from its last non-null value."""
    return read_filled_panel(spark, sf_dir).select(*ROW_KEYS, *SERIES_COLUMNS)


FORWARD_FILL_SQL = f"{sql.OBSERVATIONS_CTE} FROM filled"


def derived_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the HY-IG, Baa-10Y and 2s10s spreads for every panel date."""
    return read_filled_panel(spark, sf_dir).select(
        *ROW_KEYS, *get_column_names(SPREADS)
    )


DERIVED_SPREADS_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, hy_ig_spread, baa_10y_spread, twos_tens FROM spreads"""


def rolling_mean_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 90-row rolling mean and standard deviation of each headline metric per panel."""
    return metrics.compute_rolling_moments(read_filled_panel(spark, sf_dir))


ROLLING_MEAN_STD_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, metric, obs_date, value, count(value) OVER w AS n_values,
    CASE WHEN n_values >= 30 THEN {sql.snap_to_zero("avg(value) OVER w")} END AS rolling_mean,
    CASE WHEN n_values >= 30 THEN {sql.snap_to_zero("stddev_pop(value) OVER w")} END AS rolling_std
FROM metrics WINDOW w AS (PARTITION BY panel_id, metric ORDER BY obs_date ROWS 89 PRECEDING)
QUALIFY value IS NOT NULL"""


def rolling_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 90-row rolling z-score of each headline metric."""
    complete_df = panel.build_complete_panel(
        panel.align_series(read_observations(spark, sf_dir))
    )
    return complete_df.select(*ROW_KEYS, *get_column_names(ZSCORES))


ROLLING_ZSCORE_SQL = (
    f"{sql.OBSERVATIONS_CTE} SELECT panel_id, obs_date, COLUMNS('_z90$') FROM scored"
)


def trailing_windows(
    spark: SparkSession, sf_dir: str, longest: str = "20Y"
) -> DataFrame:
    """Filter to the ``longest`` window and label each row with the shortest one containing it."""
    window_df = selection.filter_trailing_window(
        read_filled_panel(spark, sf_dir), longest
    )
    return selection.with_range_label(window_df).select(
        *ROW_KEYS, "range_label", *SERIES_COLUMNS
    )


TRAILING_WINDOWS_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, range_label, {sql.SERIES_COLUMNS} FROM windowed
QUALIFY span = min(span) OVER (PARTITION BY panel_id, obs_date)"""


def select_series(
    spark: SparkSession,
    sf_dir: str,
    requested: tuple[str, ...] = ("BBB_OAS", "CCC_OAS", "IG_OAS", "DGS5"),
) -> DataFrame:
    """Return each panel's requested series in long format, flagging dates with no nulls."""
    return selection.select_series(read_filled_panel(spark, sf_dir), requested)


SELECT_SERIES_SQL = f"""{sql.OBSERVATIONS_CTE},
requested(series, turn) AS (VALUES ('BBB_OAS', 1), ('CCC_OAS', 2), ('IG_OAS', 3), ('DGS5', 4))
SELECT panel_id, obs_date, series, (row_number() OVER (w ORDER BY turn))::INT AS place,
    replace(series, '_OAS', ' OAS') AS label, value,
    bool_and(value IS NOT NULL) OVER w AS is_complete
FROM cells JOIN requested USING (series) WINDOW w AS (PARTITION BY panel_id, obs_date)"""


def convert_units(spark: SparkSession, sf_dir: str, unit: str = "bps") -> DataFrame:
    """Convert all rate and spread columns to ``unit`` (basis points by default)."""
    converted_df = selection.convert_units(read_filled_panel(spark, sf_dir), unit)
    return converted_df.select(*ROW_KEYS, *SERIES_COLUMNS, *get_column_names(SPREADS))


CONVERT_UNITS_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT * REPLACE ({sql.render_per_series("{column} * 100 AS {column}", [*RATE_SERIES, *SPREADS])})
FROM spreads"""


def save_and_reload_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the complete panels as Parquet and CSV, then reload the CSV (a lossless round trip)."""
    workspace = Workspace.scratch(spark, "save-panel")
    complete_df = panel.build_complete_panel(
        panel.align_series(read_observations(spark, sf_dir))
    )
    panel_jobs.save_panel(workspace, complete_df)
    return panel_jobs.load_panel_csv(workspace)


COMPLETE_PANEL_SQL = f"{sql.OBSERVATIONS_CTE} FROM scored"


def load_or_build_panel(
    spark: SparkSession, sf_dir: str, saved_through: date = SAVED_THROUGH
) -> DataFrame:
    """Save the panels as of ``saved_through``, then load those and build only the missing ones."""
    workspace = Workspace.scratch(spark, "serve-panel")
    observations_df = read_observations(spark, sf_dir)
    initial_df = observations_df.filter(col("snapshot_date") <= saved_through)
    panel_jobs.get_panel_table(workspace).overwrite(
        panel.build_complete_panel(panel.align_series(initial_df))
    )
    panels_df = panel_jobs.load_or_build_panels(workspace, observations_df)
    return panels_df.select(
        *ROW_KEYS, "origin", *panel_jobs.PANEL_FIELDS[len(ROW_KEYS) :]
    )


_SAVED_PANEL_CTE = sql.build_observations_cte(
    f"(FROM observations WHERE snapshot_date <= DATE '{SAVED_THROUGH}')"
)
LOAD_OR_BUILD_PANEL_SQL = f"""WITH saved AS ({_SAVED_PANEL_CTE} FROM scored)
SELECT panel_id, obs_date, 'saved' AS origin, * EXCLUDE (panel_id, obs_date) FROM saved
UNION ALL
SELECT panel_id, obs_date, 'built', * EXCLUDE (panel_id, obs_date)
FROM ({COMPLETE_PANEL_SQL}) ANTI JOIN saved USING (panel_id)"""


def incremental_panel_merge(
    spark: SparkSession, sf_dir: str, saved_through: date = SAVED_THROUGH
) -> DataFrame:
    """Save filled panels as of ``saved_through``, merge later snapshots and return the changes."""
    workspace = Workspace.scratch(spark, "merge-panel")
    observations_df = read_observations(spark, sf_dir)
    initial_df = observations_df.filter(col("snapshot_date") <= saved_through)
    panel_jobs.save_filled_panels(workspace, initial_df)
    return panel_jobs.merge_snapshots(workspace, observations_df, saved_through)


INCREMENTAL_PANEL_MERGE_SQL = f"""
WITH earlier AS ({_SAVED_PANEL_CTE} FROM filled), later AS ({FORWARD_FILL_SQL})
SELECT panel_id, obs_date, action, {sql.SERIES_COLUMNS} FROM (
    SELECT *, 'insert' AS action FROM later ANTI JOIN earlier USING (panel_id, obs_date)
    UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN later USING (panel_id, obs_date)
    UNION ALL SELECT *, 'update' FROM (FROM later EXCEPT FROM earlier)
        SEMI JOIN earlier USING (panel_id, obs_date))"""


def business_day_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample to a Monday-to-Friday calendar so that panels of different frequencies align."""
    return resample.resample_business_days(
        panel.align_series(read_observations(spark, sf_dir))
    )


BUSINESS_DAY_PANEL_SQL = f"""{sql.OBSERVATIONS_CTE},
calendar AS (
    SELECT panel_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM newest GROUP BY panel_id),
quoted AS (SELECT panel_id, obs_date, count(*) AS n FROM quotes GROUP BY ALL)
SELECT panel_id, obs_date, coalesce(n, 0)::INT AS n_quoted, {sql.SERIES_COLUMNS}
FROM calendar ASOF JOIN filled USING (panel_id, obs_date)
    LEFT JOIN quoted USING (panel_id, obs_date)
WHERE isodow(obs_date) <= 5"""


def monthly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each series into monthly OHLC bars for long-range charts and analysis."""
    return resample.monthly_bars(panel.align_series(read_observations(spark, sf_dir)))


MONTHLY_BARS_SQL = f"""{sql.OBSERVATIONS_CTE},
bars AS (
    SELECT panel_id, series, date_trunc('month', obs_date)::DATE AS month_start,
        arg_min(value, obs_date) AS open_value, max(value) AS high_value, min(value) AS low_value,
        arg_max(value, obs_date) AS close_value, {sql.snap_to_zero("avg(value)")} AS mean_value,
        count(*) AS n_values
    FROM quotes GROUP BY ALL)
SELECT bars.*, {sql.snap_to_zero("step")} AS change
FROM bars LEFT JOIN moves USING (panel_id, series, month_start)"""
