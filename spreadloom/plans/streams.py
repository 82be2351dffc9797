"""Queries that backfill a streaming job from a full input table and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.plans import sql
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace
from spreadloom.streaming import snapshots, updates
from spreadloom.streaming.base import StreamJob


def _backfill(
    spark: SparkSession, sf_dir: str, job: type[StreamJob], *split_by: str
) -> DataFrame:
    source_df = read_input(spark, sf_dir, job.source)
    return job(Workspace.scratch(spark, job.name)).backfill(source_df, split_by)


def stream_snapshot_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each source's parsed series incrementally as raw files arrive in any order."""
    return _backfill(spark, sf_dir, snapshots.SnapshotIngest, "source_id", "file_name")


SOURCE_SERIES_SQL = f"""{sql.FILES_CTE}
SELECT source_id, obs_date, value, file_name FROM chosen_lines WHERE obs_date IS NOT NULL
WINDOW w AS (PARTITION BY source_id) QUALIFY count(*) OVER w = count(DISTINCT obs_date) OVER w"""


def stream_current_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each panel's summary incrementally as partial, out-of-order snapshots arrive."""
    return _backfill(
        spark, sf_dir, snapshots.LiveSummary, "panel_id", "snapshot_date", "obs_date"
    )


def stream_latest_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each series' latest value and its change from the previous observation."""
    return _backfill(spark, sf_dir, updates.LatestValues, "update_id")


LATEST_VALUES_SQL = f"""{sql.LATEST_UPDATES_CTE}
SELECT panel_id, series, obs_date, value, update_id, lag(obs_date) OVER w AS previous_date,
    value - lag(value) OVER w AS change
FROM standing WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date)
QUALIFY lead(obs_date) OVER w IS NULL"""


def stream_live_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the forward-filled HY-IG spread as updates arrive."""
    return _backfill(spark, sf_dir, updates.LiveSpread, "update_id")


LIVE_SPREAD_SQL = f"""{sql.LATEST_UPDATES_CTE},
days AS (SELECT DISTINCT panel_id, obs_date FROM standing WHERE series IN ('IG_OAS', 'HY_OAS')),
known AS (FROM standing WHERE value IS NOT NULL)
SELECT d.panel_id, d.obs_date, hy.value AS hy_oas, ig.value AS ig_oas,
    hy_oas - ig_oas AS hy_ig_spread
FROM days d
    ASOF LEFT JOIN (FROM known WHERE series = 'HY_OAS') hy
        ON d.panel_id = hy.panel_id AND d.obs_date >= hy.obs_date
    ASOF LEFT JOIN (FROM known WHERE series = 'IG_OAS') ig
        ON d.panel_id = ig.panel_id AND d.obs_date >= ig.obs_date"""


def stream_zscore_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spread z-score alerts that remain active after all corrections are applied."""
    return _backfill(spark, sf_dir, updates.ZScoreAlerts, "update_id")


ZSCORE_ALERTS_SQL = f"""{sql.LATEST_UPDATES_CTE}
SELECT panel_id, series, obs_date, value, {sql.zscore("value", "w")} AS z
FROM standing WHERE value IS NOT NULL AND series IN ('IG_OAS', 'HY_OAS')
WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date ROWS 89 PRECEDING)
QUALIFY abs(z) > 2.000001"""


def stream_ladder_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect dates on which the published rating bucket spreads are inverted."""
    return _backfill(spark, sf_dir, updates.LadderMonitor, "update_id")


LADDER_MONITOR_SQL = f"""{sql.LATEST_UPDATES_CTE}
SELECT panel_id, obs_date, series AS better_bucket, lead(series) OVER w AS worse_bucket,
    value AS better_value, lead(value) OVER w AS worse_value
FROM standing WHERE value IS NOT NULL AND series IN ({sql.RATING_BUCKETS_LIST})
WINDOW w AS (PARTITION BY panel_id, obs_date ORDER BY list_position([{sql.RATING_BUCKETS_LIST}], series))
QUALIFY better_value > worse_value + 0.000001"""


def stream_silent_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect publication gaps longer than 96 hours (a long weekend) in each series."""
    return _backfill(spark, sf_dir, updates.SilentSeries, "update_id")


SILENT_SERIES_SQL = f"""
WITH pauses AS (
    SELECT panel_id, series, published_at AS silent_from,
        lead(published_at) OVER (PARTITION BY panel_id, series ORDER BY published_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(published_at) OVER ())) - epoch_us(published_at) AS micros
    FROM series_updates)
SELECT panel_id, series, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses WHERE series IN ({sql.STANDARD_SERIES_LIST}) AND micros > 96 * 3600e6"""


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly counts of successful fetches and of each failure type."""
    return _backfill(spark, sf_dir, snapshots.FetchHealth, "response_id")


FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
    count(*) FILTER ({sql.IS_SUCCESS}) AS n_ok,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_refused,
    count(*) FILTER (http_status >= 500) AS n_server_errors,
    n_responses - n_ok - n_refused - n_server_errors AS n_broken,
    coalesce(sum(strlen(body)) FILTER ({sql.IS_SUCCESS}), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM fetch_responses) GROUP BY hour_start"""


def stream_update_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate updates, log or quarantine each one, and return daily counts and latency."""
    return _backfill(spark, sf_dir, updates.UpdateLog, "update_id")


UPDATE_LOG_SQL = f"""
WITH landed AS (
    SELECT DISTINCT *, obs_date IS NOT NULL AND series IN ({sql.STANDARD_SERIES_LIST}) AS is_logged,
        (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay
    FROM series_updates)
SELECT published_at::DATE AS published_on, count(*) FILTER (is_logged) AS n_logged,
    count(*) FILTER (NOT is_logged) AS n_quarantined,
    count(*) FILTER (is_logged AND withdrawn) AS n_withdrawn,
    count(*) FILTER (is_logged AND delay > 3600) AS n_late,
    floor(max(delay) FILTER (is_logged))::BIGINT AS max_delay_seconds
FROM landed GROUP BY published_on"""
