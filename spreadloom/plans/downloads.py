"""Download queries and the refresh jobs that load downloads into the persisted panels."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from spreadloom.errors import JobCancelledError
from spreadloom.jobs import editions, panels, refresh, store
from spreadloom.operators import downloads
from spreadloom.operators.streaks import compute_failure_streaks
from spreadloom.plans import sql
from spreadloom.sources.inputs import read_input
from spreadloom.sources.service import (
    get_url_template,
    live_service,
    make_replay_service,
)
from spreadloom.sources.workspace import Workspace


def _read_inputs(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, sf_dir, name) for name in names]


def _create_seeded_workspace(
    spark: SparkSession, sf_dir: str, purpose: str
) -> Workspace:
    """Create a scratch workspace and seed its snapshot store with the existing raw files."""
    workspace = Workspace.scratch(spark, purpose)
    store.SnapshotStore(workspace).put(read_input(spark, sf_dir, "snapshot_files"))
    return workspace


def fetch_live_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download every catalog source from the configured URL and return the status of each."""
    requests = downloads.build_catalog_requests(
        read_input(spark, sf_dir, "series_catalog")
    )
    service = live_service(get_url_template(spark))
    return store.fetch_sources(
        Workspace.scratch(spark, "live-fetch"), requests, service
    ).drop("run_id")


def fetch_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay every fetch run against the recorded responses and return the status per source."""
    requests = downloads.get_requested_sources(
        *_read_inputs(spark, sf_dir, "fetch_runs", "series_catalog")
    )
    service = make_replay_service(read_input(spark, sf_dir, "fetch_responses"))
    return store.fetch_sources(Workspace.scratch(spark, "fetch"), requests, service)


FETCH_SNAPSHOTS_SQL = rf"""
WITH listed AS (
    SELECT run_id, regexp_replace(unnest(string_split(series_arg, ',')),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS source_id
    FROM fetch_runs WHERE series_arg <> 'ALL'),
asked AS (
    FROM listed WHERE source_id <> ''
    UNION
    SELECT run_id, source_id FROM fetch_runs JOIN series_catalog USING (panel_id)
    WHERE coalesce(series_arg, 'ALL') = 'ALL'),
deciding AS (
    SELECT *, {sql.IS_SUCCESS} AS is_ok FROM fetch_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_id, source_id ORDER BY is_ok DESC, fetched_at DESC, response_id DESC) = 1)
SELECT run_id, source_id,
    CASE WHEN is_ok THEN 'ok' WHEN NOT is_ok THEN 'failed' ELSE 'no_response' END AS status,
    CASE WHEN is_ok THEN source_id || strftime(fetched_at, '_%Y%m%d.csv') END AS file_name,
    CASE WHEN is_ok THEN strlen(body) END AS n_bytes, http_status, error_text
FROM asked LEFT JOIN deciding USING (run_id, source_id)"""


def store_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all downloads into the raw store and list its files with their merge actions."""
    workspace = _create_seeded_workspace(spark, sf_dir, "store")
    return store.upsert_downloads(
        workspace, read_input(spark, sf_dir, "fetch_responses")
    )


STORE_SNAPSHOTS_SQL = f"""
SELECT source_id, file_name, action, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM ({sql.build_merged_store_sql()})"""


def ingest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return success and failure counts per run, and save a record of each failed download."""
    runs, responses = _read_inputs(spark, sf_dir, "fetch_runs", "fetch_responses")
    store.save_failed_downloads(Workspace.scratch(spark, "status"), responses, runs)
    return downloads.summarize_runs(runs, responses)


_ATTEMPTS_CTE = (
    f"attempts AS (SELECT DISTINCT *, {sql.IS_SUCCESS} AS is_ok FROM fetch_responses)"
)
INGEST_STATUS_SQL = f"""WITH {_ATTEMPTS_CTE}
SELECT run_id, panel_id, count(*) FILTER (is_ok) AS n_ok, count(*) FILTER (NOT is_ok) AS n_failed,
    coalesce(string_agg(DISTINCT source_id, ',' ORDER BY source_id) FILTER (NOT is_ok), '')
        AS failed_ids,
    coalesce(sum(strlen(body)) FILTER (is_ok), 0)::BIGINT AS n_bytes
FROM fetch_runs LEFT JOIN attempts USING (run_id) GROUP BY ALL"""


def fetch_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return consecutive fetch failures per source and the number of panels that depend on it."""
    return compute_failure_streaks(
        *_read_inputs(spark, sf_dir, "fetch_responses", "series_catalog")
    )


FETCH_FAILURE_STREAKS_SQL = f"""WITH {_ATTEMPTS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY fetched_at, response_id) AS turn
    FROM attempts),
streaks AS (
    SELECT *, turn - max(if(is_ok, turn, 0)) OVER (PARTITION BY source_id ORDER BY turn) AS streak
    FROM numbered)
SELECT source_id, count(*) AS n_attempts, count(*) FILTER (NOT is_ok) AS n_failed,
    max(streak) AS longest_streak, arg_max(streak, turn) AS current_streak,
    max(fetched_at::DATE) FILTER (is_ok) AS last_success,
    (SELECT count(DISTINCT panel_id) FROM series_catalog c WHERE c.source_id = s.source_id)
        AS n_panels
FROM streaks s GROUP BY source_id HAVING n_failed > 0"""


def nightly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly job from downloads to the published report and return the summary."""
    workspace = _create_seeded_workspace(spark, sf_dir, "nightly")
    inputs = _read_inputs(spark, sf_dir, "series_catalog", "fetch_responses")
    return refresh.run_nightly_refresh(workspace, *inputs).summary


NIGHTLY_REFRESH_SQL = (
    f"{sql.build_files_cte(sql.build_merged_store_sql())} FROM summary"
)


def resume_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a nightly backfill, interrupt it during the middle night, and resume it in a new job."""
    workspace = _create_seeded_workspace(spark, sf_dir, "catch-up")
    inputs = _read_inputs(spark, sf_dir, "series_catalog", "fetch_responses")
    initial_job = refresh.BackfillJob(workspace, *inputs)
    run_dates = initial_job.pending_nights()
    initial_job.run(
        should_stop=lambda run_date: run_date == run_dates[len(run_dates) // 2]
    )
    resumed_job = refresh.BackfillJob(Workspace(spark, workspace.folder), *inputs)
    resumed_job.run()
    return resumed_job.results()


_NIGHTLY_STORES_SQL = sql.build_merged_store_sql(
    "SELECT DISTINCT fetched_at::DATE AS store FROM fetch_responses",
    "fetched_at::DATE <= store",
)
RESUME_REFRESH_SQL = f"""{sql.build_files_cte(_NIGHTLY_STORES_SQL, "store || '/' || panel_id")},
touched AS (
    SELECT DISTINCT fetched_at::DATE AS night, panel_id, night || '/' || panel_id AS version
    FROM fetch_responses JOIN series_catalog USING (source_id)
    WHERE {sql.IS_SUCCESS} AND series IN ({sql.STANDARD_SERIES_LIST})),
ends AS (
    SELECT panel_id AS version, count(*) AS n, max(obs_date) AS as_of_date,
        arg_max_null(hy_ig_spread, obs_date) AS hy_ig_spread
    FROM spreads GROUP BY ALL)
SELECT night, panel_id,
    CASE WHEN version IN (FROM rejected) THEN 'rejected' WHEN n IS NULL THEN 'empty'
        ELSE 'built' END AS status,
    coalesce(n, 0) AS n_rows, as_of_date, hy_ig_spread
FROM touched LEFT JOIN ends USING (version)"""


def update_on_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all panels, refresh the requested ones, and return their before and after stats."""
    workspace = _create_seeded_workspace(spark, sf_dir, "on-demand")
    catalog, *fetch_inputs = _read_inputs(
        spark, sf_dir, "series_catalog", "fetch_runs", "fetch_responses"
    )
    panels.build(workspace, catalog, store.SnapshotStore(workspace).chosen())
    return refresh.run_on_demand_refresh(workspace, catalog, *fetch_inputs)


_LATEST_FULL_RUNS_SQL = """
    SELECT panel_id, run_id FROM fetch_runs WHERE coalesce(series_arg, 'ALL') = 'ALL'
    QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY started_at DESC, run_id DESC) = 1"""
_BEFORE_AFTER_STORES_SQL = sql.build_merged_store_sql(
    "SELECT unnest(['before', 'after']) AS store",
    f"store = 'after' AND run_id IN (SELECT run_id FROM ({_LATEST_FULL_RUNS_SQL}))",
)
UPDATE_ON_DEMAND_SQL = f"""{sql.build_files_cte(_BEFORE_AFTER_STORES_SQL, "store || panel_id")},
extents AS (
    SELECT panel_id AS version, max(obs_date) AS as_of, count(*) AS n FROM aligned GROUP BY ALL),
counts AS (
    SELECT panel_id, run_id, count(DISTINCT source_id) FILTER ({sql.IS_SUCCESS}) AS n_fetched,
        count(DISTINCT source_id) - n_fetched AS n_failed
    FROM ({_LATEST_FULL_RUNS_SQL}) LEFT JOIN series_catalog USING (panel_id)
        LEFT JOIN fetch_responses USING (run_id, source_id)
    GROUP BY panel_id, run_id)
SELECT counts.*, b.as_of AS as_of_before, coalesce(b.n, 0) AS n_rows_before,
    a.as_of AS as_of_after, coalesce(a.n, 0) AS n_rows_after
FROM counts LEFT JOIN extents b ON b.version = 'before' || panel_id
    LEFT JOIN extents a ON a.version = 'after' || panel_id"""


def publish_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish, cancel a second publish, then retry it; summarize the visible exports at each stage."""
    workspace = _create_seeded_workspace(spark, sf_dir, "editions")
    catalog, responses = _read_inputs(
        spark, sf_dir, "series_catalog", "fetch_responses"
    )
    refresh.run_nightly_refresh(workspace, catalog, responses.limit(0))
    export_stats = _inspect_exports(workspace, "first")

    with suppress(JobCancelledError):
        refresh.run_nightly_refresh(
            workspace, catalog, responses, lambda export: export == "panel_csv"
        )
    export_stats += _inspect_exports(workspace, "stopped")

    refresh.run_nightly_refresh(workspace, catalog, responses)
    return reduce(
        DataFrame.unionByName, export_stats + _inspect_exports(workspace, "second")
    )


def _inspect_exports(workspace: Workspace, stage: str) -> list[DataFrame]:
    """Return the row count and latest high-yield spread per panel for each published export."""
    hy_oas_exprs = {
        "panel_csv": max_by("HY_OAS", "DATE"),
        "panel_parquet": max_by("hy_oas", "obs_date"),
        "summary_csv": F.max(when(col("Metric") == "HY OAS", col("Current"))),
    }
    edition = lit(workspace.edition()["edition"]).alias("edition")
    return [
        editions.read_export(workspace, name)
        .groupBy(lit(stage).alias("moment"), lit(name).alias("export_name"), "panel_id")
        .agg(edition, count("*").alias("n_rows"), agg_expr.alias("hy_oas"))
        for name, agg_expr in hy_oas_exprs.items()
    ]


_EDITION_STORES_SQL = sql.build_merged_store_sql(
    "SELECT unnest([1, 2]) AS store", "store = 2"
)
PUBLISH_EXPORTS_SQL = f"""{sql.build_files_cte(_EDITION_STORES_SQL, "store || '/' || panel_id")},
exported AS (
    SELECT export_name, panel_id AS version, count(*) AS n_rows,
        arg_max_null(hy_oas, obs_date) AS hy_oas
    FROM filled, (VALUES ('panel_csv'), ('panel_parquet')) e(export_name) GROUP BY ALL
    UNION ALL
    SELECT 'summary_csv', panel_id, count(*), max(current_value) FILTER (metric = 'HY OAS')
    FROM summary GROUP BY ALL)
SELECT moment, export_name, split_part(version, '/', 2)::BIGINT AS panel_id, edition, n_rows, hy_oas
FROM exported JOIN (VALUES ('first', 1), ('stopped', 1), ('second', 2)) m(moment, edition)
    ON edition = split_part(version, '/', 1)::INT"""
