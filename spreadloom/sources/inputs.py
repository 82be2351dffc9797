"""Input tables and their schemas. Timestamps are timezone-naive and in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.sizing import read_in_splits

SCHEMAS = {
    "panels": "panel_id bigint, panel_name string, market string, sector string, family_id bigint",
    "observations": (
        "panel_id bigint, series string, obs_date date, value double, snapshot_date date"
    ),
    "series_updates": (
        "update_id bigint, panel_id bigint, series string, obs_date date, value double, "
        "withdrawn boolean, published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "view_requests": (
        "request_id bigint, panel_id bigint, requested_at timestamp_ntz, range_label string, "
        "unit string, bucket_names array<string>, shade_recessions boolean, include_ig_hy boolean"
    ),
    "series_catalog": "panel_id bigint, source_id string, series string, ord int, kind string",
    "snapshot_files": (
        "source_id string, file_name string, content string, modified_at timestamp_ntz"
    ),
    "fetch_runs": "run_id bigint, panel_id bigint, started_at timestamp_ntz, series_arg string",
    "fetch_responses": (
        "response_id bigint, run_id bigint, source_id string, fetched_at timestamp_ntz, "
        "http_status int, error_text string, body string"
    ),
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, which may be a single file or a directory."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")

    return read_in_splits(spark, read) if name == "observations" else read(spark)
