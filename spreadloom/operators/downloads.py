"""Transformations for download requests, their responses and the resulting files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spreadloom.functions.dates import truncate_to_hour
from spreadloom.operators.repeats import deduplicate_by_id
from spreadloom.operators.snapshots import FALLBACK_NAME, FILE_KEYS

ALL_SOURCES = "ALL"
REQUEST_KEYS = ["run_id", "source_id"]

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def is_success() -> Column:
    """Return whether a response has a non-error status and a non-null (possibly empty) body."""
    return expr("nvl(http_status < 400 AND body IS NOT NULL, false)")


def is_full_run() -> Column:
    """Return whether a run requests its panel's entire catalog."""
    return coalesce("series_arg", lit(ALL_SOURCES)) == ALL_SOURCES


def parse_source_ids(series_arg: Column) -> Column:
    """Split a comma-separated list of ids, trimming whitespace and dropping empty tokens."""
    tokens = transform(
        split(series_arg, ","),
        lambda token: regexp_replace(token, _OUTER_WHITE_SPACE, ""),
    )
    return array_remove(tokens, "")


def fetch_day() -> Column:
    """Return the UTC date on which a response was fetched."""
    return col("fetched_at").cast("date")


def dated_file_name() -> Column:
    """Return the file name a response is stored under: ``<source_id>_<YYYYMMDD>.csv``."""
    date_stamp = replace(fetch_day().cast("string"), lit("-"), lit(""))
    return concat("source_id", lit("_"), date_stamp, lit(".csv"))


def get_requested_sources(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per run and distinct requested source."""
    full_requests = (
        runs.filter(is_full_run()).join(catalog, "panel_id").select(*REQUEST_KEYS)
    )
    explicit_requests = runs.filter(~is_full_run()).select(
        "run_id", explode(parse_source_ids(col("series_arg"))).alias("source_id")
    )
    return full_requests.unionByName(explicit_requests).distinct()


def build_catalog_requests(
    catalog: DataFrame, series_arg: str = ALL_SOURCES, run_id: int = 0
) -> DataFrame:
    """Build one run's requests across all panels, for ``ALL`` sources or an arbitrary id list."""
    if series_arg == ALL_SOURCES:
        sources = catalog.select("source_id")
    else:
        ids = explode(parse_source_ids(lit(series_arg))).alias("source_id")
        sources = catalog.sparkSession.range(1).select(ids)
    return sources.distinct().select(
        lit(run_id).cast("long").alias("run_id"), "source_id"
    )


def get_latest_full_runs(runs: DataFrame) -> DataFrame:
    """Return the latest full-catalog run for each panel."""
    latest_run_id = F.max(struct("started_at", "run_id"))["run_id"].alias("run_id")
    return runs.filter(is_full_run()).groupBy("panel_id").agg(latest_run_id)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one response per request and day: the latest success, or else the latest failure."""
    response_cols = ["fetched_at", "response_id", "http_status", "error_text", "body"]
    latest = F.max(struct(is_success().alias("is_ok"), *response_cols)).alias("last")
    deduplicated = responses.groupBy(*REQUEST_KEYS, fetch_day()).agg(latest)
    return deduplicated.select(*REQUEST_KEYS, "last.*").drop("is_ok")


def to_attempts(responses: DataFrame) -> DataFrame:
    """Replace each response's body with ``is_ok`` and ``n_bytes``, which is null on failure."""
    n_bytes = when(is_success(), octet_length("body").cast("long"))
    return responses.withColumns({"is_ok": is_success(), "n_bytes": n_bytes}).drop(
        "body"
    )


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each request to its latest success, else its latest failure, else ``no_response``."""
    order_cols = ["is_ok", "fetched_at", "response_id"]
    best_attempts = (
        to_attempts(responses)
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.max(struct(*order_cols, "n_bytes", "http_status", "error_text")).alias(
                "deciding"
            )
        )
        .select(*REQUEST_KEYS, "deciding.*")
    )
    is_ok = col("is_ok")
    return requests.join(best_attempts, REQUEST_KEYS, "left").select(
        *REQUEST_KEYS,
        when(is_ok, "ok")
        .when(~is_ok, "failed")
        .otherwise("no_response")
        .alias("status"),
        when(is_ok, dated_file_name()).alias("file_name"),
        "n_bytes",
        "http_status",
        "error_text",
    )


def get_downloaded_files(responses: DataFrame) -> DataFrame:
    """Return a file for the latest success per source and day, plus ``latest.csv`` per source."""
    file_names = explode(array(dated_file_name(), lit(FALLBACK_NAME)))
    return (
        responses.filter(is_success())
        .withColumn("file_name", file_names)
        .groupBy(*FILE_KEYS)
        .agg(F.max(struct("fetched_at", "response_id", "body")).alias("last"))
        .selectExpr(
            *FILE_KEYS, "last.body AS content", "last.fetched_at AS modified_at"
        )
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct failed responses with their run, source, status and error text."""
    return responses.filter(~is_success()).drop("body").distinct()


def summarize_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's success and failure counts, failed source ids and bytes downloaded."""
    is_ok = col("is_ok")
    totals = (
        to_attempts(responses)
        .select("response_id", *REQUEST_KEYS, "is_ok", "n_bytes")
        .distinct()
        .groupBy("run_id")
        .agg(
            count_if(is_ok).alias("n_ok"),
            count_if(~is_ok).alias("n_failed"),
            collect_set(when(~is_ok, col("source_id"))).alias("failed_ids"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .withColumn("failed_ids", array_join(sort_array("failed_ids"), ","))
    )
    summary = runs.select("run_id", "panel_id").join(totals, "run_id", "left")
    return summary.fillna({"n_ok": 0, "n_failed": 0, "failed_ids": "", "n_bytes": 0})


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count distinct responses by outcome per clock hour. Supports batch and streaming input."""
    status = col("http_status")
    outcome = (
        when(col("is_ok"), "n_ok")
        .when(status >= 500, "n_server_errors")
        .when(status >= 400, "n_refused")
        .otherwise("n_broken")
    )
    outcomes = ("n_ok", "n_refused", "n_server_errors", "n_broken")
    classified = to_attempts(responses).withColumn("outcome", outcome)
    return (
        deduplicate_by_id(
            classified.select("response_id", "fetched_at", "n_bytes", "outcome"),
            "response_id",
        )
        .groupBy(truncate_to_hour(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_responses"),
            *[count_if(col("outcome") == name).alias(name) for name in outcomes],
            coalesce(F.sum("n_bytes"), lit(0)).alias("n_bytes"),
        )
    )
