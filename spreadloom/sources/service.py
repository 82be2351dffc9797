"""Client for the remote service that serves one CSV file per source ID.

A service is a function that maps requests (``run_id``, ``source_id``) to responses with the columns
of the ``fetch_responses`` table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib import error, parse, request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from spreadloom.errors import MissingDataError
from spreadloom.operators.downloads import REQUEST_KEYS, deduplicate_responses
from spreadloom.operators.joins import salted_join
from spreadloom.shared import materialize
from spreadloom.sources.errands import flat_map_rows

DownloadService = Callable[[DataFrame], DataFrame]

TIMEOUT_SECONDS = 30
URL_SETTING = "spark.spreadloom.url"

_RESPONSE_SCHEMA = "source_id string, fetched_at timestamp_ntz, http_status int, error_text string, body binary"


class DownloadResponse(NamedTuple):
    http_status: int | None
    error_text: str | None
    body: bytes | None


def make_replay_service(responses: DataFrame) -> DownloadService:
    """Create a service that replays logged responses, for reprocessing past runs."""
    return lambda requests: deduplicate_responses(responses).join(
        requests, REQUEST_KEYS, "left_semi"
    )


def get_url_template(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the URL template from the session config, or ``fallback`` if it is not set."""
    if template := spark.conf.get(URL_SETTING, fallback):
        return template
    raise MissingDataError(
        f"there is no download address; set {URL_SETTING} to a URL template"
    )


def live_service(
    url_template: str, connections: int | None = None, timeout: float = TIMEOUT_SECONDS
) -> DownloadService:
    """Create a service that downloads ``url_template``, substituting each ``{source_id}``.

    Downloads run on the executors, at most ``connections`` at a time (one per core by default). A
    source requested by several runs is downloaded once. Responses are eagerly materialized to
    shared storage, so rereading them or losing an executor does not call the service again.
    """
    if "{source_id}" not in url_template:
        raise ValueError("the URL template needs a {source_id} placeholder")

    def fetch_source(source_id: str) -> list[tuple]:
        url = url_template.replace("{source_id}", parse.quote(source_id, safe=""))
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        return [(source_id, fetched_at, *download(url, timeout))]

    def fetch_responses(requests: DataFrame) -> DataFrame:
        source_ids = requests.select("source_id").distinct()
        downloads = flat_map_rows(
            source_ids, fetch_source, _RESPONSE_SCHEMA, connections
        )
        responses = salted_join(
            requests, materialize(downloads), ["source_id"], "run_id"
        )
        return responses.withColumns(
            {
                "response_id": xxhash64("run_id", "source_id", "fetched_at"),
                "body": col("body").cast("string"),
            }
        )

    return fetch_responses


def download(url: str, timeout: float = TIMEOUT_SECONDS) -> DownloadResponse:
    """Fetch a URL without retries. Errors are returned, not raised, so other downloads continue."""
    try:
        with request.urlopen(url, timeout=timeout) as response:
            return DownloadResponse(response.status or 200, None, response.read())
    except error.HTTPError as http_error:
        return DownloadResponse(http_error.code, str(http_error), None)
    except (OSError, HTTPException, ValueError) as exc:
        return DownloadResponse(None, f"{type(exc).__name__}: {exc}", None)
