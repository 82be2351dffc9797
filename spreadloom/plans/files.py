"""Raw store queries: file selection, parsing, validation, archiving and panel builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, octet_length

from spreadloom.jobs import panels, store
from spreadloom.operators import catalog, snapshots
from spreadloom.plans import sql
from spreadloom.sources import raw_folder
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace


def _read_snapshot_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "snapshot_files").drop("modified_at")


def _read_chosen_lines(
    spark: SparkSession, sf_dir: str, raw_root: str | None = None
) -> DataFrame:
    if raw_root:
        selected_files = raw_folder.read_selected_files(
            raw_folder.list_sources(spark, raw_root), raw_root
        )
    else:
        selected_files = snapshots.choose_files(_read_snapshot_files(spark, sf_dir))
    return snapshots.explode_file_lines(snapshots.parse_files(selected_files))


def _read_catalog_and_chosen_files(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    selected_files = snapshots.choose_files(_read_snapshot_files(spark, sf_dir))
    return read_input(spark, sf_dir, "series_catalog"), selected_files


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the selected snapshot file and the number of candidate files for each source."""
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    file_sizes = _read_snapshot_files(spark, sf_dir).select(
        *snapshots.FILE_KEYS, n_bytes
    )
    n_candidates = count_if(snapshots.is_candidate()).alias("n_candidates")
    return snapshots.choose_files(file_sizes, n_candidates).selectExpr(
        *snapshots.FILE_KEYS,
        "n_candidates = 0 AS is_fallback",
        "n_candidates",
        "n_bytes",
    )


LATEST_SNAPSHOT_SQL = f"""{sql.FILES_CTE}
SELECT source_id, file_name, NOT is_candidate AS is_fallback, n_candidates::BIGINT AS n_candidates,
    strlen(content) AS n_bytes
FROM chosen"""


def read_series_csv(
    spark: SparkSession, sf_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Return the raw date and value strings of the selected files, using each file's own header.

    If ``raw_root`` is set, read from one directory per source instead of the input table.
    """
    return _read_chosen_lines(spark, sf_dir, raw_root).select(
        "source_id", "line_no", "date_column", "value_column", "date_text", "value_text"
    )


READ_SERIES_CSV_SQL = f"""{sql.FILES_CTE}
SELECT source_id, line_no, date_column, value_column, date_text, value_text FROM chosen_lines"""


def clean_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the selected files into a typed date and value with a parse status."""
    lines = _read_chosen_lines(spark, sf_dir)
    return lines.select("source_id", "line_no", "obs_date", "value", "verdict")


CLEAN_OBSERVATIONS_SQL = f"""{sql.FILES_CTE}
SELECT source_id, line_no, obs_date, value, verdict FROM chosen_lines"""


def apply_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the catalog's files into a long-format table by panel and series, reporting rejections."""
    workspace = Workspace.scratch(spark, "catalog")
    return panels.load_series(workspace, *_read_catalog_and_chosen_files(spark, sf_dir))


APPLY_CATALOG_SQL = f"{sql.FILES_CTE} FROM newest"


def series_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns present in each panel, distinguishing absent columns from null values."""
    return catalog.list_present_columns(*_read_catalog_and_chosen_files(spark, sf_dir))


SERIES_PRESENCE_SQL = f"""{sql.FILES_CTE},
named AS (
    SELECT panel_id, unnest([series, series || '_Z90']) AS column_name FROM present)
SELECT *,
    list_position([{sql.STANDARD_SERIES_LIST}, 'HY_IG_SPREAD', 'BAA_10Y_SPREAD', 'TWOS_TENS', 'IG_OAS_Z90',
        'HY_OAS_Z90', 'HY_IG_SPREAD_Z90', 'BAA_10Y_SPREAD_Z90', 'TWOS_TENS_Z90'],
        column_name) AS ord,
    CASE WHEN ord = 7 THEN 'flag' WHEN ord > 14 THEN 'zscore' ELSE 'rate' END AS kind
FROM named WHERE ord IS NOT NULL"""


def build_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build complete panels from the raw files and write them as Parquet and CSV."""
    workspace = Workspace.scratch(spark, "build")
    return panels.build(
        workspace, *_read_catalog_and_chosen_files(spark, sf_dir)
    ).select(panels.PANEL_FIELDS)


BUILD_PANEL_SQL = f"{sql.FILES_CTE} FROM scored"


def validate_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every file in the store and quarantine lines that fail to parse."""
    return store.audit_files(
        Workspace.scratch(spark, "audit"), _read_snapshot_files(spark, sf_dir)
    )


VALIDATE_SNAPSHOTS_SQL = f"""{sql.FILES_CTE},
counted AS (
    SELECT source_id, file_name, any_value(n_columns) AS n_columns, count(line_no) AS n_lines,
        count(*) FILTER (verdict = 'bad_date') AS n_bad_dates,
        count(*) FILTER (verdict = 'missing') AS n_missing,
        count(*) FILTER (verdict = 'bad_value') AS n_bad_values,
        count(DISTINCT obs_date) FILTER (n_on_date > 1) AS n_repeated_dates,
        min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM files LEFT JOIN headers USING (source_id, file_name) LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY source_id, file_name, obs_date) AS n_on_date
        FROM parsed) USING (source_id, file_name)
    GROUP BY ALL)
SELECT source_id, file_name,
    CASE WHEN n_columns IS NULL THEN 'empty' WHEN n_columns = 1 THEN 'one_column'
        WHEN n_lines = 0 THEN 'header_only' WHEN n_repeated_dates > 0 THEN 'repeated_dates'
        WHEN n_bad_dates + n_bad_values > 0 THEN 'dirty' ELSE 'ok' END AS verdict,
    n_candidates IS NOT NULL AS is_chosen, counted.* EXCLUDE (source_id, file_name, n_columns)
FROM counted LEFT JOIN chosen USING (source_id, file_name)"""


def compact_snapshot_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the daily files, deduplicating consecutive identical ones, and report bytes saved."""
    return store.archive_files(
        Workspace.scratch(spark, "archive"), _read_snapshot_files(spark, sf_dir)
    )


COMPACT_SNAPSHOT_STORE_SQL = r"""
WITH daily AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY source_id ORDER BY file_name)
        AS is_change
    FROM snapshot_files
    WHERE file_name = source_id || regexp_extract(file_name, '_\d{8}\.csv$')
        AND file_name <> source_id),
numbered AS (
    SELECT *, count_if(is_change) OVER (PARTITION BY source_id ORDER BY file_name) AS run
    FROM daily)
SELECT source_id, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS n_files,
    strlen(content) AS n_bytes, sha256(content) AS sha256, n_bytes * (n_files - 1) AS bytes_saved
FROM numbered GROUP BY source_id, run, content"""


def export_raw_store(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Export the store as plain files, one directory per source, and return a file manifest."""
    workspace = Workspace.scratch(spark, "export")
    snapshot_store = store.SnapshotStore(workspace)
    snapshot_store.put(read_input(spark, sf_dir, "snapshot_files"))
    return snapshot_store.export(root or workspace.path("raw"))


EXPORT_RAW_STORE_SQL = r"""
SELECT source_id, file_name,
    if(list_bool_or([name IN ('', '.', '..') OR strlen(name) > 255
        OR regexp_matches(name, '[/\\:[:cntrl:]]') FOR name IN [source_id, file_name]]),
        'refused', 'written') AS status,
    if(status = 'written', strlen(content), NULL) AS n_bytes,
    if(status = 'written', sha256(content), NULL) AS sha256
FROM snapshot_files"""
