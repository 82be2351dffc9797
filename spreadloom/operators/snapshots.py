"""Selection, parsing, validation and archiving of raw snapshot files.

Each file is one row of ``source_id``, ``file_name`` and ``content``. Its lines are parsed into an
array within that row, so counting lines and detecting duplicate dates need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lag,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from spreadloom.functions import csv_text
from spreadloom.functions.panel import (
    date_ordered_window,
    cumulative_window,
    stack_rows,
)

FALLBACK_NAME = "latest.csv"
FILE_KEYS = ["source_id", "file_name"]


def is_candidate() -> Column:
    """Check whether a file name matches ``<source_id>_<anything>.csv``."""
    return expr(
        "startswith(file_name, source_id || '_') AND endswith(file_name, '.csv')"
    )


def choose_files(
    files: DataFrame, *extra_aggs: Column, ties: Sequence[str] = ()
) -> DataFrame:
    """Select one file per source and compute any ``extra_aggs`` in the same aggregation.

    Selects the candidate whose name sorts last, falling back to ``latest.csv`` if there is none.
    Content is not considered: merging snapshots would restore rows that the publisher has deleted.
    Among versions of the same file, the one with the greatest ``ties`` values is selected.
    """
    order_cols = ["file_name", *ties]
    payload_cols = [c for c in files.columns if c not in ("source_id", *order_cols)]
    best_file = F.max(
        struct(is_candidate().alias("_is_candidate"), *order_cols, *payload_cols)
    )
    selected_df = (
        files.filter(is_candidate() | (col("file_name") == FALLBACK_NAME))
        .groupBy("source_id")
        .agg(best_file.alias("_best"), *extra_aggs)
    )
    return selected_df.select("source_id", "_best.*", *selected_df.columns[2:]).drop(
        "_is_candidate"
    )


def parse_files(files: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Replace ``content`` with parsed columns, using each file's own header.

    Adds ``n_columns`` (0 without a header), ``date_column``, ``value_column`` and ``lines``, an
    array of ``date_text``, ``value_text``, ``obs_date`` and ``value``. Files with fewer than two
    columns are unusable and yield no lines. Dates must be ISO or match one of ``date_formats``.
    """
    header = col("_header")
    text_lines = col("_lines")
    date_index = col("_date_at")
    value_index = (date_index == 0).cast("int")
    data_lines = F.slice(
        text_lines, 2, when(_is_usable(), size(text_lines)).otherwise(0)
    )

    def parse_fields(fields: Column) -> Column:
        date_text = csv_text.get_field(fields, date_index)
        value_text = csv_text.get_field(fields, value_index)
        return struct(
            date_text.alias("date_text"),
            value_text.alias("value_text"),
            csv_text.parse_date(get(fields, date_index), date_formats).alias(
                "obs_date"
            ),
            csv_text.parse_number(get(fields, value_index)).alias("value"),
        )

    parsed_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(
            _with_header(files), _date_at=csv_text.find_date_column_index(header)
        ),
        date_column=get(header, date_index),
        value_column=get(header, value_index),
        lines=transform(transform(data_lines, csv_text.split_fields), parse_fields),
    )
    return parsed_df.drop("content", "_lines", "_header", "_date_at")


def get_usable_sources(selected_files: DataFrame) -> DataFrame:
    """Return the sources whose selected file is usable, based only on its header."""
    return _with_header(selected_files).filter(_is_usable()).select("source_id")


def explode_file_lines(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files to one row per data line, with a 1-based ``line_no`` and a ``verdict``."""
    lines = parsed_files.select("*", posexplode("lines").alias("_index", "_line")).drop(
        "lines"
    )
    return lines.select(
        "*",
        (col("_index") + 1).cast("long").alias("line_no"),
        "_line.*",
        csv_text.classify_line(col("_line")).alias("verdict"),
    ).drop("_index", "_line")


def parse_source_series(files: DataFrame) -> DataFrame:
    """Parse each file into ``points`` with valid dates, plus ``is_usable`` and ``has_repeats`` flags."""
    dated_lines = F.filter("lines", lambda line: line["obs_date"].isNotNull())
    points = transform(
        dated_lines,
        lambda line: struct(
            line["obs_date"].alias("obs_date"), line["value"].alias("value")
        ),
    )
    return _with_columns_evaluated_once(parse_files(files), points=points).select(
        *FILE_KEYS,
        _is_usable().alias("is_usable"),
        (size(array_distinct("points.obs_date")) < size("points")).alias("has_repeats"),
        "points",
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, data quality counts and unparsable lines (``bad_lines``)."""

    def validate_line(line: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("long").alias("line_no"),
            csv_text.classify_line(line).alias("reason"),
            line["date_text"].alias("date_text"),
            line["value_text"].alias("value_text"),
        )

    def filter_issues(*reasons: str) -> Column:
        return F.filter("flaws", lambda line: line["reason"].isin(*reasons))

    dates = col("dates")
    duplicate_dates = F.filter(dates, lambda day, index: day == get(dates, index + 1))
    file_stats = _with_columns_evaluated_once(
        parse_files(files),
        flaws=F.filter(
            transform("lines", validate_line), lambda line: line["reason"] != "ok"
        ),
        dates=sort_array(array_compact("lines.obs_date")),
    ).select(
        *FILE_KEYS,
        "n_columns",
        size("lines").cast("long").alias("n_lines"),
        size(filter_issues("bad_date")).cast("long").alias("n_bad_dates"),
        size(filter_issues("missing")).cast("long").alias("n_missing"),
        size(filter_issues("bad_value")).cast("long").alias("n_bad_values"),
        size(array_distinct(duplicate_dates)).cast("long").alias("n_repeated_dates"),
        array_min(dates).alias("first_date"),
        array_max(dates).alias("last_date"),
        filter_issues("bad_date", "bad_value").alias("bad_lines"),
    )
    verdict = (
        when(col("n_columns") == 0, "empty")
        .when(col("n_columns") == 1, "one_column")
        .when(col("n_lines") == 0, "header_only")
        .when(col("n_repeated_dates") > 0, "repeated_dates")
        .when(size("bad_lines") > 0, "dirty")
        .otherwise("ok")
    )
    return file_stats.withColumn("verdict", verdict).drop("n_columns")


def fingerprint_columns() -> list[Column]:
    """Return the ``n_bytes`` and ``sha256`` expressions for a file's content."""
    return [
        octet_length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    ]


def with_first_copy(files: DataFrame) -> DataFrame:
    """Fingerprint daily files and add the ``first_file`` of each run of consecutive duplicates.

    Only file names and fingerprints are shuffled, and a source has at most one such file per day.
    """
    suffix = substr("file_name", length("source_id") + 2)
    daily_files = files.filter(is_candidate() & suffix.rlike(r"\A[0-9]{8}\.csv\z"))
    previous_hash = lag("sha256").over(date_ordered_window(["source_id"], "file_name"))
    run_start_file = when(~col("sha256").eqNullSafe(previous_hash), col("file_name"))
    return (
        daily_files.select(*FILE_KEYS, *fingerprint_columns())
        .withColumn("first_file", run_start_file)
        .withColumn(
            "first_file",
            F.max("first_file").over(cumulative_window(["source_id"], "file_name")),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    lines_df = _with_columns_evaluated_once(
        files, _lines=csv_text.split_lines(col("content"))
    )
    header_df = _with_columns_evaluated_once(
        lines_df, _header=csv_text.split_fields(get("_lines", 0))
    )
    return header_df.withColumn("n_columns", coalesce(array_size("_header"), lit(0)))


def _is_usable() -> Column:
    return col("n_columns") >= 2


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer may inline a projected expression into filters and lambda bodies, which here would
    re-split the whole file for every line. A generator acts as an optimization barrier.
    """
    return df.select("*", stack_rows([columns]))
