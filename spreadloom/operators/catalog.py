"""Join the catalog, which maps each panel's series to their sources, with the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    when,
)

from spreadloom.functions.panel import has, series_bit, stack_rows
from spreadloom.operators.joins import salted_join
from spreadloom.operators.panel import pivot_series
from spreadloom.operators.snapshots import parse_source_series, get_usable_sources
from spreadloom.series import PANEL_COLUMNS, STANDARD_SERIES, get_series_kind
from spreadloom.shared import spool
from spreadloom.sizing import spread, estimate_stored_bytes

# Estimated stored size of a parsed point. Copies of a shared source compress to almost nothing,
# so data size is estimated from the point count rather than from file sizes.
_POINT_BYTES = 6
# Points that justify another core, even though the shuffle is small enough for Spark to coalesce.
_POINTS_PER_CORE = 50_000


def filter_standard_entries(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to entries for standard series."""
    return catalog.filter(col("series").isin(*STANDARD_SERIES))


def resolve_entries(catalog: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Left-join each standard catalog entry to the series parsed from its source's selected file.

    Each source is parsed once, however many panels share it. Each entry also gets its panel's
    ``series_mask`` and an ``is_rejected`` flag, set if any of the panel's files has a duplicate
    date, since the correct value is then ambiguous.

    A series is stored as two flat arrays, ``dates`` and ``values``, which is cheaper than a struct
    per point. Entries are persisted in a columnar format, so queries on the flags neither read nor
    shuffle the arrays. The result is partitioned by panel.
    """
    array_cols = {"dates": col("points.obs_date"), "values": col("points.value")}
    standard_entries = filter_standard_entries(catalog)
    parsed = parse_source_series(selected_files).withColumns(array_cols).drop("points")
    entries = salted_join(
        standard_entries,
        parsed,
        ["source_id"],
        "panel_id",
        "left",
        estimate_stored_bytes(selected_files),
    )
    panel_window = Window.partitionBy("panel_id")
    usable_bit = when(col("is_usable"), series_bit()).otherwise(0)
    persisted = spool(entries.withColumn("_n_points", array_size("dates")), "entries")
    n_points = persisted.agg(F.sum("_n_points")).first()[0] or 0
    n_partitions = min(
        n_points // _POINTS_PER_CORE + 1,
        persisted.sparkSession.sparkContext.defaultParallelism,
    )
    by_panel = persisted.drop("_n_points").repartition(n_partitions, "panel_id")
    return spread(by_panel, n_points * _POINT_BYTES, "panel_id").withColumns(
        {
            "series_mask": bit_or(usable_bit).over(panel_window),
            "is_rejected": bool_or(coalesce("has_repeats", lit(False))).over(
                panel_window
            ),
        }
    )


def explode_entries(entries: DataFrame) -> DataFrame:
    """Explode resolved entries to one row per entry and date, excluding rejected panels."""
    points = inline(arrays_zip("dates", "values")).alias("obs_date", "value")
    return (
        entries.filter(~col("is_rejected")).select("*", points).drop("dates", "values")
    )


def align_entries(entries: DataFrame) -> DataFrame:
    """Pivot resolved entries into date-aligned panels. Series are shuffled only once, as arrays."""
    keys = ["panel_id", "obs_date", "series_mask"]
    return pivot_series(explode_entries(entries), keys, STANDARD_SERIES)


def panel_problems(entries: DataFrame) -> DataFrame:
    """Report why panels were excluded: each file with a ``repeated_date``, or ``no_usable_file``."""
    has_duplicates = col("has_repeats")
    return (
        entries.filter(has_duplicates | (col("series_mask") == 0))
        .select(
            "panel_id",
            when(has_duplicates, "repeated_date")
            .otherwise("no_usable_file")
            .alias("problem"),
            when(has_duplicates, col("source_id")).alias("source_id"),
            when(has_duplicates, col("file_name")).alias("file_name"),
        )
        .distinct()
    )


def list_present_columns(catalog: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return one row per panel and column provided by its usable files, even if it has no values."""
    columns = stack_rows(
        {
            "column_name": name,
            "ord": position,
            "kind": get_series_kind(name),
            "is_present": has(name),
        }
        for position, name in enumerate(PANEL_COLUMNS, start=1)
    )
    entries = filter_standard_entries(catalog)
    usable_entries = salted_join(
        entries, get_usable_sources(selected_files), ["source_id"], "panel_id"
    )
    masks = usable_entries.groupBy("panel_id").agg(
        bit_or(series_bit()).alias("series_mask")
    )
    return masks.select("panel_id", columns).filter("is_present").drop("is_present")
