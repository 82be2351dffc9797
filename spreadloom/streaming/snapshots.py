"""Streaming jobs for downloads, raw files and snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import DataStreamWriter

from spreadloom.functions.panel import PANEL_KEYS
from spreadloom.operators import panel
from spreadloom.operators.downloads import compute_hourly_health
from spreadloom.operators.snapshots import FILE_KEYS, choose_files, parse_source_series
from spreadloom.operators.summary import summarize
from spreadloom.sources.workspace import Workspace
from spreadloom.streaming.base import RecomputedView, StreamJob


class FetchHealth(StreamJob):
    """Count downloads by hour and outcome, upserting each hour whenever its counts change."""

    name, source, keys = "fetch_health", "fetch_responses", ("hour_start",)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            compute_hourly_health(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.table.replace(batch_df)
        self.table.compact()


class SnapshotIngest(StreamJob):
    """Parse each source's series, overwriting it whenever a higher-ranked file arrives.

    Only the name of each source's selected file is stored, and only files that outrank it are
    parsed. The name is written last, so a partially completed batch is reprocessed in full.
    """

    name, source, keys = "snapshot_ingest", "snapshot_files", ("source_id",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.choices = workspace.table(f"{self.name}/choices", self.keys)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(*FILE_KEYS, "content").writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, files_df: DataFrame, _batch_id: int) -> None:
        if self.choices.exists():
            files_df = files_df.unionByName(
                self.choices.read(), allowMissingColumns=True
            )
        new_files_df = choose_files(files_df).filter(col("content").isNotNull())
        parsed_df = parse_source_series(new_files_df).persist()
        points_df = parsed_df.filter("NOT has_repeats").select(
            "source_id", inline("points"), "file_name"
        )
        try:
            self.table.replace(points_df, cleared=parsed_df)
            self.choices.replace(parsed_df.select(*FILE_KEYS))
        finally:
            parsed_df.unpersist()
        self.table.compact()
        self.choices.compact()


class LiveSummary(RecomputedView):
    """Maintain each panel's summary as partial and out-of-order snapshots arrive."""

    name, source, keys = "live_summary", "observations", PANEL_KEYS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return panel.sightings(stream_df)

    def fold(self, df: DataFrame) -> DataFrame:
        return panel.last_sightings(df)

    def derive(self, history_df: DataFrame) -> DataFrame:
        aligned_df = panel.filter_latest_snapshots(panel.last_sightings(history_df))
        return summarize(panel.with_spreads(panel.forward_fill(aligned_df)))
