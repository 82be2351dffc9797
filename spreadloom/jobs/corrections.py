"""Maintain a table of current values by upserting updates onto each series' latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, struct, unix_date, when

from spreadloom.functions.panel import SERIES_KEYS
from spreadloom.jobs.parallel import run_in_parallel
from spreadloom.operators.panel import get_current_observations
from spreadloom.operators.updates import (
    POINT_KEYS,
    rejection_reason,
    get_latest_updates,
)
from spreadloom.sources.workspace import Workspace

# Each zone is one (date bucket, panel bucket) pair, so the date range bounds the number of zones.
_DATE_BUCKET_DAYS = 32
_NUM_PANEL_BUCKETS = 2039


class CorrectedValues:
    """The current-values table, along with the base snapshot date of each series."""

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        date_bucket = floor(unix_date("obs_date") / _DATE_BUCKET_DAYS)
        zone_id = date_bucket * _NUM_PANEL_BUCKETS + pmod(
            "panel_id", lit(_NUM_PANEL_BUCKETS)
        )
        self.values = workspace.table("corrected/values", POINT_KEYS, zone_id)
        self.bases = workspace.table("corrected/bases")
        self.set_aside = workspace.table("corrected/set_aside", ["update_id"])

    def reset(self, observations: DataFrame) -> None:
        """Reinitialize the table from the latest snapshots."""
        base_df = self.values.overwrite(
            get_current_observations(observations).withColumns(
                {
                    "action": lit("kept"),
                    "published_at": lit(None).cast("timestamp_ntz"),
                    "update_id": lit(None).cast("long"),
                    "withdrawn": lit(False),
                }
            )
        )
        self.bases.overwrite(base_df.select(*SERIES_KEYS, "snapshot_date").distinct())

    def apply(self, updates: DataFrame) -> None:
        """Upsert valid updates and quarantine invalid ones. Idempotent and order-independent."""
        rejected_df = updates.withColumn("reason", rejection_reason()).filter(
            "reason IS NOT NULL"
        )
        run_in_parallel(
            self.spark,
            lambda: self.values.replace(self._changed_rows(updates)),
            lambda: self.set_aside.replace(rejected_df.distinct()),
        )
        self.values.compact()
        self.set_aside.compact()

    def read(self) -> DataFrame:
        """Return non-withdrawn values with their action: ``kept``, ``updated`` or ``inserted``."""
        active_df = self.values.read().filter(~col("withdrawn"))
        return active_df.select(*POINT_KEYS, "value", "action", "update_id")

    def _changed_rows(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per key, unless the base snapshot or a stored update supersedes it."""
        sequence_key = struct("published_at", "update_id")
        stored_df = self.values.read(col("snapshot_date"), sequence_key.alias("stored"))
        base_dates_df = self.bases.read().withColumnRenamed(
            "snapshot_date", "base_date"
        )
        predates_base = col("published_at").cast("date") < col("base_date")
        action = when(col("snapshot_date").isNull(), "inserted").otherwise("updated")
        return (
            get_latest_updates(updates)
            .join(base_dates_df, list(SERIES_KEYS), "left")
            .filter(col("base_date").isNull() | ~predates_base)
            .join(self.values.near(stored_df, updates), POINT_KEYS, "left")
            .filter(col("stored").isNull() | (sequence_key > col("stored")))
            .withColumn("action", action)
            .drop("base_date", "stored")
        )
