"""Streaming jobs for the feed of single-value updates published between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, when
from pyspark.sql.streaming import DataStreamWriter

from spreadloom.functions.panel import PANEL_KEYS, SERIES_KEYS, series_col
from spreadloom.operators import updates
from spreadloom.operators.ladder import order_breaches
from spreadloom.operators.panel import clean_series_rows
from spreadloom.operators.repeats import deduplicate_by_id
from spreadloom.series import GRADES, RATING_BUCKETS
from spreadloom.sources.inputs import SCHEMAS
from spreadloom.streaming.base import RecomputedView, StreamJob


class LatestValues(RecomputedView):
    """Track each series' latest value and change; a withdrawal falls back to the previous value."""

    name, source, keys = "latest_values", "series_updates", SERIES_KEYS

    def fold(self, df: DataFrame) -> DataFrame:
        return updates.get_latest_updates(df)

    def derive(self, history_df: DataFrame) -> DataFrame:
        return updates.get_latest_moves(history_df)


class LiveSpread(RecomputedView):
    """Compute the spread of high yield over investment grade from their separate updates."""

    name, source, keys = "live_spread", "series_updates", PANEL_KEYS

    def fold(self, df: DataFrame) -> DataFrame:
        return updates.get_latest_updates(df, GRADES)

    def derive(self, history_df: DataFrame) -> DataFrame:
        return updates.compute_published_spread(history_df)


class ZScoreAlerts(RecomputedView):
    """Alert on spreads with extreme z-scores, retracting alerts that a correction invalidates."""

    name, source, keys = "zscore_alerts", "series_updates", SERIES_KEYS

    def fold(self, df: DataFrame) -> DataFrame:
        return updates.get_latest_updates(df, GRADES)

    def derive(self, history_df: DataFrame) -> DataFrame:
        return updates.find_zscore_alerts(history_df)


class SilentSeries(RecomputedView):
    """Detect gaps in a publisher's activity. Late updates can shorten, split or remove a gap.

    An ongoing gap is stored by its start time and its duration is computed on read. Otherwise
    every micro-batch would have to rewrite every inactive series.
    """

    name, source, keys = "silent_series", "series_updates", SERIES_KEYS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return updates.to_activity_intervals(stream_df)

    def fold(self, df: DataFrame) -> DataFrame:
        return updates.aggregate_daily_activity(df)

    def derive(self, history_df: DataFrame) -> DataFrame:
        return updates.find_activity_gaps(history_df)

    def read(self) -> DataFrame:
        return updates.find_outages(self.table.read())


class LadderMonitor(StreamJob):
    """Detect the days on which a panel's rating buckets are out of order.

    Days are independent, so Spark's state store holds the latest update for each of a day's four
    buckets and emits only the days that a micro-batch changed.
    """

    name, source, keys = "ladder_monitor", "series_updates", ("panel_id", "obs_date")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        agg_exprs = []
        for bucket in RATING_BUCKETS:
            latest = F.max(when(col("series") == bucket, updates.publication_order()))
            agg_exprs.append(
                when(~latest["withdrawn"], latest["value"]).alias(bucket.lower())
            )
        valid_df = clean_series_rows(stream_df, RATING_BUCKETS).filter(
            col("obs_date").isNotNull()
        )
        breaches = inline_outer(
            order_breaches(lambda bucket: series_col(bucket).isNotNull())
        )
        daily_df = (
            valid_df.groupBy(*self.keys).agg(*agg_exprs).select(*self.keys, breaches)
        )
        return daily_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.table.read().dropna()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert changed days. A day without breaches is a null tombstone that clears old ones."""
        self.table.replace(batch_df)
        self.table.compact(lambda df: df.dropna())


class UpdateLog(StreamJob):
    """Write each update exactly once, to the log or to the quarantine with a rejection reason.

    Both outputs are partitions of one file sink, so they are committed together.
    """

    name, source = "update_log", "series_updates"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        destination = when(col("reason").isNull(), "log").otherwise("quarantine")
        return (
            deduplicate_by_id(stream_df, "update_id")
            .withColumn("reason", updates.rejection_reason())
            .withColumn("shelf", destination)
            .writeStream.format("parquet")
            .partitionBy("shelf")
            .option("path", self._folder())
        )

    def log(self) -> DataFrame:
        return self._landed().filter(col("shelf") == "log").drop("shelf", "reason")

    def quarantine(self) -> DataFrame:
        return self._landed().filter(col("shelf") == "quarantine").drop("shelf")

    def read(self) -> DataFrame:
        """Return the counts of committed updates by publication date."""
        return updates.count_daily_updates(self._landed())

    def _landed(self) -> DataFrame:
        schema = f"{SCHEMAS[self.source]}, reason string, shelf string"
        return self.workspace.spark.read.schema(schema).parquet(self._folder())

    def _folder(self) -> str:
        return self.workspace.path(f"{self.name}/landed")
