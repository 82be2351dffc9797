"""Revision history and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.jobs.corrections import CorrectedValues
from spreadloom.operators import quality, revisions
from spreadloom.operators.panel import align_series, quotes
from spreadloom.operators.updates import find_feed_mismatches
from spreadloom.plans import sql
from spreadloom.plans.common import read_observations
from spreadloom.series import RATE_SERIES
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace

_SNAPSHOT_DIFF_CTE = f"""{sql.OBSERVATIONS_CTE},
editions AS (
    SELECT *, lag(snapshot_date) OVER w AS previous_snapshot,
        lead(snapshot_date) OVER w AS next_snapshot, row_number() OVER w AS edition
    FROM (SELECT DISTINCT panel_id, series, snapshot_date FROM snapshots)
    WINDOW w AS (PARTITION BY panel_id, series ORDER BY snapshot_date)),
numbered AS (FROM snapshots JOIN editions USING (panel_id, series, snapshot_date)),
compared AS (
    FROM (SELECT * RENAME (value AS new_value), true AS in_new FROM snapshots)
    FULL JOIN (
        SELECT panel_id, series, next_snapshot AS snapshot_date, obs_date, value AS old_value,
            true AS in_old
        FROM numbered) USING (panel_id, series, snapshot_date, obs_date)
    JOIN editions USING (panel_id, series, snapshot_date)
    WHERE edition > 1)"""


def snapshot_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observations each snapshot added, removed or revised since the previous one."""
    return revisions.find_revisions(read_observations(spark, sf_dir))


SNAPSHOT_REVISIONS_SQL = f"""{_SNAPSHOT_DIFF_CTE}
SELECT panel_id, series, snapshot_date, obs_date, previous_snapshot,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN old_value IS DISTINCT FROM new_value THEN 'revised' END AS change,
    old_value, new_value
FROM compared WHERE change IS NOT NULL"""


def observation_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save all snapshots as an SCD Type 2 history with a validity interval for each value."""
    history = revisions.build_value_history(read_observations(spark, sf_dir))
    return Workspace.scratch(spark, "history").table("history").overwrite(history)


OBSERVATION_HISTORY_SQL = f"""{_SNAPSHOT_DIFF_CTE}
SELECT panel_id, series, obs_date, min(snapshot_date) AS valid_from,
    arg_max_null(next_snapshot, edition) AS valid_to, value, count(*) AS n_snapshots
FROM (
    SELECT *, edition - row_number() OVER (
        PARTITION BY panel_id, series, obs_date, value ORDER BY edition) AS run
    FROM numbered)
GROUP BY panel_id, series, obs_date, value, run"""


def unit_slips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect snapshots whose unit changed between percent and basis points."""
    return revisions.detect_unit_changes(read_observations(spark, sf_dir))


UNIT_SLIPS_SQL = f"""{_SNAPSHOT_DIFF_CTE}
SELECT panel_id, series, snapshot_date, previous_snapshot, direction, count(*) AS n_common,
    count(*) FILTER (if(direction = 'to_bps', new_value / old_value, old_value / new_value)
        BETWEEN 50 AND 200) AS n_scaled,
    next_snapshot IS NULL AS is_current
FROM compared, (VALUES ('to_bps'), ('to_percent')) d(direction)
WHERE series <> 'USREC' AND old_value <> 0 AND new_value <> 0
GROUP BY ALL HAVING n_scaled > n_common / 2"""


def repair_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each series' full history, normalizing units and backfilling truncated early dates."""
    repaired = revisions.repaired_history(read_observations(spark, sf_dir))
    return (
        Workspace.scratch(spark, "repair").table("repaired_history").overwrite(repaired)
    )


REPAIR_HISTORY_SQL = f"""{sql.OBSERVATIONS_CTE},
slips AS MATERIALIZED ({UNIT_SLIPS_SQL}),
reaches AS (
    SELECT panel_id, series, snapshot_date, min(obs_date) AS first FROM snapshots GROUP BY ALL),
judged AS (
    SELECT *, min(first) OVER (PARTITION BY panel_id, series ORDER BY snapshot_date
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS covered_from,
        (SELECT coalesce(
            arg_max(direction, s.snapshot_date)
                FILTER (s.snapshot_date <= r.snapshot_date) = 'to_bps',
            arg_min(direction, s.snapshot_date) = 'to_percent')
        FROM slips s WHERE s.panel_id = r.panel_id AND s.series = r.series) IS true AS is_rescaled
    FROM reaches r)
SELECT panel_id, series, obs_date, if(is_rescaled, value / 100, value) AS value, snapshot_date,
    is_rescaled, covered_from IS NOT NULL AS is_restored
FROM snapshots JOIN judged USING (panel_id, series, snapshot_date)
WHERE covered_from IS NULL OR obs_date < covered_from"""


def point_in_time_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary as of each past fetch date, ignoring later revisions."""
    return revisions.replay_summaries(read_observations(spark, sf_dir))


_POINT_IN_TIME_OBSERVATIONS = f"""(
    SELECT {{'id': panel_id, 'known_on': known_on}} AS panel_id, * EXCLUDE (panel_id)
    FROM observations JOIN (
        SELECT DISTINCT panel_id, snapshot_date AS known_on FROM observations
        WHERE series IN ({sql.STANDARD_SERIES_LIST})) USING (panel_id)
    WHERE snapshot_date <= known_on)"""
POINT_IN_TIME_SUMMARY_SQL = f"""{sql.build_observations_cte(_POINT_IN_TIME_OBSERVATIONS)}
SELECT panel_id.id AS panel_id, panel_id.known_on AS known_on, * EXCLUDE (panel_id) FROM (
    SELECT panel_id, metric, as_of_date, arg_max_null(value, obs_date) AS current_value,
        max(value) AS high_1y, min(value) AS low_1y
    FROM metrics WHERE obs_date >= as_of_date - INTERVAL 1 YEAR GROUP BY ALL)
WHERE current_value IS NOT NULL"""


def upsert_series_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each series' latest snapshot, then merge the feed's updates, inserts and deletes."""
    table = CorrectedValues(Workspace.scratch(spark, "corrections"))
    table.reset(read_observations(spark, sf_dir))
    table.apply(read_input(spark, sf_dir, "series_updates"))
    return table.read()


UPSERT_SERIES_UPDATES_SQL = f"""{sql.OBSERVATIONS_CTE},
winners AS (
    SELECT panel_id, series, obs_date, update_id, withdrawn,
        CASE WHEN isfinite(value) THEN value END AS new_value
    FROM series_updates LEFT JOIN (SELECT DISTINCT panel_id, series, snapshot_date FROM newest)
        USING (panel_id, series)
    WHERE series IN ({sql.STANDARD_SERIES_LIST}) AND obs_date IS NOT NULL
        AND coalesce(published_at >= snapshot_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY panel_id, series, obs_date ORDER BY published_at DESC, update_id DESC) = 1)
SELECT panel_id, series, obs_date, if(update_id IS NULL, value, new_value) AS value,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN snapshot_date IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    update_id
FROM newest FULL JOIN winners USING (panel_id, series, obs_date) WHERE withdrawn IS NOT true"""


def panel_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel's latest observation date and its lag behind the freshest panel."""
    return quality.compute_freshness(align_series(read_observations(spark, sf_dir)))


PANEL_FRESHNESS_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, min(obs_date) AS first_date, max(obs_date) AS as_of_date,
    count(DISTINCT obs_date) AS n_rows, count(DISTINCT series) AS n_series,
    max(snapshot_date) AS last_fetched, (max(as_of_date) OVER () - as_of_date)::INT AS days_behind
FROM newest GROUP BY panel_id"""


def stale_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how long each series has been discontinued or unchanged, which forward fill hides."""
    return quality.compute_staleness(align_series(read_observations(spark, sf_dir)))


STALE_SERIES_SQL = f"""{sql.OBSERVATIONS_CTE},
ends AS (
    SELECT panel_id, series, max(last_date) AS last_quoted, max(span_start) AS unchanged_since
    FROM ({sql.runs("quotes", "panel_id, series", "value")}) GROUP BY ALL)
SELECT panel_id, series, as_of_date, last_quoted, (as_of_date - last_quoted)::INT AS days_stale,
    sum((obs_date > last_quoted)::INT)::BIGINT AS rows_carried, unchanged_since
FROM held JOIN dated USING (panel_id) LEFT JOIN ends USING (panel_id, series) GROUP BY ALL"""


def calendar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date gaps in each series, relative to its median interval between observations."""
    return quality.find_gaps(quotes(read_observations(spark, sf_dir)))


CALENDAR_GAPS_SQL = f"""{sql.OBSERVATIONS_CTE},
steps AS (
    SELECT panel_id, series, lag(obs_date) OVER w AS gap_start, obs_date AS gap_end,
        (gap_end - gap_start)::INT AS gap_days, value - lag(value) OVER w AS jump
    FROM quotes WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date)),
rhythms AS (
    SELECT panel_id, series, list_sort(list(gap_days))[(count(*) + 1) // 2] AS usual_days
    FROM steps WHERE gap_days IS NOT NULL GROUP BY ALL)
SELECT panel_id, series, gap_start, gap_end, gap_days, usual_days, jump
FROM steps JOIN rhythms USING (panel_id, series) WHERE gap_days > 5 * usual_days"""


def value_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find quotes far from both neighbours: likely data errors that would skew the 1-year high."""
    return quality.find_spikes(quotes(read_observations(spark, sf_dir), RATE_SERIES))


VALUE_SPIKES_SQL = (
    f"{sql.SPIKE_FLAGS_CTE} SELECT * EXCLUDE is_spike FROM screened WHERE is_spike"
)


def revision_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revision rates by observation age, to show when a value can be treated as final."""
    return revisions.compute_revision_profile(read_observations(spark, sf_dir))


REVISION_PROFILE_SQL = f"""{_SNAPSHOT_DIFF_CTE},
slips AS ({UNIT_SLIPS_SQL}),
published AS (
    SELECT c.*, c.previous_snapshot - obs_date AS age, direction IS NULL AS is_sound
    FROM compared c LEFT JOIN slips USING (panel_id, series, snapshot_date) WHERE in_old)
SELECT series,
    CASE WHEN age < 7 THEN 0 WHEN age < 30 THEN 7 WHEN age < 90 THEN 30 WHEN age < 365 THEN 90
        ELSE 365 END AS min_age_days,
    count(*) FILTER (is_sound) AS n_compared,
    count(*) FILTER (is_sound AND new_value <> old_value) AS n_revised,
    count(*) FILTER (is_sound AND in_new AND (new_value IS NULL) <> (old_value IS NULL))
        AS n_null_changes,
    count(*) FILTER (is_sound AND in_new IS NULL) AS n_removed,
    count(*) FILTER (NOT is_sound) AS n_unit_slips,
    n_revised / nullif(n_compared, 0) AS share_revised,
    (n_revised + n_null_changes + n_removed) / nullif(n_compared, 0) AS share_changed,
    avg(abs(new_value - old_value) / greatest(abs(new_value), abs(old_value)))
        FILTER (is_sound AND new_value <> old_value) AS mean_revision
FROM published GROUP BY series, min_age_days"""


def reconcile_update_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mismatches between the update feed and each series' latest snapshot."""
    feed = read_input(spark, sf_dir, "series_updates")
    return find_feed_mismatches(read_observations(spark, sf_dir), feed)


RECONCILE_UPDATE_FEED_SQL = f"""{sql.OBSERVATIONS_CTE},
winners AS (
    SELECT panel_id, series, obs_date, update_id, withdrawn,
        CASE WHEN isfinite(value) AND NOT withdrawn THEN value END AS feed_value
    FROM series_updates JOIN (SELECT DISTINCT panel_id, series, snapshot_date FROM newest)
        USING (panel_id, series)
    WHERE obs_date IS NOT NULL AND published_at < snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY panel_id, series, obs_date ORDER BY published_at DESC, update_id DESC) = 1),
starts AS (SELECT panel_id, series, min(obs_date) AS first_date FROM winners GROUP BY ALL),
sides AS (FROM newest FULL JOIN winners USING (panel_id, series, obs_date))
SELECT panel_id, series, obs_date,
    CASE WHEN update_id IS NULL THEN 'snapshot_only'
        WHEN snapshot_date IS NULL THEN if(withdrawn, NULL, 'feed_only')
        WHEN withdrawn THEN 'not_withdrawn'
        WHEN coalesce(abs(value - feed_value) > 1e-9, value IS DISTINCT FROM feed_value)
            THEN 'differs' END AS verdict,
    value AS snapshot_value, feed_value, update_id
FROM sides JOIN starts USING (panel_id, series)
WHERE obs_date >= first_date AND verdict IS NOT NULL"""
