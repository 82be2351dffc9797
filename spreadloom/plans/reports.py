"""Reporting queries: summaries, recession shading, the rating ladder and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.jobs import report
from spreadloom.jobs.panels import get_panel_table
from spreadloom.operators import charts, ladder, requests, runs, summary
from spreadloom.operators.panel import (
    align_series,
    build_complete_panel,
    get_last_panel_rows,
)
from spreadloom.operators.selection import filter_trailing_window
from spreadloom.plans import sql
from spreadloom.plans.common import read_filled_panel, read_observations
from spreadloom.series import RATING_BUCKETS, RECESSION
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace


def current_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel's five latest headline spreads with 1Y highs and lows, also saving a CSV."""
    summary_df = summary.summarize(read_filled_panel(spark, sf_dir))
    return report.publish_summary(Workspace.scratch(spark, "summary"), summary_df)


CURRENT_SUMMARY_SQL = f"{sql.OBSERVATIONS_CTE} FROM summary"


def current_summary_extended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary extended with the four rating buckets, in percent."""
    return summary.summarize(read_filled_panel(spark, sf_dir), summary.EXTENDED_LABELS)


CURRENT_SUMMARY_EXTENDED_SQL = f"{sql.OBSERVATIONS_CTE} FROM extended_summary"


def extended_summary_bps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary extended with the four rating buckets, rounded to whole basis points."""
    return summary.summarize(
        read_filled_panel(spark, sf_dir), summary.EXTENDED_LABELS, "bps"
    )


EXTENDED_SUMMARY_BPS_SQL = f"{sql.OBSERVATIONS_CTE} FROM summary_bps"


def regime_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel's recession intervals, ignoring null indicator values."""
    return runs.find_recession_spans(
        align_series(read_observations(spark, sf_dir), [RECESSION])
    )


REGIME_SPANS_SQL = f"""{sql.OBSERVATIONS_CTE},
readings AS (SELECT *, value AS usrec FROM quotes WHERE series = 'USREC')
SELECT panel_id, span_start, span_end, is_open, n_rows
FROM ({sql.runs("readings", "panel_id", sql.IN_RECESSION)})"""


def regime_spans_null_off(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel's recession intervals, ending an interval at a null indicator value."""
    indicator_df = align_series(read_observations(spark, sf_dir), [RECESSION])
    return runs.find_recession_spans(indicator_df, skip_nulls=False)


REGIME_SPANS_NULL_OFF_SQL = f"""{sql.OBSERVATIONS_CTE},
readings AS (SELECT *, value AS usrec FROM newest WHERE series = 'USREC')
SELECT panel_id, span_start, span_end, is_open, n_rows
FROM ({sql.runs("readings", "panel_id", sql.IN_RECESSION)})"""


def window_recession_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the recession intervals to shade in each of the four chart windows."""
    return runs.window_recession_spans(read_filled_panel(spark, sf_dir))


WINDOW_RECESSION_SPANS_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, range_label, span_start, span_end, is_open FROM window_spans"""


def last_common_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel's latest row within 5Y where all its buckets are non-null before filling."""
    window_df = filter_trailing_window(
        align_series(read_observations(spark, sf_dir)), "5Y"
    )
    return (
        ladder.get_latest_common_values(window_df)
        .filter("n_complete > 0")
        .drop("series_mask")
    )


LAST_COMMON_VALUES_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, count(*) OVER w AS n_complete, {sql.render_per_series("{column}", RATING_BUCKETS)}
FROM aligned
    JOIN (SELECT panel_id, max(obs_date) AS last_date FROM newest GROUP BY ALL) USING (panel_id)
    JOIN (SELECT panel_id, count(*) AS n FROM held WHERE series IN ({sql.RATING_BUCKETS_LIST}) GROUP BY ALL)
        USING (panel_id)
WHERE obs_date >= last_date - INTERVAL 5 YEAR
    AND list_count([{sql.render_per_series("{column}", RATING_BUCKETS)}]) = n
WINDOW w AS (PARTITION BY panel_id) QUALIFY obs_date = max(obs_date) OVER w"""


def ladder_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each panel's latest spreads widen as ratings fall, and report the first breach."""
    checks_df = ladder.check_ladder(
        get_last_panel_rows(read_observations(spark, sf_dir))
    )
    return checks_df.select(
        "panel_id", "n_buckets", "check_date", "is_ordered", "first_breach"
    )


_LADDER_CHECK_CTE = f"""{sql.OBSERVATIONS_CTE},
checked AS (
    SELECT panel_id, obs_date AS check_date,
        arg_min(series, rung) FILTER (value > worse_value + 0.000001) AS first_breach,
        CASE WHEN count(*) > 1 THEN first_breach IS NULL END AS is_ordered,
        list(printf('%s: %.2f', replace(series, '_OAS', ''), value * 100) ORDER BY rung) AS entries
    FROM rungs GROUP BY panel_id, obs_date HAVING count(*) = count(value)
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY panel_id))"""
LADDER_CHECK_SQL = f"""{_LADDER_CHECK_CTE}
SELECT panel_id, n_buckets, check_date, is_ordered, first_breach
FROM (SELECT panel_id, count_if(series IN ({sql.RATING_BUCKETS_LIST}))::INT AS n_buckets FROM held GROUP BY ALL)
    LEFT JOIN checked USING (panel_id)"""


def ladder_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each panel's caption of latest bucket spreads, with a warning if out of order."""
    return ladder.build_ladder_messages(
        get_last_panel_rows(read_observations(spark, sf_dir))
    )


LADDER_MESSAGES_SQL = f"""{_LADDER_CHECK_CTE}
SELECT panel_id,
    'Latest quality OAS (bps) as of ' || check_date || ': ' || array_to_string(entries, ', ')
        AS caption,
    CASE WHEN NOT is_ordered THEN 'Quality OAS not in typical order at ' || check_date || ': '
        || array_to_string(entries, 'bps, ') || 'bps. Try Update Data and ensure consistent units.'
    END AS warning
FROM checked"""


def _publish_chart_points(
    spark: SparkSession, sf_dir: str, chart: charts.Chart
) -> DataFrame:
    """Publish one chart's points and recession intervals, and return the points."""
    indexed_df = runs.with_positions(read_filled_panel(spark, sf_dir))
    points_df = report.publish_charts(
        Workspace.scratch(spark, "chart"), indexed_df, [chart]
    ).points
    return points_df.select(
        "panel_id", "obs_date", "series", "label", "value", "in_recession"
    )


def ig_hy_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the main chart: IG and HY spreads over five years, in basis points."""
    return _publish_chart_points(spark, sf_dir, charts.MAIN_CHART)


IG_HY_VIEW_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, series, replace(series, '_', ' ') AS label, value * 100 AS value,
    coalesce(usrec > 0.5, false) AS in_recession
FROM window_cells WHERE range_label = '5Y' AND series IN ('IG_OAS', 'HY_OAS')"""


def hy_ig_spread_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the twenty-year HY-IG spread chart, in percent."""
    return _publish_chart_points(spark, sf_dir, charts.SPREAD_CHART).drop(
        "series", "label"
    )


HY_IG_SPREAD_VIEW_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, value, coalesce(usrec > 0.5, false) AS in_recession
FROM window_cells WHERE range_label = '20Y' AND series = 'HY_IG_SPREAD'"""


def quality_ladder_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the twenty-year rating bucket chart, including the IG and HY series."""
    return _publish_chart_points(spark, sf_dir, charts.LADDER_CHART)


QUALITY_LADDER_VIEW_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, obs_date, series, replace(series, '_', ' ') AS label, value,
    coalesce(usrec > 0.5, false) AS in_recession
FROM window_cells WHERE range_label = '20Y' AND series IN ({sql.CREDIT_SPREADS_LIST})
    AND panel_id IN (SELECT panel_id FROM held WHERE series IN ({sql.RATING_BUCKETS_LIST}))"""


def static_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the panels, publish the four charts and summary, and return stats per chart series."""
    workspace = Workspace.scratch(spark, "report")
    get_panel_table(workspace).overwrite(
        build_complete_panel(align_series(read_observations(spark, sf_dir)))
    )
    return charts.summarize_charts(*report.publish_report(workspace).charts)


_SERIES_STATS_CTE = f"""{sql.OBSERVATIONS_CTE},
digests AS (
    SELECT panel_id, range_label, series, count(value) AS n_points,
        min(obs_date) FILTER (value IS NOT NULL) AS first_date, min(value) AS low_value,
        max(value) AS high_value, arg_max(value, obs_date) AS end_value,
        coalesce(any_value(n), 0) AS n_spans
    FROM window_cells LEFT JOIN (
        SELECT panel_id, range_label, count(*) AS n FROM window_spans GROUP BY ALL
    ) USING (panel_id, range_label) GROUP BY ALL)"""
STATIC_REPORT_SQL = f"""{_SERIES_STATS_CTE},
charts(chart, range_label, lines) AS (VALUES
    ('ig_hy_oas_5y', '5Y', ['IG_OAS', 'HY_OAS']), ('ig_hy_oas_20y', '20Y', ['IG_OAS', 'HY_OAS']),
    ('hy_ig_spread_20y', '20Y', ['HY_IG_SPREAD']), ('quality_ladder_20y', '20Y', [{sql.RATING_BUCKETS_LIST}]))
SELECT panel_id, chart, series, n_points, first_date, low_value, high_value, end_value, n_spans
FROM digests JOIN charts USING (range_label) WHERE list_contains(lines, series)"""


def serve_view_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve all view requests in one batch, applying each request's window and unit."""
    return report.serve_requests(
        Workspace.scratch(spark, "views"),
        read_filled_panel(spark, sf_dir),
        read_input(spark, sf_dir, "view_requests"),
    )


SERVE_VIEW_REQUESTS_SQL = f"""{_SERIES_STATS_CTE},
asked AS (
    SELECT DISTINCT request_id, panel_id, coalesce(range_label, '5Y') AS range_label, bucket_names,
        CASE coalesce(unit, 'bps') WHEN 'bps' THEN 100 WHEN 'Percent' THEN 1 END AS factor,
        coalesce(shade_recessions, true) AS shade, coalesce(include_ig_hy, true) AS with_grades
    FROM view_requests)
SELECT request_id, chart, series, n_points, low_value * factor AS low_value,
    high_value * factor AS high_value, end_value * factor AS end_value,
    CASE WHEN shade AND chart <> 'spread' THEN n_spans ELSE 0 END AS n_spans
FROM asked JOIN digests USING (panel_id, range_label),
    (VALUES ('main'), ('spread'), ('ladder')) c(chart)
WHERE factor IS NOT NULL AND CASE
    WHEN series = 'HY_IG_SPREAD' THEN chart = 'spread'
    WHEN series IN ({sql.RATING_BUCKETS_LIST})
        THEN chart = 'ladder' OR chart = 'main' AND list_contains(bucket_names, series)
    WHEN series IN ('IG_OAS', 'HY_OAS') THEN chart = 'main' OR chart = 'ladder' AND with_grades
        AND panel_id IN (SELECT panel_id FROM held WHERE series IN ({sql.RATING_BUCKETS_LIST})) END"""


def asof_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values of each request's panel series as of the request date."""
    aligned_df = align_series(read_observations(spark, sf_dir))
    return requests.get_values_as_of(
        read_input(spark, sf_dir, "view_requests"), aligned_df
    )


ASOF_LOOKUP_SQL = f"""{sql.OBSERVATIONS_CTE},
asked AS (
    SELECT DISTINCT request_id, panel_id, series, requested_at::DATE AS asked_on
    FROM view_requests JOIN held USING (panel_id))
SELECT request_id, a.series, value, obs_date AS value_date, (asked_on - obs_date)::INT AS age_days
FROM asked a ASOF LEFT JOIN quotes q
    ON a.panel_id = q.panel_id AND a.series = q.series AND asked_on >= obs_date"""
