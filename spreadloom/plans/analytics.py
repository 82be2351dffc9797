"""Time series analytics queries over each panel's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.operators import ladder, metrics, recursive, rolling, runs
from spreadloom.operators.panel import (
    align_series,
    build_complete_panel,
    quotes,
    clean_series_rows,
)
from spreadloom.operators.quality import replace_spikes
from spreadloom.operators.resample import compute_monthly_closes
from spreadloom.plans import sql
from spreadloom.plans.common import read_filled_panel, read_observations
from spreadloom.series import CREDIT_SPREADS, GRADES


def calendar_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute z-scores of the headline metrics over a window of 90 calendar days, not 90 rows."""
    return metrics.compute_calendar_zscores(read_filled_panel(spark, sf_dir))


CALENDAR_ZSCORE_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, metric, obs_date, value, count(value) OVER w AS n_values,
    {sql.zscore("value", "w")} AS z
FROM metrics WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY panel_id, metric ORDER BY obs_date RANGE INTERVAL 89 DAY PRECEDING)"""


def zscore_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find episodes in which a headline metric's absolute rolling z-score stayed above 2."""
    return runs.zscore_episodes(
        build_complete_panel(align_series(read_observations(spark, sf_dir)))
    )


_ZSCORE_SIDE_SQL = (
    "CASE WHEN z > 2.000001 THEN 'high' WHEN z < -2.000001 THEN 'low' END"
)
ZSCORE_EPISODES_SQL = f"""{sql.OBSERVATIONS_CTE},
scores AS (
    SELECT *, {sql.zscore("value", "w")} AS z FROM metrics
    WINDOW w AS (PARTITION BY panel_id, metric ORDER BY obs_date ROWS 89 PRECEDING))
SELECT panel_id, metric, span_start AS first_date, last_date, state AS side, n_rows, peak_z, is_open
FROM ({sql.runs("scores", "panel_id, metric", _ZSCORE_SIDE_SQL, "arg_max(z, abs(z)) AS peak_z")})"""


def curve_inversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each yield curve inversion and its lead time to the next recession."""
    return runs.curve_inversions(read_filled_panel(spark, sf_dir))


CURVE_INVERSIONS_SQL = f"""{sql.OBSERVATIONS_CTE},
inversions AS (
    {sql.runs("spreads", "panel_id", "nullif(dgs10 < dgs2, false)", "min(twos_tens) AS deepest")}),
recessions AS ({sql.runs("spreads", "panel_id", sql.IN_RECESSION)})
SELECT i.panel_id, i.span_start, i.span_end, i.is_open, deepest, r.span_start AS next_recession,
    (r.span_start - i.span_start)::INT AS lead_days
FROM inversions i ASOF LEFT JOIN recessions r
    ON i.panel_id = r.panel_id AND i.span_start <= r.span_start"""


def ladder_breach_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods in which a rating bucket's spread exceeded that of the next lower rating."""
    return ladder.find_breach_episodes(read_filled_panel(spark, sf_dir))


_BREACHES_SQL = sql.runs(
    "rungs",
    "panel_id, series, worse_bucket",
    "nullif(value > worse_value + 0.000001, false)",
    "max(value - worse_value) AS worst_gap",
)
LADDER_BREACH_EPISODES_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, series AS better_bucket, span_start AS first_date, worse_bucket, last_date, n_rows,
    worst_gap, is_open
FROM ({_BREACHES_SQL})"""


def recession_spread_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each headline metric's statistics per recession, along with its non-recession mean."""
    return runs.compute_recession_stats(read_filled_panel(spark, sf_dir))


RECESSION_SPREAD_STATS_SQL = f"""{sql.OBSERVATIONS_CTE},
recessions AS ({sql.runs("spreads", "panel_id", sql.IN_RECESSION)}),
calm AS (
    SELECT panel_id, metric, avg(value) FILTER (usrec <= 0.5) AS level FROM metrics GROUP BY ALL),
inside AS (
    SELECT *, max(value) OVER (PARTITION BY panel_id, metric, span_start) AS peak
    FROM metrics JOIN recessions USING (panel_id)
    WHERE obs_date BETWEEN span_start AND last_date AND value IS NOT NULL)
SELECT panel_id, metric, span_start, count(*) AS n_values, arg_min(value, obs_date) AS entry_value,
    {sql.snap_to_zero("avg(value)")} AS mean_value, peak AS peak_value,
    min(obs_date) FILTER (peak - value <= 1e-9) AS peak_date, {sql.snap_to_zero("level")} AS calm_mean
FROM inside JOIN calm USING (panel_id, metric) GROUP BY ALL"""


def rolling_year_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each headline metric's rolling one-year high and low, and its position in that range."""
    return metrics.compute_year_ranges(read_filled_panel(spark, sf_dir))


ROLLING_YEAR_RANGE_SQL = f"""{sql.OBSERVATIONS_CTE}
SELECT panel_id, metric, obs_date, value, max(value) OVER w AS high_1y, min(value) OVER w AS low_1y,
    CASE WHEN high_1y - low_1y > 1e-9
        THEN {sql.snap_to_zero("value - low_1y")} / (high_1y - low_1y) END AS range_position
FROM metrics WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY panel_id, metric ORDER BY obs_date RANGE INTERVAL 1 YEAR PRECEDING)"""


def current_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each headline metric's current percentile rank over the last 1, 3, 5 and 20 years."""
    return metrics.compute_current_percentiles(read_filled_panel(spark, sf_dir))


CURRENT_PERCENTILE_SQL = f"""{sql.OBSERVATIONS_CTE},
latest AS (
    SELECT panel_id, metric AS series, value AS current_value FROM metrics
    WHERE obs_date = as_of_date AND value IS NOT NULL)
SELECT panel_id, series AS metric, range_label, current_value, count(value) AS n_values,
    count(*) FILTER (value <= current_value + 1e-9) / count(value) AS percentile,
    {sql.snap_to_zero("median(value)")} AS median_value
FROM window_cells JOIN latest USING (panel_id, series) GROUP BY ALL"""


def max_widening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each credit spread's largest trough-to-peak widening and its recovery date."""
    return metrics.find_max_widenings(
        quotes(read_observations(spark, sf_dir), CREDIT_SPREADS)
    )


MAX_WIDENING_SQL = f"""{sql.OBSERVATIONS_CTE},
rises AS (
    SELECT panel_id, series, obs_date AS peak_date, min(value) OVER w AS low,
        value - low AS widening
    FROM quotes WHERE series IN ({sql.CREDIT_SPREADS_LIST})
    WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
worst AS (
    FROM rises WHERE widening > 0
    QUALIFY row_number() OVER (PARTITION BY panel_id, series ORDER BY widening DESC, peak_date) = 1)
SELECT panel_id, series, widening,
    max(obs_date) FILTER (obs_date < peak_date AND value = low) AS trough_date, peak_date,
    min(obs_date) FILTER (obs_date > peak_date AND value <= low) AS recovery_date
FROM worst JOIN quotes USING (panel_id, series) GROUP BY ALL"""


def widening_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and backtest the 99% value at risk (VaR) of IG and HY spread widening."""
    observations = read_observations(spark, sf_dir)
    despiked_quotes = replace_spikes(quotes(observations, GRADES))
    return metrics.compute_widening_var(
        clean_series_rows(observations, GRADES), despiked_quotes
    )


WIDENING_AT_RISK_SQL = f"""{sql.SPIKE_FLAGS_CTE},
steps AS (
    SELECT *, value - lag(value) OVER (PARTITION BY panel_id, series ORDER BY obs_date) AS step
    FROM mended WHERE series IN ('IG_OAS', 'HY_OAS') QUALIFY step IS NOT NULL),
bounds AS (
    SELECT *, CASE WHEN count(*) OVER w = 99 THEN max(step) OVER w END AS bound
    FROM steps WINDOW w AS (PARTITION BY panel_id, series ORDER BY obs_date ROWS 98 PRECEDING)),
tested AS (
    SELECT panel_id, series, count(step) AS n_moves, arg_max(bound, obs_date) AS value_at_risk,
        count(known) AS n_tested, count(*) FILTER (step > known + 1e-9) AS n_breaches
    FROM held LEFT JOIN (
        SELECT *, lag(bound) OVER (PARTITION BY panel_id, series ORDER BY obs_date) AS known
        FROM bounds) USING (panel_id, series)
    WHERE series IN ('IG_OAS', 'HY_OAS') GROUP BY ALL)
SELECT *, 2 * (
    n_breaches * ln(greatest(n_breaches, 1) / nullif(n_tested, 0) / 0.01)
    + (n_tested - n_breaches) * ln(greatest(n_tested - n_breaches, 1) / n_tested / 0.99)) AS kupiec
FROM tested"""


def rolling_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 90-row rolling correlation and beta of HY spread changes against IG changes."""
    return rolling.compute_move_correlation(
        read_filled_panel(spark, sf_dir), "hy_oas", "ig_oas"
    )


ROLLING_CORRELATION_SQL = f"""{sql.OBSERVATIONS_CTE},
steps AS (
    SELECT panel_id, obs_date, ig_oas - lag(ig_oas) OVER w AS ig, hy_oas - lag(hy_oas) OVER w AS hy,
        if(hy IS NULL, NULL, ig) AS x, if(ig IS NULL, NULL, hy) AS y
    FROM filled WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date))
SELECT panel_id, obs_date, count(x) OVER w AS n_pairs,
    CASE WHEN least(stddev_pop(x) OVER w, stddev_pop(y) OVER w) >= 1e-9
        THEN {sql.snap_to_zero("corr(y, x) OVER w")} END AS correlation,
    CASE WHEN stddev_pop(x) OVER w >= 1e-9 THEN {sql.snap_to_zero("regr_slope(y, x) OVER w")} END AS beta
FROM steps WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date ROWS 89 PRECEDING)
QUALIFY n_pairs >= 30"""


def ewma_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the EWMA level and volatility of IG and HY spreads, which react quickly to changes."""
    return recursive.compute_ewma(quotes(read_observations(spark, sf_dir), GRADES))


def clipped_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each credit spread's baseline by sigma clipping until no outliers remain."""
    return recursive.compute_clipped_baselines(
        quotes(read_observations(spark, sf_dir), CREDIT_SPREADS)
    )


CLIPPED_BASELINE_SQL = f"""{sql.OBSERVATIONS_CTE},
passes AS (
    SELECT panel_id, series, count(*) AS n_values, 0 AS n_rounds, list(value) AS kept
    FROM quotes WHERE series IN ({sql.CREDIT_SPREADS_LIST}) GROUP BY ALL
    UNION ALL
    SELECT panel_id, series, n_values, n_rounds + 1,
        list_filter(kept, lambda v: abs(v - mean) <= 3 * deviation + 1e-9) AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE len(fewer) < len(kept))
SELECT panel_id, series, n_values, len(kept) AS n_kept, n_rounds,
    {sql.snap_to_zero("list_avg(kept)")} AS baseline, {sql.snap_to_zero("list_stddev_pop(kept)")} AS deviation
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY panel_id, series)"""


def spread_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each panel's monthly high-yield closes at change points in their level."""
    closes = compute_monthly_closes(read_observations(spark, sf_dir), ["HY_OAS"])
    return recursive.detect_change_points(closes).drop("series")
