"""Cross-panel comparison queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.models.attribution import attribute_moves
from spreadloom.operators import families, markets, neighbors, scenarios, sketches
from spreadloom.operators.panel import align_series, quotes
from spreadloom.operators.resample import compute_monthly_moves
from spreadloom.plans import sql
from spreadloom.plans.common import read_filled_panel, read_observations
from spreadloom.series import CREDIT_SPREADS, GRADES, RATE_SERIES
from spreadloom.sources.inputs import read_input


def _read_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "panels")


def _load_family_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    monthly_moves = compute_monthly_moves(read_observations(spark, sf_dir), ["IG_OAS"])
    return families.get_family_members(monthly_moves, _read_panels(spark, sf_dir))


def zscore_forward_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize 90-day forward HY-IG spread changes by z-score band to assess mean reversion."""
    return markets.compute_forward_changes(read_filled_panel(spark, sf_dir))


ZSCORE_FORWARD_CHANGES_SQL = f"""{sql.OBSERVATIONS_CTE},
cases AS (
    SELECT s.panel_id, later.hy_ig_spread - s.hy_ig_spread AS change,
        greatest(-3, least(2, floor(hy_ig_spread_z90 + 0.000001)))::INT AS band
    FROM scored s ASOF JOIN dated later
        ON s.panel_id = later.panel_id AND s.obs_date + 90 >= later.obs_date
    WHERE hy_ig_spread_z90 IS NOT NULL AND s.obs_date + 90 <= as_of_date)
SELECT band, count(*) AS n_cases, count(DISTINCT panel_id) AS n_panels, avg(change) AS mean_change,
    count(*) FILTER (change > 1e-9) / count(*) AS share_widened
FROM cases GROUP BY band"""


def top_wideners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten panels per market and grade whose spreads widened most in the last month."""
    return markets.top_wideners(
        read_observations(spark, sf_dir), _read_panels(spark, sf_dir)
    )


TOP_WIDENERS_SQL = f"""{sql.OBSERVATIONS_CTE},
changes AS (
    SELECT market, series, panel_id,
        arg_max(value, obs_date) FILTER (obs_date <= end_day - INTERVAL 1 MONTH) AS start_value,
        arg_max(value, obs_date) FILTER (obs_date <= end_day) AS end_value,
        end_value - start_value AS change
    FROM quotes JOIN panels USING (panel_id),
        (SELECT max(snapshot_date) AS end_day FROM observations)
    WHERE series IN ('IG_OAS', 'HY_OAS') GROUP BY market, series, panel_id)
SELECT market, series,
    (row_number() OVER (PARTITION BY market, series ORDER BY change DESC, panel_id))::INT AS place,
    panel_id, start_value, end_value, change
FROM changes WHERE change IS NOT NULL QUALIFY place <= 10"""


def market_sector_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up current spreads to sector, market and grand total levels, with exact medians."""
    latest_quotes = markets.get_latest_quotes(read_observations(spark, sf_dir), GRADES)
    return markets.roll_up_sectors(latest_quotes, _read_panels(spark, sf_dir))


MARKET_SECTOR_ROLLUP_SQL = f"""{sql.OBSERVATIONS_CTE},
latest AS (
    SELECT panel_id, series, arg_max(value, obs_date) AS value, market AS m,
        coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown') AS s
    FROM quotes JOIN panels USING (panel_id) WHERE series IN ('IG_OAS', 'HY_OAS') GROUP BY ALL)
SELECT CASE grouping(m, s) WHEN 0 THEN 'sector' WHEN 1 THEN 'market' ELSE 'total' END AS grain,
    coalesce(m, '(all)') AS market, coalesce(s, '(all)') AS sector, series, count(*) AS n_panels,
    avg(value) AS mean_value, median(value) AS median_value, min(value) AS low_value,
    max(value) AS high_value
FROM latest GROUP BY series, ROLLUP (m, s)"""


def stress_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly share of each market's panels with an HY-IG spread z-score above 2."""
    return markets.stress_breadth(
        read_filled_panel(spark, sf_dir), _read_panels(spark, sf_dir)
    )


STRESS_BREADTH_SQL = f"""{sql.OBSERVATIONS_CTE},
month_ends AS (
    SELECT panel_id, date_trunc('month', obs_date)::DATE AS month_start,
        arg_max_null(hy_ig_spread_z90, obs_date) AS z
    FROM scored GROUP BY ALL)
SELECT market, month_start, count(*) AS n_panels, count(*) FILTER (z > 2.000001) AS n_stressed,
    n_stressed / n_panels AS share_stressed, avg(z) AS mean_z
FROM month_ends JOIN panels USING (panel_id) WHERE z IS NOT NULL GROUP BY market, month_start"""


def market_spread_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a monthly spread index per market and grade for benchmarking panels."""
    grade_quotes = quotes(read_observations(spark, sf_dir), GRADES)
    return markets.build_spread_index(grade_quotes, _read_panels(spark, sf_dir))


_MARKET_INDEX_CTE = f"""{sql.SPIKE_FLAGS_CTE},
sound_closes AS (
    SELECT panel_id, series, date_trunc('month', obs_date)::DATE AS month_start,
        ln(arg_max(value, obs_date)) AS level
    FROM mended WHERE series IN ('IG_OAS', 'HY_OAS') AND value > 0 GROUP BY ALL),
log_moves AS (
    SELECT *, level - lag(level) OVER (PARTITION BY panel_id, series ORDER BY month_start) AS step
    FROM sound_closes JOIN panels USING (panel_id)),
months AS (
    SELECT market, series, month_start, count(step) AS n_panels,
        coalesce(median(step), 0) AS median_move
    FROM log_moves GROUP BY ALL),
indexed AS (
    SELECT *, 100 * product(exp(median_move)) OVER w AS index_value
    FROM months WINDOW w AS (PARTITION BY market, series ORDER BY month_start))"""
MARKET_SPREAD_INDEX_SQL = f"{_MARKET_INDEX_CTE} FROM indexed"
LOG_MOVES_SQL = f"{_MARKET_INDEX_CTE} FROM log_moves WHERE step IS NOT NULL"


def recession_stress_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each panel's spreads under its market's historical recession scenarios."""
    return scenarios.run_stress_test(
        read_observations(spark, sf_dir), _read_panels(spark, sf_dir)
    )


RECESSION_STRESS_TEST_SQL = f"""{_MARKET_INDEX_CTE},
votes AS (
    SELECT panel_id, market, date_trunc('month', obs_date)::DATE AS month_start,
        arg_max(value, obs_date) > 0.5 AS is_on
    FROM quotes JOIN panels USING (panel_id) WHERE series = 'USREC' GROUP BY ALL),
slumps AS (SELECT market, month_start FROM votes GROUP BY ALL HAVING avg(is_on::INT) > 0.5),
onsets AS (
    SELECT market, month_start AS first_month FROM slumps
    EXCEPT SELECT market, (month_start + INTERVAL 1 MONTH)::DATE FROM slumps),
scenarios AS (
    SELECT s.market, first_month, max(month_start) AS last_month
    FROM slumps s ASOF JOIN onsets o ON s.market = o.market AND month_start >= first_month
    GROUP BY ALL),
shocks AS (
    SELECT market, series, first_month, last_month,
        max(index_value) FILTER (month_start BETWEEN first_month AND last_month)
        / min(index_value) FILTER (date_diff('month', month_start, first_month) BETWEEN 1 AND 12)
            AS shock_factor
    FROM scenarios JOIN indexed USING (market) GROUP BY market, series, first_month, last_month),
latest AS (
    SELECT panel_id, series, market, arg_max(value, obs_date) AS current_value
    FROM quotes JOIN panels USING (panel_id) GROUP BY ALL)
SELECT panel_id, series, first_month, last_month, market, shock_factor, current_value,
    current_value * shock_factor AS stressed_value
FROM latest JOIN shocks USING (market, series) WHERE shock_factor IS NOT NULL"""


def spread_move_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each panel's monthly spread moves into market, sector and idiosyncratic components."""
    log_moves = markets.compute_log_moves(
        quotes(read_observations(spark, sf_dir), GRADES)
    )
    return attribute_moves(log_moves, _read_panels(spark, sf_dir))


def family_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly investment-grade moves within each family."""
    return families.compute_correlations(_load_family_members(spark, sf_dir))


_CORRELATIONS_CTE = f"""{sql.OBSERVATIONS_CTE},
members AS (FROM moves JOIN panels USING (panel_id) WHERE series = 'IG_OAS'),
correlations AS (
    SELECT a.panel_id AS panel_a, b.panel_id AS panel_b, family_id, count(*) AS n_months,
        CASE WHEN least(stddev_pop(a.step), stddev_pop(b.step)) > 1e-9
            THEN {sql.snap_to_zero("corr(a.step, b.step)")} END AS correlation
    FROM members a JOIN members b USING (family_id, month_start)
    WHERE a.panel_id < b.panel_id GROUP BY ALL HAVING n_months >= 12)"""
FAMILY_CORRELATIONS_SQL = f"{_CORRELATIONS_CTE} FROM correlations"


def comovement_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group co-moving panels by the connected components of each family's correlation graph."""
    return families.find_comovement_groups(_load_family_members(spark, sf_dir))


COMOVEMENT_GROUPS_SQL = f"""{_CORRELATIONS_CTE},
links AS (
    SELECT unnest([panel_a, panel_b]) AS here, unnest([panel_b, panel_a]) AS there
    FROM correlations WHERE correlation > 0.6),
reach AS (
    SELECT panel_id, panel_id AS here FROM members
    UNION SELECT panel_id, there FROM reach JOIN links USING (here))
SELECT panel_id, min(here) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.here = panel_id) AS n_links
FROM reach GROUP BY panel_id"""


def approx_spread_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of every rate series by market and year."""
    rates = align_series(read_observations(spark, sf_dir), RATE_SERIES)
    return sketches.estimate_yearly_quantiles(rates, _read_panels(spark, sf_dir))


def approx_market_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the percentile rank of each panel's current spreads in its market's full history."""
    aligned = align_series(read_observations(spark, sf_dir), CREDIT_SPREADS)
    return sketches.estimate_market_percentiles(aligned, _read_panels(spark, sf_dir))


def approx_store_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct panel and observation counts across all snapshots by series and year."""
    return sketches.estimate_store_coverage(read_observations(spark, sf_dir))


def approx_similar_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each panel's five approximate nearest neighbours across markets by last-year profile."""
    return neighbors.find_nearest_panels(
        neighbors.build_year_profiles(read_observations(spark, sf_dir))
    )
