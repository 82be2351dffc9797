"""Queries that fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.models import clusters, factors, forecasts, regimes
from spreadloom.operators.neighbors import build_year_profiles
from spreadloom.operators.panel import align_series
from spreadloom.operators.resample import compute_monthly_closes, compute_monthly_moves
from spreadloom.plans import sql
from spreadloom.plans.common import read_filled_panel, read_observations
from spreadloom.series import GRADES, RATING_BUCKETS
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace


def mean_reversion_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an AR(1) model per panel and grade to estimate the spread's long-run level and half-life."""
    return factors.fit_mean_reversion(
        compute_monthly_closes(read_observations(spark, sf_dir), GRADES)
    )


MEAN_REVERSION_FIT_SQL = f"""{sql.OBSERVATIONS_CTE},
fits AS (
    SELECT panel_id, series, count(*) AS n_pairs, regr_slope(close_value, previous_close) AS b,
        regr_intercept(close_value, previous_close) AS a
    FROM moves WHERE series IN ('IG_OAS', 'HY_OAS') GROUP BY ALL
    HAVING n_pairs >= 12 AND min(previous_close) < max(previous_close))
SELECT panel_id, series, n_pairs, {sql.snap_to_zero("b")} AS slope, {sql.snap_to_zero("a")} AS intercept,
    CASE WHEN b > 0.000001 AND b < 0.999999 THEN {sql.snap_to_zero("a / (1 - b)")} END AS long_run_level,
    CASE WHEN b > 0.000001 AND b < 0.999999 THEN ln(0.5) / ln(b) END AS half_life_months
FROM fits"""


def ladder_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the principal components of monthly moves across rating buckets in each market."""
    monthly_moves = compute_monthly_moves(
        read_observations(spark, sf_dir), RATING_BUCKETS
    )
    return factors.ladder_factors(monthly_moves, read_input(spark, sf_dir, "panels"))


def recession_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the one-year-ahead recession probability from the curve slope and credit spreads."""
    workspace = Workspace.scratch(spark, "recession")
    return forecasts.recession_probability(workspace, read_filled_panel(spark, sf_dir))


def baa_nowcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nowcast the monthly Baa yield from higher-frequency series instead of forward-filling it."""
    workspace = Workspace.scratch(spark, "nowcast")
    return forecasts.baa_nowcast(
        workspace, align_series(read_observations(spark, sf_dir))
    )


def spread_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each panel's high-yield spread one month ahead, with an 80% prediction interval."""
    monthly_closes = compute_monthly_closes(
        read_observations(spark, sf_dir), ["HY_OAS"]
    )
    return forecasts.spread_forecast(
        Workspace.scratch(spark, "forecast"), monthly_closes
    )


def panel_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster panels into five peer groups by their spread profile over the last year."""
    profiles = build_year_profiles(read_observations(spark, sf_dir))
    return clusters.cluster_panels(Workspace.scratch(spark, "clusters"), profiles)


def hidden_stress_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each panel's months as calm or stressed without using a recession indicator.

    Stressed periods are also saved as intervals for shading charts that have no indicator.
    """
    workspace = Workspace.scratch(spark, "regimes")
    stress = regimes.compute_monthly_stress(
        compute_monthly_closes(read_observations(spark, sf_dir), GRADES)
    )
    monthly_regimes = workspace.table("stress_months").overwrite(
        regimes.fit_stress_regimes(workspace, stress)
    )
    workspace.table("stress_spans").overwrite(
        regimes.find_stress_spans(monthly_regimes)
    )
    return monthly_regimes
