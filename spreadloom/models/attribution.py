"""Least-squares attribution of monthly moves to market, sector and idiosyncratic components.

The fit needs only the count and sum of the moves in each (market, sector) cell, so the task for
each month holds one row per cell regardless of the number of panels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spreadloom.functions.numbers import snap_to_zero
from spreadloom.functions.panel import SERIES_KEYS
from spreadloom.operators.joins import lookup_join
from spreadloom.operators.markets import clean_sector, with_market
from spreadloom.shared import materialize

_CELL_KEYS = ["series", "month_start", "market", "sector"]
_EFFECTS_SCHEMA = (
    "series string, month_start date, market string, sector string, market_part double, "
    "sector_part double"
)
_ATTRIBUTION_COLUMNS = ("move", "market_part", "sector_part", "own_part")
# Eigenvalues lie in [0, 1]; below this tolerance, sector and market effects are not identifiable.
_RANK_TOLERANCE = 1e-12


def attribute_moves(moves: DataFrame, panels: DataFrame) -> DataFrame:
    """Decompose each ``move`` into ``market_part``, ``sector_part`` and the residual ``own_part``.

    For each series and month, the model fits one effect per market and one per sector, with sector
    effects shared across markets. Confounded effects are attributed to the market, so a single
    panel's move is entirely ``market_part``. Residuals sum to zero within every market and sector.
    Null moves and unknown panels are dropped.
    """
    enriched_moves = materialize(
        with_market(moves.filter("move IS NOT NULL"), panels, clean_sector())
    )
    cells = enriched_moves.groupBy(*_CELL_KEYS).agg(
        count("*").alias("n"), F.sum("move").alias("total")
    )
    by_month = cells.groupBy("series", "month_start")
    effects = by_month.applyInArrow(
        lambda month_cells: _fit_effects(month_cells), _EFFECTS_SCHEMA
    )
    residual = col("move") - col("market_part") - col("sector_part")
    attributed = lookup_join(
        enriched_moves, effects, _CELL_KEYS, "panel_id"
    ).withColumn("own_part", residual)
    return attributed.select(
        *SERIES_KEYS,
        "month_start",
        *[snap_to_zero(col(c)).alias(c) for c in _ATTRIBUTION_COLUMNS],
    )


def _fit_effects(cells: pa.Table) -> pa.Table:
    """Demean by market, then solve for the minimum-norm sector effects that fit the residuals."""
    market_idx, sector_idx = (
        cells[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("market", "sector")
    )
    counts, totals = np.zeros((2, market_idx.max() + 1, sector_idx.max() + 1))
    counts[market_idx, sector_idx], totals[market_idx, sector_idx] = (
        cells["n"],
        cells["total"],
    )
    market_means = totals.sum(1) / counts.sum(1)
    sector_shares = counts / counts.sum(1, keepdims=True)

    # Scale each effect by sqrt(panel count) so the norm is minimized over panels, not sectors.
    scale = np.sqrt(counts.sum(0))
    normal_matrix = np.eye(len(scale)) - counts.T @ sector_shares / np.outer(
        scale, scale
    )
    residuals = (totals.sum(0) - market_means @ counts) / scale
    eigvals, eigvecs = np.linalg.eigh(normal_matrix)
    eigvals, eigvecs = (
        eigvals[eigvals > _RANK_TOLERANCE],
        eigvecs[:, eigvals > _RANK_TOLERANCE],
    )
    sector_effects = eigvecs @ (residuals @ eigvecs / eigvals) / scale
    market_effects = market_means - sector_shares @ sector_effects
    effect_columns = {
        "market_part": market_effects[market_idx],
        "sector_part": sector_effects[sector_idx],
    }
    return pa.table({name: cells[name] for name in _CELL_KEYS} | effect_columns)
