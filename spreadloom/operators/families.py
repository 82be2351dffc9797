"""Pairwise correlations and comovement groups for the panels in a family.

Each family is hash-partitioned into blocks of about ``BLOCK_PANELS`` panels, and each pair of
blocks forms a *tile*. A task computes the correlation matrix of one tile at a time, which
distributes large families across the cluster and avoids shuffling a row per panel pair and month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from spreadloom.functions.numbers import EPSILON, snap_to_zero
from spreadloom.operators.components import find_connected_components
from spreadloom.operators.joins import salted_join
from spreadloom.operators.panel import pack_series
from spreadloom.shared import materialize

BLOCK_PANELS = 256
MIN_COMMON_MONTHS = 12
LINK_CORRELATION = 0.6

# Below this fraction of the sum of squares, the scatter loses too much precision to cancellation.
_MIN_SCATTER = 1e-3
_PAIR_BATCH_SIZE = 4096


def get_family_members(moves: DataFrame, panels: DataFrame) -> DataFrame:
    """Return one row per known panel with monthly moves: its ``family_id`` and moves as arrays."""
    indexed_moves = moves.withColumn("month", unix_date("month_start"))
    packed = pack_series(indexed_moves, "month", "move", ["panel_id"])
    return materialize(packed.join(panels.select("panel_id", "family_id"), "panel_id"))


def compute_correlations(
    members: DataFrame, block_panels: int = BLOCK_PANELS
) -> DataFrame:
    """Compute the correlation of each pair of panels in a family with enough overlapping months."""

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["panel_id"].to_numpy()
        left_idx, right_idx, n_months, correlation = _tile_correlations(tile)
        return pd.DataFrame(
            {
                "panel_a": np.minimum(ids[left_idx], ids[right_idx]),
                "panel_b": np.maximum(ids[left_idx], ids[right_idx]),
                "family_id": tile["family_id"].iloc[0],
                "n_months": n_months,
                "correlation": correlation,
            }
        )

    schema = "panel_a bigint, panel_b bigint, family_id bigint, n_months bigint, correlation double"
    pairs = _group_by_tile(members, block_panels).applyInPandas(correlate_tile, schema)
    return pairs.withColumn("correlation", snap_to_zero(col("correlation")))


def find_comovement_groups(
    members: DataFrame,
    threshold: float = LINK_CORRELATION,
    block_panels: int = BLOCK_PANELS,
) -> DataFrame:
    """Group panels into connected components, using correlations above ``threshold`` as edges.

    Edges are never shuffled. Each tile emits one row per panel with its local degree and the
    smallest panel id in its local component, which preserves the connectivity of the full graph.
    """

    def find_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        left_idx, right_idx, _, correlation = _tile_correlations(tile)
        is_edge = correlation > threshold
        src = np.concatenate([left_idx[is_edge], right_idx[is_edge]])
        dst = np.concatenate([right_idx[is_edge], left_idx[is_edge]])
        component_ids = tile["panel_id"].to_numpy().copy()
        while (component_ids[src] != component_ids[dst]).any():
            np.minimum.at(component_ids, src, component_ids[dst])
        n_links = np.bincount(src, minlength=len(tile))
        return pd.DataFrame(
            {"node": tile["panel_id"], "parent": component_ids, "n_links": n_links}
        )

    schema = "node bigint, parent bigint, n_links bigint"
    local_components = materialize(
        _group_by_tile(members, block_panels).applyInPandas(
            find_local_components, schema
        )
    )
    degrees = local_components.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    grouped = (
        members.select(col("panel_id").alias("node"))
        .join(degrees, "node", "left")
        .join(
            find_connected_components(local_components.where("node != parent")),
            "node",
            "left",
        )
        .selectExpr("node AS panel_id", "nvl(parent, node) AS group_id", "n_links")
        .fillna({"n_links": 0})
    )
    group_sizes = grouped.groupBy("group_id").agg(count("*").alias("group_size"))
    with_sizes = salted_join(grouped, group_sizes, ["group_id"], "panel_id")
    return with_sizes.select("panel_id", "group_id", "group_size", "n_links")


def _group_by_tile(members: DataFrame, block_panels: int) -> GroupedData:
    """Replicate each panel of a multi-panel family to its block's tiles, and group by tile."""
    with_family = members.where(col("family_id").isNotNull())
    family_sizes = with_family.groupBy("family_id").count().where(col("count") > 1)
    n_blocks = ceil(col("count") / block_panels)
    return (
        salted_join(with_family, family_sizes, ["family_id"], "panel_id")
        .withColumn("block", pmod(xxhash64("panel_id"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("family_id", "low", "high")
    )


def _tile_correlations(tile: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Return row indices, overlap counts and correlations for the tile's pairs with enough months.

    Matrix products give each pair's sums over its overlapping months. Each panel's moves are
    centered first so that a trend causes no loss of precision. Pairs whose variance still suffers
    from catastrophic cancellation are recomputed directly from their overlapping months.
    """
    months, col_idx = np.unique(
        np.concatenate(list(tile["dates"])), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(tile)), [len(dates) for dates in tile["dates"]])
    moves, mask = np.zeros((2, len(tile), len(months)))
    centered = [values - np.median(values) for values in tile["values"]]
    moves[row_idx, col_idx], mask[row_idx, col_idx] = np.concatenate(centered), 1

    overlap = mask @ mask.T
    sums = moves @ mask.T
    sum_squares = moves**2 @ mask.T
    blocks = tile["block"].to_numpy()
    is_tile_pair = (
        np.add.outer(blocks, blocks) == tile["low"].iloc[0] + tile["high"].iloc[0]
    )
    a, b = np.nonzero(np.triu(is_tile_pair & (overlap >= MIN_COMMON_MONTHS), 1))
    scatter = sum_squares - sums**2 / np.maximum(overlap, 1)
    scatter[
        scatter <= np.maximum(_MIN_SCATTER * sum_squares, overlap * EPSILON**2)
    ] = np.nan
    cross_products = (moves @ moves.T)[a, b] - sums[a, b] * sums[b, a] / overlap[a, b]
    correlation = cross_products / np.sqrt(scatter[a, b] * scatter[b, a])
    unstable_pairs = np.flatnonzero(
        np.isnan(correlation) & (sum_squares[a, b] * sum_squares[b, a] > 0)
    )
    for batch in np.array_split(
        unstable_pairs, len(unstable_pairs) // _PAIR_BATCH_SIZE + 1
    ):
        left_idx, right_idx = a[batch], b[batch]
        correlation[batch] = _rowwise_correlation(
            moves[left_idx], moves[right_idx], mask[left_idx] * mask[right_idx]
        )
    return a, b, overlap[a, b].astype(np.int64), correlation.clip(-1, 1)


def _rowwise_correlation(
    left: np.ndarray, right: np.ndarray, overlap_mask: np.ndarray
) -> np.ndarray:
    """Correlate paired rows over their overlapping months; NaN if either is constant over them."""
    weights = overlap_mask / overlap_mask.sum(axis=1, keepdims=True)
    left, right = (x - (x * weights).sum(axis=1, keepdims=True) for x in (left, right))
    std_devs = np.sqrt([(x**2 * weights).sum(axis=1) for x in (left, right)])
    std_devs[std_devs <= EPSILON] = np.nan
    return (left * right * weights).sum(axis=1) / std_devs.prod(axis=0)
