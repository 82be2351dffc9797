"""Approximate nearest-neighbour search for panels with similar spread histories.

Profiles are standardized so that high correlation corresponds to small Euclidean distance. To avoid
an all-pairs comparison, they are sorted along several randomly rotated and shifted Z-order curves
(Liao, Lopez and Leutenegger, 2001), and exact similarities are computed within fixed-size blocks on
each curve. Blocks are split by row position, so clusters of similar or identical profiles do not
cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    months_between,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from spreadloom.functions.dates import month_start
from spreadloom.operators.markets import last_fetch_day
from spreadloom.operators.resample import compute_monthly_closes
from spreadloom.shared import materialize

PROFILE_MONTHS = 12
NUM_CURVES = 16
BLOCK_PROFILES = 1024

_BITS_PER_MONTH = 16
_PROFILES_PER_TASK = 100_000


def build_year_profiles(observations: DataFrame, series: str = "IG_OAS") -> DataFrame:
    """Build a vector of each panel's monthly closes for the twelve months before the last fetch.

    Vectors are standardized to zero mean and unit variance. Panels with a missing month or zero
    variance are excluded.
    """
    age_months = months_between(
        month_start(last_fetch_day(observations)), "month_start"
    )
    close = col("close_value")
    standardized = transform(
        "months.close_value", lambda c: (c - col("mean")) / col("deviation")
    )
    return materialize(
        compute_monthly_closes(observations, [series])
        .withColumn("age", age_months)
        .where(col("age").between(1, PROFILE_MONTHS))
        .groupBy("panel_id")
        .agg(
            sort_array(collect_list(struct("month_start", close))).alias("months"),
            avg(close).alias("mean"),
            stddev_pop(close).alias("deviation"),
        )
        .where((size("months") == PROFILE_MONTHS) & (col("deviation") > 0))
        .select("panel_id", standardized.alias("profile"))
    )


def find_nearest_panels(
    profiles: DataFrame,
    k: int = 5,
    num_curves: int = NUM_CURVES,
    block_profiles: int = BLOCK_PROFILES,
    seed: int = 0,
) -> DataFrame:
    """Find each panel's approximate top ``k`` neighbours by correlation. Similarities are exact."""

    def add_z_order_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["profile"])
            for curve in range(num_curves):
                yield batch.assign(
                    curve=curve, position=_z_order_keys(points, [seed, curve])
                )

    def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_blocks(batches, block_profiles):
            yield _top_k_neighbors(block.drop_duplicates("panel_id"), k)

    num_partitions = max(
        1, math.ceil(profiles.count() * num_curves / _PROFILES_PER_TASK)
    )
    sort_keys = ["curve", "position", "panel_id"]
    z_order_schema = (
        "panel_id bigint, profile array<double>, curve int, position binary"
    )
    rank_window = Window.partitionBy("panel_id").orderBy(
        desc("similarity"), "neighbor_id"
    )
    return (
        profiles.mapInPandas(add_z_order_keys, z_order_schema)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("panel_id", "profile")
        .mapInPandas(
            search_blocks, "panel_id bigint, neighbor_id bigint, similarity double"
        )
        .repartition("panel_id")
        .groupBy("panel_id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .select("panel_id", "place", "neighbor_id", "similarity")
    )


def _z_order_keys(points: np.ndarray, seed: list[int]) -> list[bytes]:
    """Compute Z-order keys by interleaving the bits of randomly rotated and shifted coordinates."""
    n_points, n_dims = points.shape
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((n_dims, n_dims)))
    unit_coords = (
        points @ rotation / math.sqrt(n_dims) + 1 + 2 * rng.random(n_dims)
    ) / 4
    quantized = (unit_coords * 2**_BITS_PER_MONTH).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8)).reshape(
        n_points, n_dims, _BITS_PER_MONTH
    )
    return [
        row.tobytes()
        for row in np.packbits(bits.swapaxes(1, 2).reshape(n_points, -1), axis=1)
    ]


def _iter_blocks(
    batches: Iterator[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Split a partition into blocks of ``block_size`` rows; the last includes any remainder."""
    pending = None
    for batch in batches:
        pending = pd.concat([pending, batch])
        while len(pending) >= 2 * block_size:
            yield pending.iloc[:block_size]
            pending = pending.iloc[block_size:]
    if pending is not None:
        yield pending


def _top_k_neighbors(block: pd.DataFrame, k: int) -> pd.DataFrame:
    ids = block["panel_id"].to_numpy()
    points = np.stack(block["profile"])
    similarity = points @ (points.T / points.shape[1])
    np.fill_diagonal(similarity, -np.inf)
    row_indices = np.arange(len(ids))
    k = min(k, len(ids) - 1)
    neighbor_indices = np.empty((k, len(ids)), int)
    scores = np.empty((k, len(ids)))
    for rank in range(k):
        neighbor_indices[rank] = similarity.argmax(axis=1)
        scores[rank] = similarity[row_indices, neighbor_indices[rank]]
        similarity[row_indices, neighbor_indices[rank]] = -np.inf
    return pd.DataFrame(
        {
            "panel_id": np.tile(ids, k),
            "neighbor_id": ids[neighbor_indices.ravel()],
            "similarity": scores.ravel().clip(-1, 1),
        }
    )
