"""Helpers for both similarity joins: tiling skewed buckets and labelling connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spreadloom.operators.components import find_connected_components
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize

_NUM_KINDS = 4
_UNSPLIT = -1


def group_into_tiles(
    df: DataFrame, bucket_cols: Sequence[str], capacity: int
) -> GroupedData:
    """Group rows into size-bounded tiles for pairwise comparison within each bucket.

    Each row has a ``node``, a ``load`` and a two-bit ``kind`` mask; rows whose masks share a bit
    need not be compared. A bucket whose total load fits in ``capacity`` is a single tile. Larger
    buckets are split by kind into partitions of about that load, with one tile for each pair of
    partitions that must be compared, including self-pairs. Adds the row's partition id as ``part``
    and the tile's two partition ids as ``low`` and ``high``.
    """
    kind = col("kind")
    loads = [
        F.sum(when(kind == k, col("load")).otherwise(0)) for k in range(_NUM_KINDS)
    ]
    part_counts = array(*[ceil(load / capacity) for load in loads])
    buckets = df.groupBy(*bucket_cols).agg(
        part_counts.alias("parts"), F.sum("load").alias("total")
    )
    skewed_buckets = buckets.filter(col("total") > capacity).drop("total")

    parts = col("parts")
    is_unsplit = col("parts").isNull()
    part_id = pmod(xxhash64("node"), parts[kind]) * _NUM_KINDS + kind
    candidates_by_kind = [
        when(
            (kind.bitwiseAND(k) == 0) & (parts[k] > 0),
            sequence(lit(k), parts[k] * _NUM_KINDS - 1, lit(_NUM_KINDS)),
        ).otherwise(array())
        for k in range(_NUM_KINDS)
    ]
    candidate_parts = when(is_unsplit, array(lit(_UNSPLIT))).otherwise(
        concat(*candidates_by_kind)
    )
    replicated = lookup_join(df, skewed_buckets, bucket_cols, "node", "left").select(
        *df.columns,
        when(is_unsplit, _UNSPLIT).otherwise(part_id).alias("part"),
        explode(candidate_parts).alias("other"),
    )
    tile_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    return (
        replicated.withColumns(tile_keys)
        .drop("other")
        .groupBy(*bucket_cols, "low", "high")
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component.

    Each edge must point from a ``node`` to a ``parent`` with a smaller id.
    """
    with_roots = nodes.join(find_connected_components(edges), "node", "left")
    with_roots = materialize(
        with_roots.select(*nodes.columns, coalesce("parent", "node").alias("root"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(with_roots, component_ids, ["root"], "node")
