"""Embedding near-duplicate detection using an inverted multi-index and exact verification.

Each distinct vector is assigned to its nearest (home) cell and probes the next nearest cells. It
only probes cells with a higher id than its home cell, so each pair is compared at most once and
links can be counted in the task that finds them. Pairs are never materialized.

A vector's probes fall in only a few rows of the index grid. Cells in the same row therefore share
a *bucket*, and a vector is shuffled once per bucket, along with the cells it probes there. Each
hot cell gets a dedicated bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spreadloom.llm.arrays import run_start_mask
from spreadloom.llm.linking import group_into_tiles, with_components
from spreadloom.llm.multi_index import (
    MultiIndex,
    find_similar_pairs,
    split_batches,
    normalize_vectors,
)
from spreadloom.llm.recall import RecallEstimate, RecallProbes
from spreadloom.llm.texts import cache_per_worker
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize

_BUCKET_KEYS = ["label", "width", "bucket"]
_VECTORS_PER_CELL = 128
_MIN_CODEWORDS = 4
_SAMPLE_COMPONENTS = 1 << 22
# Caps the broadcast list of hot cells. Any remaining hot cells are tiled within their grid rows.
_MAX_HOT_CELLS = 1 << 16
# Vectors in a grid row are only compared within their cells, so a row's tiles can be larger: they
# may hold this many vector components for each vector allowed in a hot-cell tile.
_ROW_COMPONENTS = 1 << 12
_MAX_BUFFERED_LINKS = 1 << 20
_IN_CORE, _VISITING = 1, 2
_LINKS_SCHEMA = "node long, parent long, n_links long"
_BUCKET_ASSIGNMENTS_TYPE = (
    "array<struct<bucket: long, is_visitor: boolean, cells: array<long>>>"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.98,
    sample_size: int = 32_768,
    recall_queries: int = 8192,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. The codebooks are trained on at most
    ``sample_size`` distinct vectors and four million components; all rows are indexed. The search
    probes enough cells to reach ``target_recall``, with 95 percent confidence, on synthetic
    neighbours generated at the threshold. Up to ``recall_queries`` sampled vectors are then
    compared with all rows by brute force until that recall is confirmed. If the target is missed,
    the number of probed cells is doubled. A target of 1 probes every cell and is exact.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether that id is the row's own).
    Every row also has the ``measured_recall``, its lower confidence bound ``recall_at_least``, and
    ``recall_links``, the number of ground-truth links used to estimate them. Both estimates are
    null if there are no such links.

    A row has no links if its label is null, or its ``embedding`` is null, empty or zero or
    contains a null or non-finite component. Vectors of different dimensions are never linked.
    Duplicate rows are counted separately and link to each other. Rows with null ids can be linked
    but never supply the component id. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("the threshold and the target recall lie above 0, up to 1")
    rows = _with_digest(embeddings)
    vectors = _deduplicate_vectors(rows)
    links, recall = _find_similar_vectors(
        vectors, threshold, target_recall, sample_size, recall_queries, tile_rows
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("found"))
    n_links = (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links")
    nodes = vectors.join(link_counts, "node", "left").select(
        "digest", "node", "first_id", n_links
    )
    components = with_components(
        nodes.where("n_links > 0"), links.where("parent < node")
    )
    components = components.select("digest", "n_links", "component_id")
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"), components, ["digest"], "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
        lit(recall.share).cast("double").alias("measured_recall"),
        lit(recall.at_least).cast("double").alias("recall_at_least"),
        lit(recall.n_links).cast("long").alias("recall_links"),
    )


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the label and vector, or null if either is invalid."""
    vector, label = col("embedding"), col("label")
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = F.size(array_compact(vector)) == F.size(vector)
    is_valid = label.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    digest = array(*[xxhash64(lit(seed), label, vector) for seed in (1, 2)])
    return embeddings.select(
        col("vec_id").cast("long"),
        label.cast("string"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.where(col("digest").isNotNull())
    vectors = valid_rows.groupBy("digest", "label").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    new_columns = {"width": F.size("vector"), "node": monotonically_increasing_id()}
    return materialize(vectors.withColumns(new_columns))


def _find_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_size: int,
    recall_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, RecallEstimate]:
    """Return partial link counts and component edges for distinct vectors, and their recall."""
    spark = vectors.sparkSession
    group_sizes = vectors.groupBy("label", "width").count()
    max_group_size, max_dim = group_sizes.agg(F.max("count"), F.max("width")).first()
    if not max_group_size:
        return spark.createDataFrame([], _LINKS_SCHEMA).limit(0), RecallEstimate()

    sample_limit = max(1, min(sample_size, _SAMPLE_COMPONENTS // max_dim))
    sample = _sample(vectors, sample_limit)
    unit_vectors = normalize_vectors(sample["vector"], max_dim)
    n_codewords = min(
        math.ceil(math.sqrt(max_group_size / _VECTORS_PER_CELL)), sample_limit // 8
    )
    index = MultiIndex.fit(unit_vectors, max(n_codewords, _MIN_CODEWORDS))
    hot_cells = (
        _find_hot_cells(vectors, index, tile_rows)
        if max_group_size > tile_rows
        else np.zeros(0, int)
    )
    tile_capacity = tile_rows * max(1, _ROW_COMPONENTS // max_dim)
    cells_per_bucket = math.ceil(tile_capacity / 2 / _VECTORS_PER_CELL)
    recall_estimator = RecallProbes(vectors, sample[:recall_queries], threshold)

    n_probes = index.cells_for_recall(unit_vectors, threshold, target_recall)
    while True:
        bucketed = _assign_buckets(
            vectors, index, n_probes, hot_cells, cells_per_bucket
        )
        links = materialize(
            _verify_candidates(bucketed, threshold, tile_rows, tile_capacity)
        )
        recall = recall_estimator.measure(links, target_recall)
        if not recall.misses(target_recall) or n_probes == index.n_cells:
            return links, recall
        n_probes = min(2 * n_probes, index.n_cells)


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    """Return a deterministic sample of at most ``size`` vectors, ordered by content digest."""
    uniform_hash = col("digest")[0] / 2.0**64 + 0.5
    candidates = vectors.where(uniform_hash <= (2 * size + 64) / vectors.count())
    return candidates.orderBy("digest").limit(size).toArrow()


def _find_hot_cells(
    vectors: DataFrame, index: MultiIndex, tile_rows: int
) -> np.ndarray:
    """Return the largest cells in which any one label has more than ``tile_rows`` vectors."""
    get_index = cache_per_worker(vectors.sparkSession, MultiIndex, *index.codebooks)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            home_cells = get_index().nearest_cells(
                normalize_vectors(batch["vector"], get_index().width), 1
            )
            yield pa.record_batch({"label": batch["label"], "cell": home_cells.ravel()})

    assignments = vectors.select("label", "vector").mapInArrow(
        assign_cells, "label string, cell long"
    )
    hot_cells = (
        assignments.groupBy("label", "cell").count().where(col("count") > tile_rows)
    )
    top_cells = hot_cells.orderBy(desc("count"), "cell").limit(_MAX_HOT_CELLS)
    return top_cells.toArrow()["cell"].to_numpy()


def _assign_buckets(
    vectors: DataFrame,
    index: MultiIndex,
    n_probes: int,
    hot_cells: np.ndarray,
    cells_per_bucket: int,
) -> DataFrame:
    """Emit each vector once per bucket holding its ``home`` or higher-id probed ``cells``."""
    get_state = cache_per_worker(
        vectors.sparkSession, tuple, (hot_cells, index.codebooks)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_cell_ids, codebooks = get_state()
        local_index = MultiIndex(*codebooks)
        for batch in split_batches(batches):
            nearest = local_index.nearest_cells(
                normalize_vectors(batch["vector"], local_index.width), n_probes
            )
            rows, probe_ranks = np.nonzero(nearest >= nearest[:, :1])
            cells = nearest[rows, probe_ranks]
            bucket_start = (
                cells - cells % len(local_index.codebooks[1]) % cells_per_bucket
            )
            buckets = np.where(np.isin(cells, hot_cell_ids), -1 - cells, bucket_start)
            order = np.lexsort((buckets, rows))
            starts = np.flatnonzero(
                run_start_mask(rows) | run_start_mask(buckets[order])
            )
            fields = {
                "bucket": buckets[order][starts],
                "is_visitor": probe_ranks[order][starts] > 0,
                "cells": pa.ListArray.from_arrays(
                    np.append(starts, len(rows)), cells[order]
                ),
            }
            offsets = np.searchsorted(rows[starts], np.arange(len(batch) + 1))
            bucket_lists = pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )
            yield batch.append_column("home", nearest[:, 0].copy()).append_column(
                "stops", bucket_lists
            )

    projected = vectors.select("label", "width", "node", "copies", "vector")
    new_columns = {
        "home": lit(None).cast("long"),
        "stops": lit(None).cast(_BUCKET_ASSIGNMENTS_TYPE),
    }
    assignments = materialize(
        projected.mapInArrow(assign_batches, projected.withColumns(new_columns).schema)
    )
    return assignments.select(*projected.columns, "home", inline("stops"))


def _verify_candidates(
    bucketed: DataFrame, threshold: float, tile_rows: int, tile_capacity: int
) -> DataFrame:
    """Compare each cell's members with each other and with the vectors that probe the cell.

    In a hot cell, the vectors within half the threshold angle of a pivot member form a *core*. By
    the triangle inequality they are all linked, so their links are counted without comparing them.
    """
    is_hot_cell = col("bucket") < 0
    members = bucketed.where(is_hot_cell & ~col("is_visitor")).groupBy(*_BUCKET_KEYS)
    pivot = min_by("vector", xxhash64("vector")).alias("centre")
    cell_stats = members.agg(pivot, count("*").alias("residents"))
    pivots = cell_stats.where(col("residents") > tile_rows).drop("residents")
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    similarity = when(
        col("centre").isNotNull(), _cosine_similarity(col("vector"), col("centre"))
    )
    core_flag = when(similarity.between(half_angle_cosine, 2), _IN_CORE).otherwise(0)
    flags = core_flag + when(col("is_visitor"), _VISITING).otherwise(0)
    weight = when(is_hot_cell, tile_capacity // tile_rows).otherwise(1)
    flagged = lookup_join(bucketed, pivots, _BUCKET_KEYS, "node", "left")
    flagged = flagged.select(
        *bucketed.columns, flags.alias("kind"), weight.alias("load")
    )
    tile_links = group_into_tiles(flagged, _BUCKET_KEYS, tile_capacity).applyInArrow(
        lambda tile: _compare(tile, threshold), _LINKS_SCHEMA
    )
    core = flagged.where(col("kind").bitwiseAND(_IN_CORE) > 0).drop("vector")
    return tile_links.unionByName(_build_core_links(core))


def _cosine_similarity(left: Column, right: Column) -> Column:
    def dot(a: Column, b: Column) -> Column:
        products = zip_with(a, b, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def _build_core_links(core: DataFrame) -> DataFrame:
    is_visitor = col("is_visitor")
    copies = col("copies")
    totals = core.groupBy(*_BUCKET_KEYS).agg(
        F.min("node").alias("parent"),
        F.sum(when(is_visitor, copies).otherwise(0)).alias("visitors"),
        F.sum(when(is_visitor, 0).otherwise(copies)).alias("residents"),
    )
    n_other_members = col("residents") - copies
    n_links = when(is_visitor, col("residents")).otherwise(
        col("visitors") + n_other_members
    )
    with_totals = lookup_join(core, totals.where("residents > 0"), _BUCKET_KEYS, "node")
    return with_totals.select("node", "parent", n_links.alias("n_links"))


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each vector's link count within a tile and the minimum node in its component."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    indices = np.arange(len(nodes))
    edges, n_buffered = [(indices, indices)], 0
    for a, b in _iter_similar_pairs(tile, threshold):
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        edges.append((a, b))
        if (n_buffered := n_buffered + len(a)) > _MAX_BUFFERED_LINKS:
            edges = [(indices, _connected_components(len(nodes), *np.hstack(edges)))]
            n_buffered = 0
    parents = nodes[_connected_components(len(nodes), *np.hstack(edges))]
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def _iter_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of cell members in one part of a tile and similar vectors in the other."""

    def group_by_cell(indices: np.ndarray, cells: np.ndarray, mask: np.ndarray) -> dict:
        selected = indices[mask]
        return {
            cell: selected[idx]
            for cell, idx in pd.Series(selected).groupby(cells[mask]).indices.items()
        }

    part, home, is_visitor = (
        tile[name].to_numpy() for name in ("part", "home", "is_visitor")
    )
    unit_vectors = normalize_vectors(tile["vector"])
    probes = tile["cells"].combine_chunks()
    probe_rows = pc.list_parent_indices(probes).to_numpy()
    probe_cells = probes.flatten().to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    for member_part, query_part in {(low, high), (high, low)}:
        members = group_by_cell(
            np.arange(len(tile)), home, (part == member_part) & ~is_visitor
        )
        queries = group_by_cell(probe_rows, probe_cells, part[probe_rows] == query_part)
        for cell in members.keys() & queries.keys():
            for a, b in find_similar_pairs(
                unit_vectors[members[cell]], unit_vectors[queries[cell]], threshold
            ):
                a, b = members[cell][a], queries[cell][b]
                is_new = (home[b] != cell) | (a < b)
                yield a[is_new], b[is_new]


def _connected_components(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum vertex in each vertex's component, given edges from ``a`` to ``b``."""
    parents = np.arange(n_vertices)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents
