"""An exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Sort shingles by estimated document frequency, rarest first, so similar sets must share a prefix
   shingle. Documents whose prefix has only unique shingles cannot match and skip the join.
2. Deduplicate identical sets, and combine sets with the same size and prefix into a *group*.
3. Assign each prefix shingle a bucket key (``hub``): the smallest group whose prefix contains it,
   by id. Near-duplicates share a few buckets, so each set is shuffled a few times rather than once
   per shingle or pair.
4. Within each bucket, filter candidate pairs of groups and then verify their members.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from spreadloom.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    segment_sums,
    sorted_distinct,
)
from spreadloom.llm.count_min import BLOCK_BYTES, DocumentBlocks, CountMinSketch
from spreadloom.llm.linking import group_into_tiles, with_components
from spreadloom.llm.prefix_filter import (
    JaccardThreshold,
    count_links,
    link_similar_sets,
)
from spreadloom.llm.texts import row_key, row_struct
from spreadloom.llm.words import Words, sequence_hashes
from spreadloom.operators.components import find_connected_components
from spreadloom.operators.joins import lookup_join, broadcast_if_small
from spreadloom.shared import materialize, materialize_and_release

TILE_SHINGLES = 1 << 20

# Fixed per-set overhead when estimating task load, measured in shingles.
_SET_OVERHEAD = 128
_SETS_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, group binary, prefix array<long>, "
    "short_prefix long, shared binary"
)


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    with_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the connected
    component. ``with_links`` adds ``n_links``, the exact number of other directly similar rows.
    Identical sets are still deduplicated, but every pair of distinct similar sets must then be
    verified, which clustering alone does not require. ``block_bytes`` and ``tile_shingles`` control
    task size and do not affect the result.

    A text shorter than ``shingle_words`` forms a single shingle. A null or empty text has no
    shingles and matches nothing. Each row is a separate document, even if its id is duplicated.
    Rows with null ids are clustered too, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    threshold = JaccardThreshold(percent)
    clustered = _assign_components(
        docs, shingle_words, threshold, block_bytes, tile_shingles, with_links
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    link_cols = [coalesce("n_links", lit(0)).alias("n_links")] if with_links else []
    return clustered.select(
        "doc_id", col("size").alias("n_shingles"), component_id, *link_cols
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``cluster_similar_documents``.

    The row with the minimum id is kept, with ties broken by text hash and exact duplicates reduced
    to one row. Texts without words match nothing, so all of them are kept.
    """
    clustered = _assign_components(
        docs, shingle_words, JaccardThreshold(percent), BLOCK_BYTES, TILE_SHINGLES
    )
    key = struct("doc_id", "text_hash").alias("key")
    key_counts = materialize(
        clustered.filter(col("root").isNotNull()).groupBy("root", key).count()
    )
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = key_counts.groupBy("root").agg(
        min_by("key", sort_key).alias("first")
    )
    with_canonical = lookup_join(key_counts, canonical_keys, ["root"], "key")

    rows = docs.select(row_key(), row_struct())
    duplicate_keys = with_canonical.filter("key != first OR count > 1").select("key")
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    repeated_canonical_keys = with_canonical.filter("key = first AND count > 1").select(
        "key"
    )
    if not repeated_canonical_keys.isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_canonical_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("key").agg(first("row").alias("row"))
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    block_bytes: int,
    capacity: int,
    with_links: bool = False,
) -> DataFrame:
    """Return each document with its ``root`` and ``component_id``, both null if it cannot match."""
    blocks = DocumentBlocks(docs, block_bytes)
    sketch = CountMinSketch(blocks.bands)
    frequencies = sketch.replies(
        blocks, lambda block: _compute_shingle_sets(width, block)[0]
    )
    build_signatures = partial(_build_set_signatures, sketch, width, threshold)
    signatures = materialize_and_release(
        blocks.map_with(frequencies, build_signatures, _SETS_SCHEMA)
    )

    signature_aggs = [
        first(name).alias(name) for name in ("size", "group", "prefix", "short_prefix")
    ]
    sets = signatures.filter(col("digest").isNotNull()).groupBy("digest")
    doc_aggs = F.min("doc_id").alias("first_id"), count("*").alias("copies")
    sets = sets.agg(*doc_aggs, *signature_aggs, first("shared").alias("shared"))
    sets = materialize_and_release(
        sets.withColumn("node", monotonically_increasing_id())
    )

    members = _explode_by_prefix_shingle(sets, with_positions=with_links)
    nodes = sets.select("digest", "node", "first_id", "copies")
    if with_links:
        nodes = _with_link_counts(nodes, members, threshold, capacity)
    edges = _build_similarity_edges(
        members.drop("copies", "positions"), threshold, capacity
    )
    components = with_components(nodes.drop("copies"), edges)
    documents = signatures.select("doc_id", "text_hash", "size", "digest")
    return lookup_join(
        documents, components.drop("node", "first_id"), ["digest"], "doc_id", "left"
    )


def _compute_shingle_sets(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words(block["text"], lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = sequence_hashes(words.hashes(), starts, np.repeat(widths, counts))
    sets = [
        sorted_distinct(hashes[a:b])
        for a, b in pairwise(lengths_to_offsets(counts).tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _build_set_signatures(
    sketch: CountMinSketch,
    width: int,
    threshold: JaccardThreshold,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Return each text's set size and, unless all prefix shingles are unique, its signature."""
    shingles, offsets = _compute_shingle_sets(width, block)
    frequencies = sketch.estimates(shingles, replies)
    sizes = np.diff(offsets)
    n_shared = segment_sums(frequencies > 1, offsets)
    prefix_lengths = np.maximum(threshold.prefix(sizes, n_shared), 0) * (sizes > 0)
    n_shared[prefix_lengths == 0] = 0
    shared_offsets = lengths_to_offsets(n_shared)
    shared = np.empty(shared_offsets[-1], np.uint64)
    digests = [None] * len(sizes)
    groups = [None] * len(sizes)
    for i in np.flatnonzero(prefix_lengths):
        span = slice(offsets[i], offsets[i + 1])
        ordered = shingles[span][
            np.argsort(frequencies[span], kind="stable")[-n_shared[i] :]
        ]
        shared[shared_offsets[i] : shared_offsets[i + 1]] = ordered
        digests[i] = xxhash.xxh3_128_digest(shingles[span].tobytes())
        group_fields = sizes[i], n_shared[i], ordered[: prefix_lengths[i]]
        groups[i] = xxhash.xxh3_128_digest(
            b"".join(field.tobytes() for field in group_fields)
        )
    prefix_shingles = shared[concat_ranges(shared_offsets[:-1], prefix_lengths)].view(
        np.int64
    )
    columns = {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "group": pa.array(groups, pa.binary()),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths).astype(np.int32), prefix_shingles
        ),
        "short_prefix": threshold.short_prefix(sizes, n_shared),
        "shared": pack(shared, shared_offsets),
    }
    return pa.table(columns)


def _explode_by_prefix_shingle(sets: DataFrame, with_positions: bool) -> DataFrame:
    """Return one row per set and bucket (``hub``) in which its group has candidate matches.

    For two similar sets, the first common shingle is in the smaller set's short prefix, so that set
    has ``leads`` true in the shingle's bucket. A shingle that is in no short prefix therefore
    yields no candidates. ``positions`` lists the prefix indices of the shingles in this bucket.
    """
    groups = sets.groupBy("group").agg(
        F.min("node").alias("leader"),
        count("*").alias("members"),
        *[first(name).alias(name) for name in ("prefix", "short_prefix")],
    )
    exploded_prefix = posexplode("prefix").alias("position", "shingle")
    postings = materialize(groups).select(
        "group", "leader", "members", "short_prefix", exploded_prefix
    )
    in_short_prefix = bool_or(col("position") < col("short_prefix")).alias("leads")
    shingle_buckets = postings.groupBy("shingle").agg(
        F.min("leader").alias("hub"), F.sum("members").alias("members"), in_short_prefix
    )
    shingle_buckets = shingle_buckets.filter("members > 1 AND leads").select(
        "shingle", "hub"
    )
    position_aggs = (
        [collect_list("position").alias("positions")] if with_positions else []
    )
    group_buckets = lookup_join(
        postings, shingle_buckets, ["shingle"], "group"
    ).groupBy("group", "hub")
    group_buckets = group_buckets.agg(in_short_prefix, *position_aggs)
    load = (octet_length("shared") / 8 + _SET_OVERHEAD).alias("load")
    members = sets.select("node", "group", "size", "copies", "shared", load)
    return materialize(lookup_join(members, group_buckets, ["group"], "node"))


def _with_link_counts(
    nodes: DataFrame, members: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Add each set's ``n_links``, counted in size-bounded tiles without materializing pairs."""
    tiles = group_into_tiles(
        members.withColumn("kind", (~col("leads")).cast("int")), ["hub"], capacity
    )
    tile_counts = tiles.applyInArrow(
        lambda rows: count_links(threshold, rows), "node long, n_links long"
    )
    link_counts = tile_counts.groupBy("node").agg(F.sum("n_links").alias("found"))
    n_links = (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links")
    return nodes.join(link_counts, "node", "left").select(*nodes.columns, n_links)


def _build_similarity_edges(
    members: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Return edges that connect all similar sets.

    A bucket too large for one task is first salted in two independent rounds, which connects any
    large cluster of near-duplicates at linear cost. All pairs of members that may still be in
    different components are then compared, so no match is missed.
    """

    def find_edges(grouped: GroupedData) -> DataFrame:
        edge_schema = "node long, parent long"
        return grouped.applyInArrow(
            lambda rows: link_similar_sets(threshold, rows), edge_schema
        )

    bucket_sizes = members.groupBy("hub").agg(
        ceil(F.sum("load") / capacity).alias("parts")
    )
    skewed_buckets = materialize(bucket_sizes.filter("parts > 1"))
    if skewed_buckets.isEmpty():
        return find_edges(members.groupBy("hub"))

    members = lookup_join(members, skewed_buckets, ["hub"], "node", "left")
    is_skewed = col("parts") > 1
    salt_round = explode(sequence(lit(0), when(is_skewed, 1).otherwise(0)))
    salt = pmod(xxhash64("hub", "deal", "node"), col("parts"))
    salted = members.withColumn("deal", salt_round).withColumn("part", salt)
    edges = find_connected_components(find_edges(salted.groupBy("hub", "deal", "part")))
    skewed_members = _with_skip_flags(members.filter(is_skewed).drop("parts"), edges)
    return edges.unionByName(
        find_edges(group_into_tiles(skewed_members, ["hub"], capacity))
    )


def _with_skip_flags(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``kind`` bitmask that marks which comparisons can be skipped.

    A pair is skipped if both members are in their bucket's largest component, or if ``leads`` is
    false for both.
    """
    with_roots = members.join(broadcast_if_small(roots), "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("parent", "node"))
    component_sizes = with_roots.groupBy("hub", "root").count()
    largest = component_sizes.groupBy("hub").agg(
        max_by("root", "count").alias("largest")
    )
    skip_flags = (col("root") == col("largest")).cast("int") + 2 * (~col("leads")).cast(
        "int"
    )
    return lookup_join(with_roots, largest, ["hub"], "node").select(
        *members.columns, skip_flags.alias("kind")
    )
