"""Detect personal data (PII) with rules, then bootstrap from the contexts of the rule matches.

Identifiers matched by rules are *seeds*. Each distinct identifier or candidate, an *instance*, is
linked to the context *patterns* around its mentions. Confidence propagates through this bipartite
graph: a pattern is scored by the fraction of its instances known to be of one kind, and passes that
score to its unlabelled instances, which may support further patterns (Agichtein and Gravano, 2000).
Instances are stored as hashes, so no raw identifier is written to an intermediate table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spreadloom.llm.pii_mentions import RULE_BASED_KINDS, find_mentions
from spreadloom.llm.texts import doc_id, map_texts, text_bytes
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize, spool

_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, start: long, end: long, value: string, "
    "patterns: array<string>>>"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Find email and IP addresses, card and phone numbers, and identifiers in similar contexts.

    A value assigned to a keyword such as ``password`` or ``token`` in any text is also a seed, of
    kind ``credential``. Additional ``seeds`` can be passed with ``kind`` and ``value`` columns. A
    pattern is trusted once it has ``min_support`` known instances of one kind and reaches
    ``min_confidence``. Bootstrapping repeats until no new instances are found, and every occurrence
    of a known identifier is then reported.

    Returns ``doc_id`` and ``spans``. Each span has a ``kind``, a ``start`` and exclusive ``end`` in
    code points, a ``confidence``, ``by_rule`` (true if matched by format) and ``is_seed`` (false if
    found only through a pattern). Spans are sorted by kind (email, ip, card, phone, others), then
    by start. Discovered spans never overlap rule matches.

    A null or empty text has no spans. Duplicate rows each get their spans but add no evidence. Ties
    between kinds resolve to the alphabetically last. Ids do not affect detection, other columns are
    ignored, and empty input returns no rows.
    """
    scanned = _scan(docs)
    mentions = scanned.select("number", inline("mentions"))
    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.unionByName(
            seeds.select(_instance_hash(col("value")), "kind")
        )
    seed_instances = seed_instances.dropna().withColumn("confidence", lit(1.0))
    instance_patterns = mentions.select(
        "instance", explode("patterns").alias("pattern")
    )
    edges = materialize(instance_patterns.distinct())
    known = _bootstrap_instances(
        edges, _select_most_confident(seed_instances), min_confidence, min_support
    )

    candidates = mentions.filter(~_is_rule_based_kind(col("kind"))).drop(
        "kind", "patterns"
    )
    span = _sortable_span(
        col("kind"), col("start"), col("end"), col("confidence"), by_rule=False
    )
    discovered = lookup_join(candidates, known, ["instance"], "number").groupBy(
        "number"
    )
    discovered = discovered.agg(collect_list(span).alias("discovered"))
    rule_spans = transform(
        F.filter("mentions", lambda mention: _is_rule_based_kind(mention.kind)),
        lambda mention: _sortable_span(
            mention.kind, mention.start, mention.end, lit(1.0), by_rule=True
        ),
    )
    spans = sort_array(concat(rule_spans, coalesce("discovered", array())))
    spans = transform(spans, lambda x: x.dropFields("place")).alias("spans")
    return scanned.join(discovered, "number", "left").select("doc_id", spans)


def _scan(docs: DataFrame) -> DataFrame:
    """Extract ``mentions`` in one pass over the texts and assign each row a unique ``number``."""

    def extract_mentions(chunk: pa.RecordBatch) -> dict:
        texts = (text.decode(errors="replace") for text in chunk["text"].to_pylist())
        return {"mentions": [find_mentions(text) for text in texts]}

    def hash_value(mention: Column) -> Column:
        return mention.withField("instance", _instance_hash(mention.value)).dropFields(
            "value"
        )

    with_mentions = map_texts(
        docs.select(doc_id(), text_bytes()), extract_mentions, _MENTIONS_SCHEMA
    )
    columns = {
        "mentions": transform("mentions", hash_value),
        "number": monotonically_increasing_id(),
    }
    return spool(with_mentions.withColumns(columns), "mentions")


def _is_rule_based_kind(kind: Column) -> Column:
    return coalesce(kind.isin(*RULE_BASED_KINDS), lit(False))


def _instance_hash(value: Column) -> Column:
    return xxhash64(lower(value)).alias("instance")


def _sortable_span(
    kind: Column, start: Column, end: Column, confidence: Column, by_rule: bool
) -> Column:
    """Build a span struct whose first field, ``place``, is the sort key for its kind."""
    kind_position = array_position(lit(list(RULE_BASED_KINDS)), kind)
    sort_key = when(kind_position > 0, kind_position).otherwise(
        len(RULE_BASED_KINDS) + 1
    )
    fields = {
        "place": sort_key,
        "kind": kind,
        "start": start,
        "end": end,
        "confidence": confidence,
    }
    fields |= {"by_rule": lit(by_rule), "is_seed": confidence == 1}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _bootstrap_instances(
    edges: DataFrame, known: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Expand the known instances through trusted patterns until no new instances are found."""
    previous_count, current_count = 0, known.count()
    while current_count > previous_count:
        patterns = _score_patterns(edges, known)
        is_trusted = (col("confidence") >= min_confidence) & (
            col("support") >= min_support
        )
        inferred = lookup_join(
            edges, patterns.filter(is_trusted), ["pattern"], "instance"
        )
        known = _select_most_confident(
            known.unionByName(inferred.select(known.columns))
        )
        previous_count = current_count
        current_count = known.count()
    return known


def _score_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Return each pattern's most likely ``kind`` with its ``support`` and ``confidence``.

    A pseudocount of one in the denominator keeps rare patterns from reaching full confidence.
    """
    labelled_edges = lookup_join(edges, known, ["instance"], "pattern", "left")
    # Sum as decimals so that the result, and thus the threshold check, is independent of row order.
    evidence = (
        F.sum(col("confidence").cast("decimal(7, 6)")).cast("double").alias("evidence")
    )
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        evidence, count("*").alias("support")
    )
    patterns = by_kind.groupBy("pattern").agg(
        F.max(struct("evidence", "kind", "support")).alias("best"),
        F.sum("support").alias("instances"),
    )
    confidence = col("best.evidence") / (col("instances") + 1)
    return patterns.select(
        "pattern", "best.kind", "best.support", confidence.alias("confidence")
    )


def _select_most_confident(labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return spool(
        labels.groupBy("instance").agg(best).select("instance", "best.*"), "instances"
    )
