"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

A single pass aggregates the corpus into *cells*: the documents in a partition that fail exactly the
same filters, keyed by a bitmask. With n filters, a partition has at most 2**n cells. A recursive
CTE then extends every order prefix with each unused filter and computes that step's metrics from
the cells.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    when,
)

from spreadloom.llm.texts import content_digest, doc_id, text_or_empty
from spreadloom.llm.words import WORD_PATTERN
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize, spool

CLEANING_FILTERS = "ABCDE"

# A cell's documents count towards a metric if its ``mask`` meets the metric's condition.
# ``applied`` is the bitmask of the earlier filters, and ``bit`` is the current filter's bit.
_REMOVED_CONDITION = "mask & bit != 0 AND mask & applied = 0"
_METRIC_CONDITIONS = {
    "kept": "mask & (applied | bit) = 0",
    "removed": _REMOVED_CONDITION,
    "redundant": "mask & bit != 0 AND mask & applied != 0",
    "unique_fails": "mask = bit",
}
# LIMIT ALL disables Spark's recursion row limit; the recursion ends once all filters are applied.
_STEPS_SQL = """
WITH RECURSIVE steps(part, prefix, applied, figures) AS (
    SELECT part, '', 0, CAST(NULL AS ARRAY<BIGINT>) FROM {{cells}}
    UNION ALL
    SELECT part, prefix || substr(:letters, place + 1, 1), applied | bit, array({figures})
    FROM steps JOIN {{cells}} USING (part)
        LATERAL VIEW posexplode(:bits) AS place, bit
    WHERE applied & bit = 0)
SELECT part, prefix, figures FROM steps LIMIT ALL"""


def evaluate_cleaning_filters(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_uppercase_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Evaluate five common cleaning filters on each document's full text and join its ``labels``.

    Returns ``doc_id``, ``source``, ``is_good`` (``quality`` is 1), ``is_toxic`` (``toxic`` is 1),
    and one boolean column per filter that is true if the text fails it:

    - ``A``: it has fewer than ``min_words`` words, split on ASCII whitespace.
    - ``B``: less than ``min_distinct_percent`` of its words are distinct (case-sensitive).
    - ``C``: more than ``max_uppercase_percent`` of its code points are A-Z.
    - ``D``: it contains a match for the regex ``symbol_pattern``.
    - ``E``: a document with a smaller id anywhere in the table has the same text, by SHA-256.

    Null text is treated as empty. Null ids sort last and match no label. Rows with the same id and
    text tie, so neither marks the other as a duplicate. If an id has several labels, any value of 1
    sets the flag. Other columns are ignored, and empty input returns no rows.
    """
    text, words = col("text"), col("words")
    tokenized = docs.select(
        doc_id(), col("source").cast("string"), text_or_empty().alias("text")
    )
    tokenized = tokenized.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("long")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    results = tokenized.select(
        "doc_id",
        "source",
        (n_words < min_words).alias("A"),
        (100 * n_distinct < min_distinct_percent * n_words).alias("B"),
        (100 * n_uppercase > max_uppercase_percent * n_chars).alias("C"),
        text.rlike(symbol_pattern).alias("D"),
        content_digest(text).alias("digest"),
        monotonically_increasing_id().alias("number"),
    )
    results = spool(results, "verdicts")

    first_id = col("first_id")
    digest_stats = results.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    results = lookup_join(
        results, digest_stats.filter("n > 1").drop("n"), ["digest"], "number", "left"
    )
    is_duplicate = first_id.isNotNull() & ~first_id.eqNullSafe(col("doc_id"))
    results = results.withColumn("E", is_duplicate).drop("digest", "first_id")

    label_columns = {"is_good": "quality", "is_toxic": "toxic"}
    doc_labels = labels.groupBy(doc_id()).agg(
        *[bool_or(col(label) == 1).alias(name) for name, label in label_columns.items()]
    )
    labelled = lookup_join(results, doc_labels, ["doc_id"], "number", "left")
    return labelled.drop("number").fillna(False, list(label_columns))


def audit_filter_orders(
    filter_results: DataFrame,
    filter_ids: str,
    partition_key: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute metrics for every step of every filter order, grouped by ``partition_key``.

    Each letter in ``filter_ids`` names a column of ``filter_results`` that is true if a document
    fails that filter. Returns one row per ``part`` (the partition key), ``filter_order`` and
    1-based ``step``, including rows with zero counts:

    - ``kept``: documents remaining after the step.
    - ``removed``: documents removed by the step.
    - ``redundant``: documents that fail the step's filter but were removed earlier.
    - ``unique_fails``: documents that fail only the step's filter.
    - one column per entry in ``losses``: removed documents that meet that condition.
    - ``shapley``: documents removed by the step's filter, summed over all orders. Divide by the
      number of orders to get the filter's Shapley value, its share of all removals.

    A null filter result counts as a pass and a null condition as false. A null partition key is
    grouped with the empty string. Duplicate rows are counted separately. Other columns are ignored,
    and empty input returns no rows.
    """
    if not filter_ids or sorted(filter_ids) != sorted(
        set(filter_ids) & set(string.ascii_uppercase)
    ):
        raise ValueError("filters are named by distinct capital letters")
    losses = losses or {}
    steps = _compute_step_metrics(
        _count_by_filter_mask(filter_results, filter_ids, partition_key, losses),
        filter_ids,
        len(losses),
    )

    order, step = col("filter_order"), col("step")
    full_orders = steps.filter(length("prefix") == len(filter_ids))
    step_numbers = explode(sequence(lit(1), lit(len(filter_ids)))).alias("step")
    order_steps = full_orders.select(
        "part", col("prefix").alias("filter_order"), step_numbers
    )
    rows = order_steps.withColumn("prefix", left(order, step)).join(
        steps, ["part", "prefix"]
    )
    metric_columns = [
        col("figures")[i].alias(name)
        for i, name in enumerate([*_METRIC_CONDITIONS, *losses])
    ]
    filter_window = Window.partitionBy("part", substring(order, step, 1))
    metrics = rows.select("part", order, step, *metric_columns)
    return metrics.withColumn("shapley", F.sum("removed").over(filter_window))


def _count_by_filter_mask(
    filter_results: DataFrame,
    filter_ids: str,
    partition_key: Column,
    losses: Mapping[str, Column],
) -> DataFrame:
    """Return each partition's ``cells``, with ``counts`` of all documents and of each loss type."""
    mask = sum(
        when(col(filter_id), 1 << i).otherwise(0)
        for i, filter_id in enumerate(filter_ids)
    )
    counts = array(F.count("*"), *map(count_if, losses.values()))
    group_keys = coalesce(partition_key.cast("string"), lit("")).alias(
        "part"
    ), mask.alias("mask")
    cells = filter_results.groupBy(*group_keys).agg(counts.alias("counts"))
    cell_list = collect_list(struct("mask", "counts")).alias("cells")
    return materialize(cells.groupBy("part").agg(cell_list))


def _compute_step_metrics(
    cells: DataFrame, filter_ids: str, n_losses: int
) -> DataFrame:
    """Compute the metrics (``figures``) for the last step of every order prefix, per partition."""

    def build_sum_expr(condition: str, count_index: int) -> str:
        term = f"if({condition.replace('mask', 'cell.mask')}, cell.counts[{count_index}], 0)"
        return f"aggregate(cells, 0L, (total, cell) -> total + {term})"

    metric_exprs = [
        build_sum_expr(condition, 0) for condition in _METRIC_CONDITIONS.values()
    ]
    metric_exprs += [build_sum_expr(_REMOVED_CONDITION, 1 + i) for i in range(n_losses)]
    params = {"letters": filter_ids, "bits": [1 << i for i in range(len(filter_ids))]}
    query = _STEPS_SQL.format(figures=", ".join(metric_exprs))
    return materialize(cells.sparkSession.sql(query, params, cells=cells))
