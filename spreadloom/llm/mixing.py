"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL.

A source's target determines its sampling rate, the average number of copies per document. The
integer part of the rate is the guaranteed number of copies, and the fractional part becomes the
inclusion probability of one extra copy. A fixed-size sample is drawn by ranking documents by the
ratio of their random odds to their inclusion odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spreadloom.llm.texts import text_or_empty, row_key, row_struct
from spreadloom.llm.words import WORD_PATTERN
from spreadloom.operators.joins import lookup_join, broadcast_if_small
from spreadloom.shared import materialize

# Word count at which the default preference is 0.5. Short fragments score close to zero.
_TYPICAL_WORDS = 256


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct source a ``weight`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select(_null_safe_source_key())
        .distinct()
        .select("stratum.source", lit(1).alias("one"))
    )
    ranked = _with_exclusive_prefix_sum(
        materialize(sources), [], [asc_nulls_last("source")], "one"
    )
    weight = lit([float(value) for value in cycle])[col("before") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document needed to match each ``source``'s ``weight``.

    The total allocated across sources is ``budget`` times the corpus word count. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed. A
    ``preference`` between 0 and 1 biases the inclusion probabilities within a source; the default
    favours full texts over fragments. The sample size is fixed in words, so each source is within
    half a document of its target.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (words sampled), ``source``, ``copies`` and the ``inclusion`` probability of the extra copy.
    Random draws depend only on ``seed``, id and text, so results are deterministic. Ties in rank
    are broken by id.

    A null text has size zero. A null source is treated like any other, and sources with no positive
    weight or no words are not sampled. Duplicate rows are sampled as one unit, rows with a null id
    are keyed by their text, and a null preference counts as zero. Other columns are ignored, and
    empty input returns no rows.
    """
    units = _sample_copy_counts(docs, weights, budget, max_copies, preference, seed)
    return _replicate_rows(units, col("repeats")).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "stratum.source",
        "copies",
        "inclusion",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, with all its columns, once per copy that ``plan_mix`` assigns it."""
    units = _sample_copy_counts(docs, weights, budget, max_copies, preference, seed)
    sampled = broadcast_if_small(
        units.filter("copies > 0").select("key", "stratum", "copies")
    )
    joined = docs.select(row_key(), _null_safe_source_key(), row_struct()).join(
        sampled, ["key", "stratum"]
    )
    return _replicate_rows(joined, col("copies")).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in joins."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    return df.withColumn("_copy", explode(sequence(lit(1), n_copies))).drop("_copy")


def _sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    """Return the distinct rows with their input count (``repeats``) and sampled ``copies``."""
    if budget < 0 or max_copies < 1 or max_copies % 1:
        raise ValueError(
            "the budget may not be negative, and max_copies is a positive integer"
        )
    units = _build_sampling_units(docs, preference)
    with_targets = lookup_join(
        units,
        _compute_source_targets(units, weights, budget, max_copies),
        ["stratum"],
        "key",
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(rate)
    fraction = rate - floor(rate)
    # The bias keeps the probability in [0, 1] and has a word-weighted mean of zero per source.
    bias = col("preference") - coalesce("mean_preference", lit(0.0))
    inclusion = fraction + fraction * (1 - fraction) * bias
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    rank = try_divide(uniform / (1 - uniform), try_divide(inclusion, 1 - inclusion))
    ranked = with_targets.withColumns(
        {"whole": base_copies, "inclusion": inclusion, "rank": rank}
    )

    ranked = ranked.drop("preference", "mean_preference")
    with_prefix_sum = _with_exclusive_prefix_sum(
        ranked, ["stratum"], [col("rank"), col("key")], "words"
    )
    remaining_words = col("target") - col("whole") * col("source_size")
    has_extra_copy = col("before") + col("words") / 2 < remaining_words
    return with_prefix_sum.withColumn(
        "copies", col("whole") + has_extra_copy.cast("long")
    )


def _build_sampling_units(docs: DataFrame, preference: Column | None) -> DataFrame:
    """Deduplicate rows and compute their ``size`` and total ``words`` in one pass over the texts."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    raw_preference = lit(None) if preference is None else preference
    rows = docs.select(
        row_key(),
        _null_safe_source_key(),
        size,
        raw_preference.cast("double").alias("given"),
    )
    if preference is None:
        score = col("size") / (col("size") + _TYPICAL_WORDS)
    else:
        score = least(greatest(F.max(nanvl("given", lit(0.0))), lit(0.0)), lit(1.0))
    units = rows.groupBy("key", "stratum", "size").agg(
        count("*").alias("repeats"), score.alias("preference")
    )
    return materialize(units.withColumn("words", col("size") * col("repeats")))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    words, weight = col("words"), col("weight")
    sizes = units.groupBy("stratum").agg(
        F.sum(words).alias("source_size"),
        try_divide(F.sum(words * col("preference")), F.sum(words)).alias(
            "mean_preference"
        ),
    )
    # Round off floating-point noise, which depends on the summation order.
    sizes = sizes.withColumn("mean_preference", F.round("mean_preference", 6))
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.max(weight).cast("double").alias("weight")
    )
    sources = materialize(
        sizes.join(source_weights, "stratum", "left").fillna(0.0, "weight")
    )

    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = cap < weight * level
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _with_exclusive_prefix_sum(
    df: DataFrame, keys: list[str], order_by: list[Column], value_col: str
) -> DataFrame:
    """Add a ``before`` column with the sum of ``value_col`` over preceding rows with the same keys.

    A window partitioned only by the keys would sort a skewed source in a single task. Instead, rows
    are range-partitioned, each partition is summed independently, and the result is offset by the
    totals of the preceding partitions.
    """

    def exclusive_sum(column: str, window: Window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy(*keys, "range").agg(F.sum(value_col).alias("total"))
    offset = exclusive_sum("total", Window.partitionBy(*keys).orderBy("range")).alias(
        "shift"
    )
    with_offsets = partitioned.join(
        broadcast_if_small(totals.select(*keys, "range", offset)), [*keys, "range"]
    )
    local_sum = exclusive_sum(
        value_col, Window.partitionBy(*keys, "range").orderBy(*order_by)
    )
    return with_offsets.withColumn("before", col("shift") + local_sum).drop(
        "range", "shift"
    )
