"""Helpers for processing documents in bounded-size Arrow chunks and joining the results back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadloom.llm.arrays import run_start_mask
from spreadloom.operators.joins import lookup_join

CHUNK_BYTES = 1 << 20

_HOT_KEY_THRESHOLD = 1024


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def content_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def row_key() -> Column:
    """Return a non-null join key that distinguishes documents even with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a struct so their names cannot collide with an operator's columns."""
    return struct("*").alias("row")


def with_random_key(df: DataFrame) -> DataFrame:
    """Add a pseudorandom 64-bit ``draw`` column derived from ``doc_id``, regardless of file layout.

    Hot ids (more than ``_HOT_KEY_THRESHOLD`` rows) are also salted with the source partition id,
    so that repartitioning by ``draw`` spreads their rows out.
    """
    keyed = df.withColumns({"id": struct("doc_id"), "origin": spark_partition_id()})
    hot_keys = keyed.groupBy("id").count().where(col("count") > _HOT_KEY_THRESHOLD)
    random_key = xxhash64("doc_id", when(col("count").isNotNull(), col("origin")))
    with_counts = lookup_join(keyed, hot_keys, ["id"], "origin", "left")
    return with_counts.select(*df.columns, random_key.alias("draw"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``chunk_bytes`` of text plus one row.

    Unused Arrow memory is released after each chunk; otherwise an idle worker would retain it.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        chunk_starts = np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(sizes)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and return the first input column plus the computed columns.

    ``df`` must either include ``text_bytes`` or start with a ``row_struct``. In the latter case
    the text is read from the struct, which avoids serializing it twice.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(map(_with_text_column, batches), chunk_bytes):
            result = pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            yield result.add_column(0, chunk.schema.field(0), chunk.column(0))

    return df.mapInArrow(map_partition, StructType([df.schema[0], *result_schema]))


def _with_text_column(batch: pa.RecordBatch) -> pa.RecordBatch:
    if "text" in batch.schema.names:
        return batch
    texts = pc.struct_field(batch["row"], "text").cast(pa.binary())
    return batch.append_column(
        "text", texts.fill_null(b"") if texts.null_count else texts
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that calls ``factory(*data)`` once per Python worker.

    ``data`` must be bounded in size.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create
