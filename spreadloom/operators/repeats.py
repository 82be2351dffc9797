"""Deduplication of tables and streams that may be heavily skewed by one duplicated row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per integer ID, regardless of how late its duplicates arrive.

    Spark deduplicates map-side before the shuffle in batch queries, but not in streaming queries.
    Streams are therefore deduplicated within each Arrow batch first, so that a burst of duplicates
    does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([id_column])
