"""Run slow I/O, such as downloads and file reads, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame

# Output rows can contain whole files, so keep batches small to limit memory use.
_ROWS_PER_BATCH = 64


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``func`` with the fields of each row of ``df`` and flatten the results.

    Input rows are so small that Spark would process them all in one task, so they are
    repartitioned into ``tasks`` partitions (one per core by default).
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = (
                row for args in batch.itertuples(index=False) for row in func(*args)
            )
            for rows in batched(results, _ROWS_PER_BATCH):
                yield pd.DataFrame(rows)

    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *df.columns).mapInPandas(process_batches, schema)
