"""All-to-all exchange of small entries between corpus blocks and slices of a hash range.

With one row per block and slice, rows would shrink as the corpus grows until per-row overhead
dominated the shuffle. Each block therefore writes one row per *band* of slices. The band's task
regroups those rows by slice, and the replies by block, using local sorts that can spill to disk.
Each direction needs one shuffle at any scale, and no step holds more than about one block's worth
of entries in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spreadloom.llm.arrays import (
    pack,
    pack_planes,
    run_start_mask,
    unpack,
    unpack_planes,
)

# Equal-length arrays: each entry's ``block`` and ``slice`` as int64, plus its payload fields.
EntryArrays = dict[str, np.ndarray]
# The integer dtype of each field. Signed fields are assumed small and are packed as byte planes.
FieldDtypes = Mapping[str, type]

_AXES = ("block", "slice")


class BandLayout:
    """Groups ``n_slices`` slices into at most ``max(max_bands, isqrt(n_slices))`` bands.

    The layout does not affect results. Regrouping is skipped when each band has a single slice.
    """

    def __init__(self, n_slices: int, max_bands: int) -> None:
        self.slices = n_slices
        self.count = min(n_slices, max(max_bands, math.isqrt(n_slices)))
        self.span = math.ceil(n_slices / self.count)

    def schema(self, fields: FieldDtypes) -> str:
        packed_fields = [*fields, "steps"] if self.span > 1 else fields
        return ", ".join(
            ["block long", "slice long", *[f"{name} binary" for name in packed_fields]]
        )

    def rows(self, entries: EntryArrays, pack_axis: str = "slice") -> pa.Table:
        """Pack entries into one row per block and band.

        With ``pack_axis="block"``, pack one row per slice and range of blocks instead. Each row
        stores its first slice or block, and ``steps`` holds each entry's offset from it.
        """
        outer_axis, width = (
            ("block", self.span) if pack_axis == "slice" else ("slice", self.count)
        )
        fields = take(
            entries,
            np.argsort(entries[outer_axis] << 32 | entries[pack_axis], kind="stable"),
        )
        row_keys = {axis: fields.pop(axis) for axis in _AXES}
        if self.span > 1:
            fields["steps"] = (row_keys[pack_axis] % width).astype(np.int32)
            row_keys[pack_axis] -= fields["steps"]
        row_starts = np.flatnonzero(
            run_start_mask(row_keys["block"]) | run_start_mask(row_keys["slice"])
        )
        offsets = np.append(row_starts, len(row_keys[pack_axis]))
        columns = {axis: values[row_starts] for axis, values in row_keys.items()}
        for name, values in fields.items():
            columns[name] = (pack_planes if values.dtype.kind == "i" else pack)(
                values, offsets
            )
        return pa.table(columns)

    def entries(
        self, rows: pa.Table, fields: FieldDtypes, pack_axis: str = "slice"
    ) -> EntryArrays:
        """Unpack a table written by the ``rows`` method back into entry arrays."""
        unpacked = {}
        for name, dtype in fields.items():
            unpack_fn = unpack_planes if np.dtype(dtype).kind == "i" else unpack
            unpacked[name], offsets = unpack_fn(rows[name], dtype)
        unpacked |= {
            axis: np.repeat(rows[axis].to_numpy(), np.diff(offsets)) for axis in _AXES
        }
        if self.span > 1:
            unpacked[pack_axis] += unpack_planes(rows["steps"], np.int32)[0]
        return unpacked

    def answer(
        self,
        df: DataFrame,
        input_fields: FieldDtypes,
        func: Callable[[EntryArrays], EntryArrays],
        output_fields: FieldDtypes,
    ) -> DataFrame:
        """Apply ``func`` to all entries of each slice and key the results by destination block.

        The input and output are in the packed ``rows`` format, with ``input_fields`` and
        ``output_fields`` respectively.
        """
        if self.span == 1:
            return df.groupBy("slice").applyInArrow(
                lambda rows: self.rows(func(self.entries(rows, input_fields))),
                self.schema(output_fields),
            )

        def regroup_by_slice(rows: pa.Table) -> pa.Table:
            return self.rows(self.entries(rows, input_fields), "block")

        def process_slice(rows: pa.Table) -> pa.Table:
            return self.rows(func(self.entries(rows, input_fields, "block")), "block")

        def regroup_by_block(rows: pa.Table) -> pa.Table:
            return self.rows(self.entries(rows, output_fields, "block"))

        # A tile (one range of blocks by one band) holds about as many entries as one whole block.
        tile = expr(f"slice DIV {self.span} * {self.span} + block DIV {self.count}")
        by_slice = _apply_without_shuffle(
            df.repartition("slice"), tile, regroup_by_slice, self.schema(input_fields)
        )
        replies = _apply_without_shuffle(
            by_slice, col("slice"), process_slice, self.schema(output_fields)
        )
        return _apply_without_shuffle(
            replies, tile, regroup_by_block, self.schema(output_fields)
        )


def take(entries: EntryArrays, indices: np.ndarray) -> EntryArrays:
    return {name: values[indices] for name, values in entries.items()}


def _apply_without_shuffle(
    df: DataFrame, group_key: Column, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like ``applyInArrow``, but without a shuffle. Each group must be in a single partition."""

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.flatnonzero(run_start_mask(batch["group"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*group_starts, len(batch)])
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group_batches in groupby(
            split_by_group(batches), lambda batch: batch["group"][0].as_py()
        ):
            yield from func(pa.Table.from_batches(group_batches)).to_batches()

    return (
        df.withColumn("group", group_key)
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )
