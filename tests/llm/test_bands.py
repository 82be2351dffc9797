from collections import Counter

import numpy as np
import pytest

from spreadloom.llm.bands import BandLayout
from spreadloom.llm.count_min import BAND_BYTES, BLOCK_BYTES

FIELDS = {"hashes": np.uint64, "amounts": np.int32}


def make_random_entries(num_slices, count):
    rng = np.random.default_rng(num_slices)
    return {
        "block": rng.integers(num_slices, size=count),
        "slice": rng.integers(num_slices, size=count),
        "hashes": rng.integers(2**64, size=count, dtype=np.uint64),
        "amounts": rng.integers(-9, 9, count, np.int32),
    }


def to_sorted_records(entries):
    return sorted(
        zip(*(entries[name].tolist() for name in ("block", "slice", *FIELDS)))
    )


@pytest.mark.parametrize("along", ["slice", "block"])
@pytest.mark.parametrize("count", [0, 1, 500])
@pytest.mark.parametrize(
    "slices, most", [(1, 0), (3, 0), (9, 9), (23, 5), (30_000_000, 4096)]
)
def test_entries_round_trip_through_rows(slices, most, count, along):
    layout = BandLayout(slices, most)
    entries = make_random_entries(slices, count)
    assert to_sorted_records(
        layout.entries(layout.rows(entries, along), FIELDS, along)
    ) == to_sorted_records(entries)


@pytest.mark.parametrize("most", [0, 7, 23])
def test_processes_whole_slice_across_arrow_batches(spark, most):
    layout = BandLayout(23, most)
    entries = make_random_entries(23, 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def with_slice_size(group):
        return group | {
            "amounts": np.full_like(group["amounts"], len(group["amounts"]))
        }

    result_df = layout.answer(
        session.createDataFrame(layout.rows(entries)), FIELDS, with_slice_size, FIELDS
    )
    slice_sizes = Counter(entries["slice"])
    expected = entries | {
        "amounts": np.array([slice_sizes[slice_id] for slice_id in entries["slice"]])
    }
    assert to_sorted_records(
        layout.entries(result_df.toArrow(), FIELDS)
    ) == to_sorted_records(expected)


def test_fan_outs_stay_below_5000_at_100_tb():
    layout = BandLayout(10**14 // BLOCK_BYTES, BLOCK_BYTES // BAND_BYTES)
    assert max(layout.count, layout.span) < 5000
