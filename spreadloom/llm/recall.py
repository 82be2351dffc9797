"""Recall estimation for similarity search, using brute force on a growing sample of probes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spreadloom.llm.multi_index import (
    find_similar_pairs,
    lower_bound,
    split_batches,
    normalize_vectors,
)
from spreadloom.llm.texts import cache_per_worker

_FIRST_PROBES, _GROWTH = 512, 4


class RecallEstimate(NamedTuple):
    """Recall over the probes' true links, with its 95% lower confidence bound."""

    n_links: int = 0
    share: float | None = None
    at_least: float | None = None

    def misses(self, target: float) -> bool:
        return self.n_links > 0 and self.share < target

    def proves(self, target: float) -> bool:
        return self.n_links > 0 and self.at_least >= target


class RecallProbes:
    """A bounded random sample of vectors whose ground-truth link counts are computed lazily."""

    def __init__(self, vectors: DataFrame, sample: pa.Table, threshold: float) -> None:
        self._vectors = vectors
        self._sample = sample
        self._threshold = threshold
        self._expected: dict[int, int] = {}
        self.used = 0

    def measure(self, links: DataFrame, target: float) -> RecallEstimate:
        """Add probes until the target recall is confirmed or missed, or the sample is exhausted."""
        probe_nodes = links.sparkSession.createDataFrame(self._sample.select(["node"]))
        probe_links = links.join(broadcast(probe_nodes), "node")
        found_counts = dict(probe_links.groupBy("node").sum("n_links").collect())
        while True:
            recall = self._compare(found_counts)
            if (
                recall.proves(target)
                or recall.misses(target)
                or self.used == len(self._sample)
            ):
                return recall
            probes = self._sample[self.used : max(_FIRST_PROBES, _GROWTH * self.used)]
            self._expected |= _count_true_links(self._vectors, probes, self._threshold)
            self.used += len(probes)

    def _compare(self, found_counts: dict[int, int]) -> RecallEstimate:
        """Return the lower of micro-averaged (per link) and macro-averaged (per probe) recall.

        A probe's links are not independent, so the confidence bound uses the number of probes
        with links as its sample size.
        """
        if not self._expected:
            return RecallEstimate()
        nodes = sorted(self._expected)
        actual, expected = np.array(
            [(found_counts.get(node, 0), self._expected[node]) for node in nodes]
        ).T
        recall = float(
            min((actual / expected).mean(), actual.sum() / expected.sum(), 1)
        )
        return RecallEstimate(
            int(expected.sum()), recall, float(lower_bound(recall, len(expected)))
        )


def _count_true_links(
    vectors: DataFrame, probes: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each probe's similar rows, excluding identical vectors. Omit probes with no links."""
    get_probe_groups = cache_per_worker(
        vectors.sparkSession,
        _group_by_label_and_width,
        probes.take(np.arange(len(probes))),
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_groups = _group_by_label_and_width(batch)
            for key in batch_groups.keys() & get_probe_groups().keys():
                (probe_nodes, _, probe_vectors), (
                    batch_nodes,
                    copies,
                    batch_vectors,
                ) = (get_probe_groups()[key], batch_groups[key])
                totals = np.zeros(len(probe_nodes), np.int64)
                for probe_idx, match_idx in find_similar_pairs(
                    probe_vectors, batch_vectors, threshold
                ):
                    np.add.at(
                        totals,
                        probe_idx,
                        copies[match_idx]
                        * (probe_nodes[probe_idx] != batch_nodes[match_idx]),
                    )
                yield pa.record_batch({"node": probe_nodes, "n": totals}).filter(
                    totals > 0
                )

    return dict(
        vectors.mapInArrow(count_matches, "node long, n long")
        .groupBy("node")
        .sum("n")
        .collect()
    )


def _group_by_label_and_width(
    rows: pa.Table | pa.RecordBatch,
) -> dict[tuple, tuple[np.ndarray, ...]]:
    """Return the nodes, copy counts and unit vectors for each (label, width) group."""
    group_indices = (
        rows.select(["label", "width"]).to_pandas().groupby(["label", "width"]).indices
    )
    groups = {key: rows.take(indices) for key, indices in group_indices.items()}
    return {
        key: (
            group["node"].to_numpy(),
            group["copies"].to_numpy(),
            normalize_vectors(group["vector"]),
        )
        for key, group in groups.items()
    }
