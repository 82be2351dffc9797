"""Inverted multi-index (Babenko and Lempitsky, 2012): product quantization of unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lloyd iterations. Codebook quality only affects search cost, as recall is measured after fitting.
_K_MEANS_ITERATIONS = 12
_BATCH_ROWS = 1024
# Generate enough synthetic neighbours for the recall target to allow this many misses, up to a cap.
_PLANTED_MISSES, _MOST_PLANTED = 80, 1 << 15
# Standard normal quantile for one-sided 95% confidence.
_Z_SCORE_95 = 1.645


def lower_bound(proportion: np.ndarray | float, trials: int) -> np.ndarray | float:
    """Return the Wilson score lower bound for a proportion observed over ``trials`` trials."""
    margin = _Z_SCORE_95 * np.sqrt(
        proportion * (1 - proportion) * trials + _Z_SCORE_95**2 / 4
    )
    return (proportion * trials + _Z_SCORE_95**2 / 2 - margin) / (
        trials + _Z_SCORE_95**2
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of unit vector pairs with similarity of at least ``min_cosine``.

    Vectors are compared block by block to bound memory use.
    """
    for i, j in product(
        range(0, len(left), _BATCH_ROWS), range(0, len(right), _BATCH_ROWS)
    ):
        left_idx, right_idx = np.nonzero(
            left[i : i + _BATCH_ROWS] @ right[j : j + _BATCH_ROWS].T >= min_cosine
        )
        yield left_idx + i, right_idx + j


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into matrix rows, zero-padded to at least ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class MultiIndex:
    """Index with one codebook per half of a vector. Each pair of codewords defines a cell."""

    def __init__(self, first_codebook: np.ndarray, second_codebook: np.ndarray) -> None:
        self.codebooks = first_codebook, second_codebook
        self.width = first_codebook.shape[1] + second_codebook.shape[1]
        self.n_cells = len(first_codebook) * len(second_codebook)

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Run k-means independently on each half of the vectors in a shuffled sample."""
        return cls(
            *(
                _fit_k_means(half, n_codewords)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells, nearest first, using multi-sequence traversal.

        With both codebooks sorted by distance, distances increase along every row and column of the
        grid. The next cell is therefore the closest of the first unvisited cells of each row.
        """
        halves = np.array_split(vectors[:, : self.width], 2, axis=1)
        (row_codes, row_costs), (column_codes, column_costs) = (
            _nearest_codewords(half, codebook, k)
            for half, codebook in zip(halves, self.codebooks)
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros(row_codes.shape, np.int64)
        frontier = row_costs + column_costs[:, :1]
        cells = np.empty((len(vectors), k), np.int64)
        for step in range(k):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            row_code = row_codes[vector_idx, row]
            column_code = column_codes[vector_idx, column]
            cells[:, step] = row_code * len(self.codebooks[1]) + column_code
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_costs[vector_idx, row] + column_costs[vector_idx, column + 1]
            )
        return cells

    def cells_for_recall(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells must be probed to achieve ``recall`` with high confidence.

        Recall is measured on the worst case: synthetic neighbours at exactly ``cosine`` similarity
        to vectors from a shuffled sample. They are generated both along differences between sample
        vectors, which cross the most cells when intrinsic dimensionality is low, and along random
        directions.
        """
        if recall >= 1:
            return self.n_cells
        rng = np.random.default_rng(0)
        n_queries = min(math.ceil(_PLANTED_MISSES / (1 - recall)), _MOST_PLANTED)
        queries, first, second = sample[rng.integers(len(sample), size=(3, n_queries))]
        direction_sets = first - second, rng.standard_normal(queries.shape)
        neighbour_sets = (
            _rotate_towards(queries, directions, cosine)
            for directions in direction_sets
        )
        return max(
            self._cells_to_reach(queries, neighbours, recall)
            for neighbours in neighbour_sets
        )

    def _cells_to_reach(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        neighbour_cells = self.nearest_cells(neighbours, 1)
        k = 1
        while True:
            k = min(4 * k, self.n_cells)
            recall_at_k = (self.nearest_cells(queries, k) == neighbour_cells).sum(
                axis=0
            ).cumsum() / len(queries)
            meets_target = (lower_bound(recall_at_k, len(queries)) >= recall) | (
                recall_at_k == 1
            )
            if meets_target.any():
                return int(meets_target.argmax()) + 1


def _rotate_towards(
    vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards a direction until its similarity to the original is ``cosine``."""
    orthogonal = directions - vectors * (directions * vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, minus each point's own squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _nearest_codewords(
    points: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _codeword_distances(points, codebook)
    codes = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return codes, np.take_along_axis(distances, codes, axis=1)


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    codebook = points[:n_clusters].copy()
    batches = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(_K_MEANS_ITERATIONS):
        codes = np.concatenate(
            [_codeword_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        sizes = np.bincount(codes, minlength=len(codebook))
        np.add.at(sums, codes, points)
        codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook
