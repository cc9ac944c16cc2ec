"""Sparse storage for a block's feature values, and the matrix products used by linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hemarisk.functions.vectors import gather, span_indexes, to_coo
from hemarisk.operators.statistics import Scaling

# Columns below this density are multiplied using only their stored rows.
RARE_DENSITY_THRESHOLD = 0.03
# Columns above this density are stored as dense arrays.
DENSE_COLUMN_THRESHOLD = 0.5
# Number of rows transposed at a time, sized to fit in the CPU cache.
_CACHE_BLOCK_ROWS = 500


@dataclass(frozen=True)
class SparseMatrix:
    """A column-major sparse matrix that stores only non-zero and missing entries."""

    n_rows: int
    column_lengths: np.ndarray
    packed_rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.MapArray, positions: np.ndarray) -> SparseMatrix:
        """Build a matrix from a batch of vectors, one column per position, without densifying."""
        rows, columns, values = to_coo(vectors, positions)
        entries = np.flatnonzero((columns >= 0) & (values != 0))
        # Keys of up to 16 bits are sorted in linear time.
        sort_keys = columns[entries].astype(np.min_scalar_type(len(positions)))
        entries = entries[np.argsort(sort_keys, kind="stable")]
        lengths = np.bincount(sort_keys, minlength=len(positions))
        return cls(
            len(vectors), lengths, rows[entries].astype(np.uint16), values[entries]
        )

    @property
    def width(self) -> int:
        return len(self.column_lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        return self.packed_rows.astype(np.intp)

    @cached_property
    def columns(self) -> np.ndarray:
        return np.repeat(np.arange(self.width), self.column_lengths)

    @cached_property
    def used_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """The indexes and start offsets of the non-empty columns."""
        nonempty = np.flatnonzero(self.column_lengths > 0)
        lengths = self.column_lengths[nonempty]
        return nonempty, np.cumsum(lengths) - lengths

    @cached_property
    def gaps(self) -> np.ndarray:
        return np.flatnonzero(np.isnan(self.values))

    def select(self, columns: np.ndarray) -> SparseMatrix:
        """Select the given columns, which must be in ascending order."""
        if len(columns) == self.width:
            return self
        lengths = self.column_lengths[columns]
        entries = span_indexes(
            np.cumsum(self.column_lengths)[columns] - lengths, lengths
        )
        return SparseMatrix(
            self.n_rows, lengths, self.packed_rows[entries], self.values[entries]
        )

    def spelled_out(self) -> np.ndarray:
        """Return the matrix as a dense array in column-major order."""
        matrix = np.zeros((self.width, self.n_rows))
        matrix[self.columns, self.rows] = self.values
        return matrix.T


@dataclass(frozen=True)
class MixedMatrix:
    """A matrix stored as the sum of its dense columns (the rows of `full`) and a sparse `rest`.

    Most entries are in the few dense columns, where products need no index lookups. Their missing
    values are stored as 0 in `full` and recorded in `rest`, so fits that impute different medians
    can share the dense columns without copying them.
    """

    full_columns: np.ndarray
    full: np.ndarray
    rest: SparseMatrix

    @classmethod
    def of(cls, matrix: SparseMatrix) -> MixedMatrix:
        columns = np.flatnonzero(
            matrix.column_lengths > DENSE_COLUMN_THRESHOLD * matrix.n_rows
        )
        dense = np.zeros((len(columns), matrix.n_rows))
        lengths = matrix.column_lengths.copy()
        is_sparse = np.ones(len(matrix.values), bool)
        for dense_values, column, end in zip(
            dense, columns, np.cumsum(lengths)[columns], strict=True
        ):
            entries = slice(end - lengths[column], end)
            is_sparse[entries] = is_missing = np.isnan(matrix.values[entries])
            dense_values[matrix.packed_rows[entries]] = np.where(
                is_missing, 0.0, matrix.values[entries]
            )
            lengths[column] = is_missing.sum()
        rows = matrix.packed_rows[is_sparse]
        values = matrix.values[is_sparse]
        return cls(columns, dense, SparseMatrix(matrix.n_rows, lengths, rows, values))

    def select(self, columns: np.ndarray) -> MixedMatrix:
        """Select the given columns, which must be in ascending order."""
        if len(columns) == self.rest.width:
            return self
        is_selected = np.isin(self.full_columns, columns)
        new_indexes = np.searchsorted(columns, self.full_columns[is_selected])
        return MixedMatrix(
            new_indexes, self.full[is_selected], self.rest.select(columns)
        )

    def support(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each column, the total weight of rows with a missing or non-zero value."""
        sparse = self.rest
        sums = np.bincount(sparse.columns, weights[sparse.rows], sparse.width).astype(
            float
        )
        sums[self.full_columns] += (self.full != 0) @ weights
        return sums


def _half_gram_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """Return `H` such that `H + H.T` is the Gram matrix. Entries must be sorted by row."""
    half_gram = np.diag(np.bincount(columns, values**2, width) / 2)
    n_following = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows)) - 1
    pair_starts = np.arange(len(rows))
    for offset in range(1, n_following.max(initial=0) + 1):
        pair_starts = pair_starts[n_following[pair_starts] >= offset]
        flat_indexes = columns[pair_starts] * width + columns[offset:][pair_starts]
        np.add.at(
            half_gram.ravel(),
            flat_indexes,
            values[pair_starts] * values[offset:][pair_starts],
        )
    return half_gram


class StandardizedMatrix:
    """An imputed and scaled matrix. Centering is applied to results, not to stored entries."""

    def __init__(self, matrix: MixedMatrix, scaling: Scaling):
        sparse, scale = matrix.rest, scaling.scale
        self._rest = sparse
        self._full = matrix.full
        self._full_columns = matrix.full_columns
        self._mean = scaling.mean / scale
        self._full_scale = scale[matrix.full_columns]
        self._values = sparse.values / gather(scale, sparse.columns)
        nan_columns = gather(sparse.columns, sparse.gaps)
        self._values[sparse.gaps] = gather(scaling.median, nan_columns) / gather(
            scale, nan_columns
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        sparse = self._rest
        dense_product = (vector[self._full_columns] / self._full_scale) @ self._full
        products = self._values * gather(vector, sparse.columns)
        return (
            dense_product
            + np.bincount(sparse.rows, products, sparse.n_rows)
            - self._mean @ vector
        )

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of all rows."""
        sparse = self._rest
        sums = self._mean * -weights.sum()
        nonempty, starts = sparse.used_columns
        sums[nonempty] += np.add.reduceat(
            self._values * gather(weights, sparse.rows), starts
        )
        sums[self._full_columns] += self._full @ weights / self._full_scale
        return sums

    def leading_sums(self, weights: np.ndarray, counts: Sequence[int]) -> np.ndarray:
        """Return weighted row prefix sums at `counts`, which must ascend to the total row count."""
        sparse = self._rest
        lengths = np.diff(counts, prepend=0)
        segment_ids = np.repeat(np.arange(len(counts)), lengths)
        nonempty = np.flatnonzero(lengths)
        sums = np.outer(-self._mean, np.bincount(segment_ids, weights, len(counts)))
        flat_indexes = sparse.columns * len(counts) + gather(segment_ids, sparse.rows)
        np.add.at(
            sums.ravel(), flat_indexes, self._values * gather(weights, sparse.rows)
        )
        starts = (counts - lengths)[nonempty]
        for column, values, scale in zip(
            self._full_columns, self._full, self._full_scale
        ):
            sums[column, nonempty] += np.add.reduceat(values * weights, starts) / scale
        return np.cumsum(sums, axis=1, out=sums).T

    def second_moments(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix. Weights must be non-negative."""
        sparse = self._rest
        sqrt_weights = np.sqrt(weights)
        values = self._values * gather(sqrt_weights, sparse.rows)
        common_sparse = np.flatnonzero(
            sparse.column_lengths >= RARE_DENSITY_THRESHOLD * sparse.n_rows
        )
        common = np.r_[
            self._full_columns, np.setdiff1d(common_sparse, self._full_columns)
        ]
        slot_by_column = np.full(sparse.width, len(common))
        slot_by_column[common] = np.arange(len(common))
        slots = gather(slot_by_column, sparse.columns)

        # Entries of rare columns are written to a trailing scratch column.
        scaled = np.zeros((sparse.n_rows, len(common) + 1))
        for start in range(0, sparse.n_rows, _CACHE_BLOCK_ROWS):
            row_slice = slice(start, start + _CACHE_BLOCK_ROWS)
            dense = (
                self._full[:, row_slice]
                / self._full_scale[:, None]
                * sqrt_weights[row_slice]
            )
            scaled[row_slice, : len(dense)] = dense.T
        scaled.ravel()[sparse.rows * scaled.shape[1] + slots] = values
        cross_products = np.zeros((sparse.width, scaled.shape[1]))
        cross_products[common] = (scaled.T @ scaled)[:-1]
        for column, start in zip(*sparse.used_columns, strict=True):
            if slot_by_column[column] == len(common):
                entries = slice(start, start + sparse.column_lengths[column])
                cross_products[column] = values[entries] @ gather(
                    scaled, sparse.rows[entries], axis=0
                )

        rare = np.flatnonzero(slots == len(common))
        rare = rare[np.argsort(sparse.packed_rows[rare], kind="stable")]
        half_gram = _half_gram_matrix(
            sparse.rows[rare], sparse.columns[rare], values[rare], sparse.width
        )
        cross_products[common] /= 2
        half_gram[common] += cross_products[:, :-1].T
        half_gram -= np.outer(
            self.weighted_sum(weights) + self._mean * weights.sum() / 2, self._mean
        )
        return half_gram + half_gram.T

    def _cells(
        self, column_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and scaled values of the entries in the selected columns."""
        sparse = self._rest
        selected = np.flatnonzero(column_mask[self._full_columns])
        entry_mask, (index, rows) = column_mask[sparse.columns], np.nonzero(
            self._full[selected]
        )
        values = self._full[selected[index], rows] / self._full_scale[selected[index]]
        columns = np.r_[sparse.columns[entry_mask], self._full_columns[selected[index]]]
        return (
            np.r_[sparse.rows[entry_mask], rows],
            columns,
            np.r_[self._values[entry_mask], values],
        )

    def group_moments(self, weights: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Compute `second_moments` within each row of `groups` by pairing entries per patient."""
        size = groups.shape[1]
        half_gram = np.zeros((*groups.shape, size))
        if not groups.size:
            return half_gram
        slot_by_column = np.full(self._rest.width + 1, -1)
        slot_by_column[groups.ravel()] = np.arange(groups.size)
        rows, columns, values = self._cells(slot_by_column >= 0)
        keys = slot_by_column[columns] // size * self._rest.n_rows + rows
        order = np.argsort(keys)
        keys = keys[order]
        slots = slot_by_column[columns[order]]
        values = values[order]
        weighted = values * gather(weights, rows[order])
        np.add.at(half_gram.ravel(), slots * size + slots % size, weighted * values / 2)
        for offset in range(1, size):
            pair_starts = np.flatnonzero(keys[offset:] == keys[:-offset])
            flat_indexes = (
                slots[pair_starts] * size + slots[pair_starts + offset] % size
            )
            np.add.at(
                half_gram.ravel(),
                flat_indexes,
                weighted[pair_starts] * values[pair_starts + offset],
            )

        mean = np.append(self._mean, 0.0)[groups]
        totals = np.bincount(slots, weighted, groups.size).reshape(groups.shape)
        half_gram -= (totals - mean * weights.sum() / 2)[..., None] * mean[:, None]
        return half_gram + half_gram.swapaxes(1, 2)
