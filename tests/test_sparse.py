import tracemalloc

import numpy as np
import pytest

from hemarisk.models.sparse import MixedMatrix, SparseMatrix, StandardizedMatrix
from hemarisk.operators.statistics import Scaling


def make_standardized_matrices(n_rows, densities):
    rng = np.random.default_rng(0)
    n_features = len(densities)
    matrix = rng.normal(size=(n_rows, n_features))
    matrix[rng.random(matrix.shape) < 0.1] = np.nan
    matrix[rng.random(matrix.shape) >= densities] = 0
    col_indices, row_indices = np.nonzero(matrix.T)
    nonzero_counts = np.bincount(col_indices, minlength=n_features)
    sparse = SparseMatrix(
        n_rows,
        nonzero_counts,
        row_indices.astype(np.uint16),
        matrix[row_indices, col_indices],
    )
    scaling = Scaling(np.arange(n_features) + 1, *(rng.random((3, n_features)) + 0.5))
    return StandardizedMatrix(MixedMatrix.of(sparse), scaling), scaling.standardize(
        matrix
    )


@pytest.mark.parametrize("n_rows", [0, 1, 1200])
def test_sparse_products_match_dense_matrix(n_rows):
    features, dense = make_standardized_matrices(
        n_rows, np.tile([0.02, 1, 0.2, 0.02, 0.7, 0], 4)
    )
    weights = np.linspace(0, 2, n_rows)
    vector = np.linspace(-1, 1, 24)
    prefix_lengths = np.array([0, n_rows // 3, n_rows // 3, n_rows])
    groups = np.arange(20).reshape(4, 5)
    weighted = dense * weights[:, None]
    moments = dense.T @ weighted
    prefix_sums = [weighted[:length].sum(axis=0) for length in prefix_lengths]
    for actual, expected in [
        (features.times(vector), dense @ vector),
        (features.weighted_sum(weights), weights @ dense),
        (features.leading_sums(weights, prefix_lengths), prefix_sums),
        (features.second_moments(weights), moments),
        (
            features.group_moments(weights, groups),
            [moments[np.ix_(g, g)] for g in groups],
        ),
    ]:
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_second_moments_do_not_densify_sparse_columns():
    features, dense = make_standardized_matrices(
        8000, np.r_[np.ones(10), np.full(490, 0.005)]
    )
    tracemalloc.start()
    features.second_moments(np.ones(len(dense)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < dense.nbytes / 2
