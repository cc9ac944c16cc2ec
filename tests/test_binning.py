import tracemalloc

import numpy as np

from tests.support.binned import make_binned_block

N, WIDTH = 8000, 400


def test_bins_sparse_features_without_densifying():
    binning, features, expected_codes = make_binned_block(N, np.full(WIDTH, 0.01))
    tracemalloc.start()
    packed = binning.pack(features)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 12 * N * WIDTH
    np.testing.assert_array_equal(binning.codes(0, packed), expected_codes)
