"""A block of random features with its binning, for tests that need no cluster."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from hemarisk.models.sparse import SparseMatrix
from hemarisk.models.trees import Binning


def make_binned_block(n_rows, shares):
    """The binning of fold 0, features that the given shares of patients have, and their codes.

    Every fourth feature is also cut below zero, and some values lie on a cut or are missing.
    """
    random = np.random.default_rng(0)
    positions = np.arange(len(shares)) + 1
    matrix = random.normal(1, size=(n_rows, len(shares))).round(1)
    matrix[random.random(matrix.shape) < 0.1] = np.nan
    matrix[random.random(matrix.shape) >= shares] = 0
    columns, rows = np.nonzero(matrix.T)
    lengths = np.bincount(columns, minlength=len(shares))
    features = SparseMatrix(
        n_rows, lengths, rows.astype(np.uint16), matrix[rows, columns]
    )

    thresholds = [
        np.array([-0.5, 0, 0.5, 1, 2])[position % 4 :] for position in positions
    ]
    found = pd.DataFrame({"fold": 0, "position": positions, "thresholds": thresholds})
    medians = random.normal(1, size=len(shares))
    training = SimpleNamespace(
        positions=positions,
        scalings={0: SimpleNamespace(median=medians)},
        statistics=SimpleNamespace(thresholds=lambda *_: found),
    )
    binning = Binning.learn(training, [0], 32)
    return binning, features, binning.cuts[0].encode(matrix, medians)
