"""Deterministic sampling by patient key, so that retried tasks produce the same samples."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_QUANTILES = 2**16

# Poisson(1) CDF evaluated at 0, 1, 2, ...
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


def _levels(hashes: np.ndarray, seed: tuple[int, ...], samples: range) -> np.ndarray:
    """Return uniform integers below `N_QUANTILES` by multiply-shift hashing, one row per sample."""
    states = np.random.SeedSequence(seed).generate_state(samples.stop, np.uint64)
    multipliers = states[samples.start :] | np.uint64(1)
    return ((multipliers[:, None] * hashes.view(np.uint64)) >> np.uint64(48)).view(
        np.int64
    )


@cache
def _poisson_quantile_table() -> np.ndarray:
    return np.searchsorted(
        _POISSON_CDF, (np.arange(N_QUANTILES) + 0.5) / N_QUANTILES
    ).astype(np.uint8)


def subsample_mask(
    hashes: np.ndarray, seed: tuple[int, ...], fraction: float
) -> np.ndarray:
    """Return a boolean mask that samples `fraction` of the patients by their 64-bit key hashes."""
    return _levels(hashes, seed, range(1))[0] < fraction * N_QUANTILES


def bootstrap_counts(
    hashes: np.ndarray, seed: tuple[int, ...], n_samples: int, start: int = 0
) -> np.ndarray:
    """Return each patient's count in `n_samples` bootstrap resamples, beginning at index `start`.

    Independent Poisson(1) counts are the standard approximation to sampling with replacement when
    no task sees all patients (Oza and Russell 2001).
    """
    return _poisson_quantile_table()[
        _levels(hashes, seed, range(start, start + n_samples))
    ]


def auditable_bootstrap_counts(seed: int, n_samples: int) -> Column:
    """Like `bootstrap_counts`, but reproducible in any SQL engine at the cost of an MD5 per count.

    The count in sample k (1-based) is the quantile at the first 32 bits of MD5('seed:k:id').
    """
    # Hex strings sort in numeric order, so the digest can be compared as a string.
    thresholds = (f"{int(p * 2**32) + 1:08x}" for p in _POISSON_CDF)
    when_clauses = " ".join(
        f"WHEN digest < '{threshold}' THEN {n}Y"
        for n, threshold in enumerate(thresholds)
    )
    prefixes = ", ".join(f"'{seed}:{k + 1}'" for k in range(n_samples))
    digests_sql = (
        f"transform(array({prefixes}), prefix -> md5(concat_ws(':', prefix, id)))"
    )
    return F.expr(
        f"transform({digests_sql}, digest -> CASE {when_clauses} ELSE {len(_POISSON_CDF)}Y END)"
    )
