import numpy as np
import pytest
from hemarisk.operators.statistics import NO_FOLD
from tests.support.cohorts import simulate_cohort, training_set

RNG = np.random.default_rng(3)
# Use multiples of a power of two so that shifting the values introduces no rounding error.
FEATURES = {
    "uniform": RNG.integers(0, 10 * 2**20, 900) / 2**20,
    "rare": np.where(RNG.random(900) < 0.1, RNG.integers(1, 2**10, 900) / 2**10, 0),
    "signed": RNG.choice([-3, -1, 0, 0, 0, 2, 2, 7, 9], 900).astype(float),
}


def thresholds(spark, features, folds=(NO_FOLD,), **options):
    training = training_set(
        spark, simulate_cohort(900, n_folds=3).assign(**features), folds, [*features]
    )
    result = training.statistics.thresholds(folds, 32, **options)
    return {
        (fold, list(features)[position - 1]): cuts
        for fold, position, cuts in result.values
    }


def test_bins_have_equal_frequency_on_training_split(spark):
    actual = thresholds(spark, FEATURES, (1,))
    values = np.sort(FEATURES["uniform"][np.arange(900) % 3 != 1])
    bin_starts = -(-np.arange(1, 32) * len(values) // 32)
    np.testing.assert_array_equal(
        actual[1, "uniform"], (values[bin_starts - 1] + values[bin_starts]) / 2
    )
    assert actual[1, "signed"].tolist() == [-2, -0.5, 1, 4.5, 8]


def test_thresholds_include_zero_when_requested_and_ignore_rounding_error(spark):
    noisy = np.where(np.arange(900) % 2, 0.3, 0.1 + 0.2) * (np.arange(900) > 200)
    features = {
        "around": FEATURES["uniform"] - 3.3,
        "noisy": noisy,
        "gaps": np.full(900, np.nan),
    }
    actual = thresholds(spark, features, at_zero=True)
    assert 0 in actual[NO_FOLD, "around"] and actual[NO_FOLD, "noisy"].tolist() == [0]
    assert (NO_FOLD, "gaps") not in actual
