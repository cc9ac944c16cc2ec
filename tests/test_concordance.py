import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemarisk.operators import dominance
from hemarisk.operators.approximate import compute_concordance_bounds
from hemarisk.operators.concordance import (
    bootstrap_concordance,
    concordance,
    evaluate_risk,
)
from hemarisk.operators.curves import with_censoring_weights
from hemarisk.operators.dominance import Points, sum_dominated_mass, aggregate_pair_sums
from tests.support import brute_force
from tests.support.cohorts import simulate_cohort, to_spark
from tests.support.compare import to_pandas

EIGHT_PATIENTS = pd.DataFrame(
    {
        "id": list("abcdefgh"),
        "os_years": [1.0, 2, 2, 3, 4, 5, 8, 9],
        "os_status": [True, False, True, True, False, True, True, False],
        "risk": [0.9, 0.4, 0.7, 0.2, 0.2, 0.5, 0.1, 0.6],
    }
)
points = st.lists(st.tuples(st.integers(-4, 4), st.integers(-9, 9)), max_size=40)


def weighted(n_patients):
    patients = simulate_cohort(n_patients)
    return patients.assign(weight=brute_force.censoring_weights(patients, patients))


@settings(deadline=None, database=None)
@given(points, points)
def test_dominated_mass_matches_brute_force(mass_points, query_points):
    (x, y), (query_x, query_y) = (
        np.reshape(coords, (-1, 2)).T for coords in (mass_points, query_points)
    )
    weights = np.arange(2.0 * len(x)).reshape(-1, 2)
    dominated = (x > query_x[:, None]) & (y < query_y[:, None])
    totals = sum_dominated_mass(Points(x, y, weights), query_x, query_y)
    np.testing.assert_array_equal(totals, dominated @ weights)


def test_pair_counts_are_exact_beyond_double_precision(spark):
    n = 3_000_000_001

    def to_weighted_points(batch):
        x = batch["x"].to_numpy()
        weights = np.full((len(batch), 1), float(n))
        return [Points(x, -x, weights)] * 2

    df = spark.range(2).selectExpr("double(id) AS x")
    n_pairs = (
        aggregate_pair_sums(df, [], ["x"], to_weighted_points, ["pairs"])
        .first()
        .whole_pairs
    )
    assert n_pairs == n * n != float(n * n)


def test_weights_and_cindex_match_hand_computed_values(spark):
    patients_df = to_spark(spark, EIGHT_PATIENTS)
    weights = to_pandas(with_censoring_weights(patients_df, patients_df), "id")[
        "weight"
    ]
    np.testing.assert_allclose(weights, [1, 0, 1.44, 1.44, 0, 2.56, 0, 0])
    score = evaluate_risk(patients_df, patients_df).first()
    assert (score.n_comparable, score.n_concordant, score.n_tied) == (20, 15, 1)
    assert (score.method, score.cindex) == ("ipcw", pytest.approx(20.36 / 26.52))


@pytest.mark.parametrize("training", ["id IN ('a', 'b')", "id = 'a'", "false"])
def test_undefined_weights_fall_back_to_harrell(spark, training):
    patients_df = to_spark(spark, EIGHT_PATIENTS)
    score = evaluate_risk(patients_df, patients_df.where(training)).first()
    assert (score.method, score.cindex) == ("harrell", pytest.approx(0.775))


def test_cindex_is_null_without_comparable_pairs(spark):
    patients_df = to_spark(spark, EIGHT_PATIENTS.assign(os_years=1.0, os_status=True))
    assert evaluate_risk(patients_df, patients_df).first().cindex is None


def test_bootstrap_batches_resamples_to_limit_task_memory(spark, monkeypatch):
    n_patients = 2500
    n_resamples = 810
    original_sum_slices = dominance._sum_slices
    patients_df = to_spark(
        spark,
        weighted(n_patients).assign(name="strong", risk=lambda pdf: pdf["strong"]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            "hemarisk.operators.concordance.RESAMPLES_PER_BAND",
            n_resamples,
            raising=False,
        )
        unbatched_score = bootstrap_concordance(
            patients_df, ["name"], n_resamples
        ).first()

    def sum_slices_with_memory_check(*args):
        pa.array(np.zeros(1))
        tracemalloc.start()
        yield from original_sum_slices(*args)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak_bytes > 8 * n_patients * n_resamples:
            raise MemoryError(f"a task took {peak_bytes} bytes")

    monkeypatch.setattr(dominance, "_sum_slices", sum_slices_with_memory_check)
    score = bootstrap_concordance(patients_df, ["name"], n_resamples).first()
    assert score.std_error == pytest.approx(unbatched_score.std_error, rel=1e-9)


@pytest.mark.parametrize("max_width", [0.005, 0.0])
def test_bounds_contain_exact_cindex(spark, max_width):
    patients = weighted(2000)
    feature_names = ("strong", "flag", "constant")
    stacked = pd.concat(
        patients.assign(feature=name, risk=patients[name]) for name in feature_names
    )
    bounds = compute_concordance_bounds(to_spark(spark, stacked), max_width).collect()
    assert len(bounds) == len(feature_names)
    for row in bounds:
        _, exact_cindex = brute_force.concordance(
            patients, patients[row.feature], patients
        )
        assert row.cindex_low - 1e-12 <= exact_cindex <= row.cindex_high + 1e-12
        assert row.cindex_high - row.cindex_low <= max_width
