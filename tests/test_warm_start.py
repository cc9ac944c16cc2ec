import numpy as np

from hemarisk.models import likelihood
from hemarisk.models.blocks import BlockDataset
from hemarisk.models.cox import CoxRegression, WarmStartCox, WarmStart
from hemarisk.models.training import fit_one
from tests.support.cohorts import simulate_cohort, training_set


def test_warm_start_with_new_penalty_reuses_blocks_and_needs_fewer_steps(
    spark, monkeypatch
):
    training = training_set(spark, simulate_cohort(600))
    warm_start = WarmStart()
    calls = []
    fit_one(WarmStartCox(CoxRegression(1.0), warm_start), training)
    derivatives = likelihood.derivatives
    monkeypatch.setattr(
        likelihood, "derivatives", lambda *args: calls.append(1) or derivatives(*args)
    )
    cold_model = fit_one(CoxRegression(0.1), training)
    n_cold_calls = len(calls)
    monkeypatch.setattr(BlockDataset, "pack", None)
    warm_model = fit_one(WarmStartCox(CoxRegression(0.1), warm_start), training)
    assert warm_model.converged and len(calls) - n_cold_calls < n_cold_calls
    np.testing.assert_allclose(
        warm_model.coefficients, cold_model.coefficients, atol=1e-8
    )
