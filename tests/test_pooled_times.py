from dataclasses import replace

import numpy as np

from hemarisk.models import cox, likelihood
from hemarisk.models.training import fit_one
from hemarisk.operators.statistics import NO_FOLD
from tests.support.cohorts import simulate_cohort, training_set


def test_pooled_event_times_bound_information_matrix_and_preserve_optimum(
    spark, monkeypatch
):
    monkeypatch.setattr("hemarisk.models.blocks.BLOCK_ROWS", 400)
    patients = simulate_cohort(4000)
    patients["os_years"] += (
        np.random.default_rng(1).integers(0, 10, len(patients)) / 1000
    )
    training = training_set(spark, patients)
    model = fit_one(cox.CoxRegression(), training)
    fit_state = cox._warm_start_point(model, model.scaling)
    with cox._blocks(training, [NO_FOLD]) as blocks:
        feature_groups = cox._build_feature_groups(blocks, training)
        cox.CoxRegression()._take_best_steps(blocks, {NO_FOLD: fit_state})
        exact, pooled = (
            likelihood.derivatives(blocks, {NO_FOLD: state}, feature_groups)[NO_FOLD]
            for state in (fit_state, replace(fit_state, pools_times=True))
        )
    np.testing.assert_array_equal(pooled.gradient, exact.gradient)
    relative_excess = (
        np.linalg.eigvalsh(pooled.information - exact.information)
        / exact.information.max()
    )
    assert relative_excess.min() > -1e-12 and 1e-9 < relative_excess.max() < 1e-3

    monkeypatch.setattr(cox, "LARGE_COHORT", 0)
    large_cohort_model = fit_one(cox.CoxRegression(), training)
    np.testing.assert_allclose(
        large_cohort_model.coefficients, model.coefficients, atol=1e-8
    )
