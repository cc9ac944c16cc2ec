import numpy as np

from hemarisk.models import cox, likelihood
from tests.support.cohorts import simulate_cohort, training_set

FOLDS = range(5)


def test_large_cohort_folds_converge_to_same_optima_in_fewer_steps(spark, monkeypatch):
    training = training_set(spark, simulate_cohort(20_000, n_folds=5), FOLDS)
    original_derivatives = likelihood.derivatives
    steps = []
    monkeypatch.setattr(
        likelihood,
        "derivatives",
        lambda *args: steps.extend(args[1]) or original_derivatives(*args),
    )
    baseline_models = cox.CoxRegression().fit(training, FOLDS).models
    n_baseline_steps = len(steps)
    monkeypatch.setattr(cox, "LARGE_COHORT", 0, raising=False)
    large_cohort_models = cox.CoxRegression().fit(training, FOLDS).models
    assert (
        large_cohort_models.keys() == baseline_models.keys()
        and len(steps) - n_baseline_steps < n_baseline_steps
    )
    for fold, model in large_cohort_models.items():
        assert model.converged
        np.testing.assert_allclose(
            model.coefficients, baseline_models[fold].coefficients, atol=1e-8
        )
