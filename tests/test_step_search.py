import numpy as np
import pytest

from hemarisk.models import cox, likelihood
from hemarisk.operators.statistics import NO_FOLD
from tests.support.cohorts import simulate_cohort, training_set


@pytest.mark.parametrize(("size", "n_tried"), [(0.7, [3]), (30, [3, 7])])
def test_line_search_tries_small_steps_only_after_overshoot(
    spark, monkeypatch, size, n_tried
):
    training = training_set(spark, simulate_cohort(300), columns=["strong"])
    fit_states = {
        NO_FOLD: likelihood.FitState(
            training.scalings[NO_FOLD], np.zeros(1), np.full(1, size)
        )
    }
    original_try_steps = likelihood.try_steps
    recorded_objectives = []

    def spy_try_steps(*args):
        recorded_objectives.append(original_try_steps(*args))
        return recorded_objectives[-1]

    monkeypatch.setattr(likelihood, "try_steps", spy_try_steps)
    with cox._blocks(training, [NO_FOLD]) as blocks:
        best_step = original_try_steps(blocks, fit_states)[NO_FOLD].argmax()
        cox.CoxRegression(penalty=0)._take_best_steps(blocks, fit_states)
    assert fit_states[NO_FOLD].step == best_step
    assert [len(objectives[NO_FOLD]) for objectives in recorded_objectives] == n_tried
