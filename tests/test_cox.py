import math

import numpy as np
import pandas as pd
import pytest

from hemarisk.cluster import materialize, create_small_df
from hemarisk.models.blocks import Block, RiskSets
from hemarisk.models.carriers import carrier_hazard_ratios
from hemarisk.models.cox import CoxRegression, LinearModel
from hemarisk.models.training import FitError, TrainingSet, fit_one, predict
from hemarisk.operators.statistics import NO_FOLD, Scaling
from tests.support import brute_force
from tests.support.cohorts import simulate_cohort, training_set
from tests.support.compare import to_pandas


def test_fit_matches_closed_form_solution(spark):
    patients = simulate_cohort(3).assign(
        os_years=[1.0, 2.0, 3.0], os_status=True, flag=[1.0, 0.0, 1.0]
    )
    model = fit_one(
        CoxRegression(penalty=0), training_set(spark, patients, columns=["flag"])
    )
    assert model.uncentered().risks(np.ones((1, 1))) == pytest.approx(
        [-math.log(2) / 2]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"os_status": False},
        {"noise": lambda pdf: 2 * pdf["strong"]},
        {"flag": lambda pdf: (~pdf["os_status"] & (pdf["noise"] > 0)).astype(float)},
        {"strong": lambda pdf: -pdf["os_years"].rank()},
    ],
    ids=["no deaths", "collinear", "group without deaths", "perfect order"],
)
def test_unpenalized_fit_requires_unique_finite_optimum(spark, change):
    with pytest.raises(FitError, match="finite optimum"):
        fit_one(
            CoxRegression(penalty=0),
            training_set(spark, simulate_cohort(60).assign(**change)),
        )


def test_penalized_fit_without_events_has_zero_coefficients(spark):
    model = fit_one(
        CoxRegression(),
        training_set(spark, simulate_cohort(20).assign(os_status=False)),
    )
    assert not model.coefficients.any()


def test_fit_reports_non_convergence_at_max_iterations(spark):
    assert not fit_one(
        CoxRegression(max_iterations=1), training_set(spark, simulate_cohort(60))
    ).converged


def gradient(patients, matrix, coefficients):
    """Return the objective's gradient at penalty 1. Its norm bounds the distance to the optimum."""
    return brute_force.cox_gradient(patients, matrix, coefficients) - coefficients


def sparse_training_set(spark, patients, matrix, min_variance=None):
    vectors = [
        {int(j) + 1: float(row[j]) for j in np.flatnonzero(row)} for row in matrix
    ]
    rows = zip(
        patients["id"],
        *brute_force.get_survival_labels(patients),
        patients["fold"],
        vectors,
    )
    schema = "id string, os_years double, os_status boolean, fold int, features map<int, double>"
    features_df = materialize(create_small_df(spark, rows, schema))
    return TrainingSet.prepare(features_df, matrix.shape[1], (), min_variance)


def test_converges_with_thousands_of_sparse_collinear_features(spark):
    patients = simulate_cohort(2500)
    rng = np.random.default_rng(0)
    gene_flags = rng.random((len(patients), 260)) < 0.008
    matrix = np.c_[patients["strong"], np.tile(gene_flags, 20)]
    model = fit_one(
        CoxRegression(), sparse_training_set(spark, patients, matrix, 0.001)
    )
    assert model.converged and len(model.coefficients) == 5201
    standardized = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    assert np.linalg.norm(gradient(patients, standardized, model.coefficients)) < 1e-4


def test_extreme_log_hazard_is_not_clipped(spark):
    patients = simulate_cohort(300)
    patients.loc[0, ["strong", "os_years", "os_status"]] = [550.0, -1.0, True]
    training = training_set(spark, patients, columns=["strong"])
    model = fit_one(CoxRegression(penalty=1e-9), training)
    [expected_coefficient], _ = brute_force.fit_cox(
        patients[1:], patients[["strong"]][1:], 0.0
    )
    assert model.uncentered().risks(np.array([[550.0]])) == pytest.approx(
        [550 * expected_coefficient]
    )
    assert 550 * expected_coefficient > 350


@pytest.mark.parametrize("rounding", [-1e-14, 0.0, 1e-14])
@pytest.mark.parametrize("floor", [0.0, 3e-100])
def test_cumulative_hazard_preserves_tiny_increment_despite_rounding_error(
    rounding, floor
):
    time = np.array([2.0, 1.0])
    increments = np.array([1e20, 1e-100])
    block = Block(
        np.arange(2), time, np.ones(2, bool), np.zeros(2), np.array([1, 2]), {}, None
    )
    risk_sets = RiskSets(hazard=increments.sum() * (1 + rounding) + floor, floor=floor)
    np.testing.assert_allclose(
        risk_sets.cumulative_hazard(block, increments), [1e20, 1e-100 + floor]
    )


@pytest.mark.parametrize("width", [5, 2000])
def test_unpenalized_fit_rejects_collinear_features_at_any_width(spark, width):
    patients = simulate_cohort(12_000).assign(os_status=True)
    rng = np.random.default_rng(0)
    matrix = (
        rng.random((len(patients), width)) < np.linspace(0.003, 0.01, width)
    ).astype("i1")
    one_step_estimator = CoxRegression(penalty=0, max_iterations=1, tolerance=1e3)
    assert fit_one(
        one_step_estimator, sparse_training_set(spark, patients, matrix)
    ).converged
    matrix[:, -1] = matrix[:, 0] + matrix[:, width // 5]
    with pytest.raises(FitError, match="collinear"):
        fit_one(CoxRegression(penalty=0), sparse_training_set(spark, patients, matrix))


def test_converges_with_100k_sparse_features(spark):
    patients = simulate_cohort(3000)
    rng = np.random.default_rng(0)
    n_features = 100_000
    col_indices = np.sort(
        rng.integers(0, n_features - 100, (3000, 100)), axis=1
    ) + np.arange(100)
    vectors = ({int(index) + 1: 1.0 for index in row} for row in col_indices)
    rows = zip(
        patients["id"],
        *brute_force.get_survival_labels(patients),
        patients["fold"],
        vectors,
    )
    schema = "id string, os_years double, os_status boolean, fold int, features map<int, double>"
    identity_scaling = Scaling(
        np.arange(n_features) + 1,
        np.zeros(n_features),
        np.zeros(n_features),
        np.ones(n_features),
    )
    features_df = materialize(create_small_df(spark, rows, schema))
    training = TrainingSet(
        features_df, {NO_FOLD: identity_scaling}, {NO_FOLD: 3000}, statistics=None
    )
    model = fit_one(CoxRegression(penalty=100), training)
    risks = model.coefficients[col_indices].sum(axis=1)
    residuals = brute_force.cox_gradient(patients, np.eye(3000), risks)
    penalized_gradient = (
        np.bincount(col_indices.ravel(), residuals.repeat(100), n_features)
        - 100 * model.coefficients
    )
    assert model.converged and np.linalg.norm(penalized_gradient) / 100 < 1e-4
    predicted_risks = to_pandas(predict(model, features_df), "id")["risk"]
    np.testing.assert_allclose(predicted_risks[patients["id"]], risks, atol=1e-9)


def test_linear_model_jvm_predictions_match_numpy(spark):
    patients = simulate_cohort(300).assign(noise=lambda pdf: pdf["noise"] + 1000)
    training = training_set(spark, patients).restrict([1, 2, 4, 5])
    model = LinearModel(training.scalings[NO_FOLD], np.array([0.5, -2.0, 0.3, 1.0]))
    predictions_df = predict(model, training.patients)
    assert "Arrow" not in predictions_df._jdf.queryExecution().executedPlan().toString()
    expected_risks = model.risks(
        patients[["strong", "gappy", "noise", "constant"]].to_numpy()
    )
    np.testing.assert_allclose(
        to_pandas(predictions_df, "id")["risk"][patients["id"]],
        expected_risks,
        atol=1e-9,
    )

    entries = [(1, 0.1), (2, 1e9), (4, 0.7), (5, 1e-3), (99, 5.0)]
    equivalent_rows = zip(
        [entries, entries[::-1], entries[1:4] + entries[:1] + [(3, 0.0)]]
    )
    equivalent_df = create_small_df(spark, equivalent_rows, "features map<int, double>")
    assert predict(model, equivalent_df).distinct().count() == 1


@pytest.mark.parametrize("n_times", [3, 900])
def test_rare_and_common_gene_hazard_ratios_match_univariate_fits(
    spark, monkeypatch, n_times
):
    monkeypatch.setattr("hemarisk.models.blocks.BLOCK_ROWS", 400)
    rng = np.random.default_rng(1)
    is_carrier = rng.random((1500, 8)) < [0, 0.002, 0.02, 0.03, 0.06, 0.1, 0.95, 1]
    time = rng.exponential(
        np.exp(-is_carrier.astype(int) @ [0, 1, 4, -3, 0.5, 0, -2, 0])
    )
    time = time.argsort().argsort() * n_times // 1500
    event = rng.random(1500) < 0.6
    vectors = (
        [(int(gene) + 1, 1.0) for gene in np.flatnonzero(patient_flags)]
        for patient_flags in is_carrier
    )
    rows = zip(map(str, range(1500)), map(float, time), event, vectors)
    schema = "id string, os_years double, os_status boolean, features map<int, double>"
    actual = to_pandas(
        carrier_hazard_ratios(create_small_df(spark, rows, schema), 8), "position"
    )
    patients = pd.DataFrame({"os_years": time, "os_status": event})
    for gene_flags, (_, row) in zip(is_carrier.T, actual.iterrows(), strict=True):
        [coefficient], [[information]] = brute_force.fit_cox(
            patients, gene_flags[:, None], 1.0
        )
        expected = [np.exp(coefficient), information**-0.5]
        np.testing.assert_allclose(
            row[["hazard_ratio", "std_error"]], expected, rtol=1e-8
        )
