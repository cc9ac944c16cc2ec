"""Brute-force reference implementations over all pairs or times, for a few hundred patients."""

import numpy as np
import pandas as pd


def get_survival_labels(patients: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return patients["os_years"].to_numpy(), patients["os_status"].to_numpy(bool)


def censoring_weights(patients: pd.DataFrame, training: pd.DataFrame) -> np.ndarray:
    """Return squared inverse probability of censoring weights (IPCW), or NaN where undefined."""
    time, event = get_survival_labels(training)
    censoring_times = np.unique(time[~event])
    factors = np.array(
        [
            (time > t).sum() / ((time > t).sum() + ((time == t) & ~event).sum())
            for t in censoring_times
        ]
    )
    weights = []
    for t, died in zip(*get_survival_labels(patients)):
        p_uncensored = factors[censoring_times <= t].prod()
        is_defined = p_uncensored > 0 and (time >= t).any()
        weights.append(
            0.0 if not died or t >= 7 else p_uncensored**-2 if is_defined else np.nan
        )
    return np.array(weights)


def pair_scores(patients: pd.DataFrame, risk) -> tuple[np.ndarray, np.ndarray]:
    """Return the comparable-pair mask and the matrix of pairwise concordance scores."""
    time, event = get_survival_labels(patients)
    comparable = event[:, None] & (
        (time > time[:, None]) | ((time == time[:, None]) & ~event)
    )
    difference = np.subtract.outer(np.asarray(risk), np.asarray(risk))
    return (
        comparable,
        np.where(np.abs(difference) <= 1e-8, 0.5, difference > 0) * comparable,
    )


def concordance(
    patients: pd.DataFrame, risk, training: pd.DataFrame
) -> tuple[str, float]:
    comparable, scores = pair_scores(patients, risk)
    weights = censoring_weights(patients, training)
    if weights @ comparable.sum(axis=1) > 0:
        return "ipcw", weights @ scores.sum(axis=1) / (weights @ comparable.sum(axis=1))
    return "harrell", scores.sum() / comparable.sum() if comparable.any() else np.nan


def cumulative_hazard(
    patients: pd.DataFrame, eval_times, hazards=None, counts=None
) -> np.ndarray:
    """Return the Breslow estimate at `eval_times`, or Nelson-Aalen if `hazards` is omitted."""
    time, event = get_survival_labels(patients)
    counts = np.ones(len(time)) if counts is None else counts
    at_risk = (time >= time[event, None]) @ (
        counts if hazards is None else counts * hazards
    )
    return (time[event] <= np.asarray(eval_times)[:, None]) @ (counts[event] / at_risk)


def kaplan_meier_survival(patients: pd.DataFrame, eval_time: float) -> float:
    time, event = get_survival_labels(patients)
    event_times = np.unique(time[event & (time <= eval_time)])
    return np.prod(
        [1 - (event & (time == t)).sum() / (time >= t).sum() for t in event_times]
    )


def fit_cox(
    patients: pd.DataFrame, matrix, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cox coefficients and penalized information via damped Newton over full risk sets."""
    matrix, (time, event) = np.asarray(matrix, dtype=float), get_survival_labels(
        patients
    )
    at_risk = time >= time[event, None]
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(500):
        weights = at_risk * np.exp(matrix @ coefficients)
        weights /= weights.sum(axis=1, keepdims=True)
        means = weights @ matrix
        gradient = (matrix[event] - means).sum(axis=0) - penalty * coefficients
        information = (matrix.T * weights.sum(axis=0)) @ matrix - means.T @ means
        information += penalty * np.eye(len(coefficients))
        step = np.linalg.solve(information, gradient)
        coefficients += step / max(1, np.abs(matrix @ step).max() / 2)
        if np.abs(step).max() < 1e-10:
            return coefficients, information
    raise AssertionError("the brute-force fit did not converge")


def standardize(features: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    medians = training.median().fillna(0)
    imputed = training.fillna(medians)
    scale = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
    return (features.fillna(medians) - imputed.mean()) / scale


def predict_boosted_times(x_train, time, x_test, n_trees: int) -> np.ndarray:
    """Return predicted times for `x_test` after 0 to `n_trees` exact-split trees of depth 3."""

    def grow_tree(residual, train_mask, test_mask, depth):
        candidates = [
            (
                sum(
                    residual[child].sum() ** 2 / child.sum() for child in (left, right)
                ),
                j,
                v,
            )
            for j, values in enumerate(x_train.T if depth else ())
            for v in np.unique(values[train_mask])
            if min(
                (left := train_mask & (values <= v)).sum(),
                (right := train_mask & (values > v)).sum(),
            )
            >= 20
        ]
        if not candidates:
            return residual[train_mask].mean() * np.r_[train_mask, test_mask]
        best_score = max(candidates)[0]
        _, j, v = next(
            candidate
            for candidate in candidates
            if candidate[0] >= best_score * (1 - 1e-12)
        )
        train_left = x_train[:, j] <= v
        test_left = x_test[:, j] <= v
        children = [
            (train_mask & train_left, test_mask & test_left),
            (train_mask & ~train_left, test_mask & ~test_left),
        ]
        return sum(grow_tree(residual, *child, depth - 1) for child in children)

    stages = [np.full(len(x_train) + len(x_test), time.mean())]
    root_masks = np.ones(len(x_train), bool), np.ones(len(x_test), bool)
    for _ in range(n_trees):
        stages.append(
            stages[-1]
            + 0.05 * grow_tree(time - stages[-1][: len(time)], *root_masks, 3)
        )
    return np.array(stages)[:, len(time) :]


def fit_survival_tree(
    patients: pd.DataFrame, features: pd.DataFrame, node_id: int = 1
) -> dict:
    """Map node ID to (patients, deaths, position, threshold, statistic, hazard), trying all splits."""
    time, event = get_survival_labels(patients)
    event_times, deaths = np.unique(time[event], return_counts=True)
    at_risk = (time >= event_times[:, None]).astype(float)
    n = at_risk.sum(axis=1)
    candidates = []
    for position, column in features.items():
        distinct = np.unique(column)
        for threshold in distinct[:-1][np.diff(distinct) > 1e-7]:
            is_left = (column <= threshold).to_numpy()
            left_fraction = at_risk @ is_left / n
            variance = (
                deaths
                * left_fraction
                * (1 - left_fraction)
                * (n - deaths)
                / np.maximum(n - 1, 1)
            ).sum()
            if (
                min(is_left.sum(), (~is_left).sum()) >= 10
                and variance > 0
                and node_id < 256
            ):
                excess_deaths = (is_left & event).sum() - deaths @ left_fraction
                candidates.append((position, threshold, excess_deaths**2 / variance))
    best_score = max((candidate[2] for candidate in candidates), default=0)
    split = next(
        (c for c in candidates if c[2] >= best_score * (1 - 1e-9) > 1e-9), (np.nan,) * 3
    )
    nodes = {
        node_id: (len(time), event.sum(), *split, (deaths / n)[event_times <= 7].sum())
    }
    if best_score > 1e-9:
        for is_right, rows in features.groupby(features[split[0]] > split[1]):
            nodes |= fit_survival_tree(
                patients.loc[rows.index], rows, 2 * node_id + is_right
            )
    return nodes


def logrank(
    time: np.ndarray, event: np.ndarray, counts: np.ndarray, group_masks: np.ndarray
):
    """Return the log-rank statistic of each `group_masks` row vs. the rest; 0 if variance is 0."""
    event_times = np.unique(time[event & (counts > 0)])[:, None]
    at_risk = (time >= event_times) * counts.astype(float)
    n = at_risk.sum(axis=1)
    deaths = (at_risk * (time == event_times)) @ event
    fractions = group_masks @ at_risk.T / n
    variance = (
        fractions * (1 - fractions) @ (deaths * (n - deaths) / np.maximum(n - 1, 1))
    )
    excess_deaths = group_masks @ (counts * event.astype(float)) - fractions @ deaths
    return excess_deaths**2 / np.where(variance > 0, variance, np.inf)


def cox_gradient(patients: pd.DataFrame, matrix, coefficients) -> np.ndarray:
    """Return the log partial likelihood gradient, rescaling each risk set for stability."""
    (time, event), risks = (
        get_survival_labels(patients),
        np.asarray(matrix) @ coefficients,
    )
    at_risk = np.where(time >= time[event, None], risks, -np.inf)
    weights = np.exp(at_risk - at_risk.max(axis=1, keepdims=True))
    return (
        event - (weights / weights.sum(axis=1, keepdims=True)).sum(axis=0)
    ) @ np.asarray(matrix)


def lasso_kkt_violation(
    patients: pd.DataFrame, matrix, coefficients, l1: float
) -> float:
    """Return the minimum elastic-net subgradient norm, which bounds the distance to the optimum."""
    gradient = cox_gradient(patients, matrix, coefficients) - coefficients
    l1_subgradient = np.where(
        coefficients == 0, gradient.clip(-l1, l1), l1 * np.sign(coefficients)
    )
    return np.linalg.norm(gradient - l1_subgradient)
