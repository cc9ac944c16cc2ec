"""Distributed computation of the Cox partial likelihood and its derivatives, with Breslow ties.

Risk sets are accumulated in log space in descending time order, and the baseline hazard in ascending
order. These sums use no subtraction, and all other quantities are fractions of a risk set or means
over one, so the computation is stable for any range of log hazards.

Each task computes means over its own slice. The contribution of later slices is added by a prefix
scan when the partial sums are reduced. The cost of a pass scales with the number of non-zero values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

from hemarisk.models.blocks import Block, BlockDataset, Slice, Sums
from hemarisk.models.sparse import StandardizedMatrix
from hemarisk.operators.statistics import Scaling

# The full Newton step comes first and is preferred unless another is clearly better.
STEP_LENGTHS = np.array([1, 1.5, 0.5, 0.2, 0.02, 1e-4, 0])
LONG_STEPS = STEP_LENGTHS[:3]

# Number of features per chunk in the prefix scan over slices.
FEATURES_PER_SCAN = 2048

# Finite sentinel for log(0). Unlike -inf, subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e300
# Risk sets whose log totals fall in the same band of this width are summed on a common scale.
_BAND = 200.0

# Death times can be pooled into one mean if their risk sets' log totals are within this width.
# Pooling only pays off in blocks with at most `_MAX_POOLS` pools that average at least
# `_TIMES_PER_CHUNK` times each.
_POOL_WIDTH = 0.1
_MAX_POOLS = 8
_TIMES_PER_CHUNK = 16


@dataclass
class FitState:
    """Current coefficients and search direction of one fit.

    `later` and `earlier` hold per-slice log values as of the last `step`: the total hazard of later
    slices and the baseline hazard of earlier slices. If `pools_times` is set, the information matrix
    is approximated by a tight upper bound. The gradient and the optimum remain exact.
    """

    scaling: Scaling
    coefficients: np.ndarray
    direction: np.ndarray
    step: int = 0
    later: np.ndarray | None = None
    earlier: np.ndarray | None = None
    pools_times: bool = False

    def log_hazards(self, block: Block, fold: int, lengths: np.ndarray) -> np.ndarray:
        """Return each patient's log hazard at each step length, or -inf for held-out patients."""
        features = StandardizedMatrix(block.features, self.scaling)
        current = features.times(self.coefficients)
        slope = features.times(self.direction)
        return (
            np.where(block.fold != fold, current, -np.inf) + np.outer(lengths, slope)
        ).T

    def move(self, step: int) -> None:
        """Apply the step at index `step`, which `try_steps` must already have evaluated."""
        self.step, self.later, self.earlier = (
            step,
            self.later[:, step],
            self.earlier[:, step],
        )
        self.coefficients = self.coefficients + STEP_LENGTHS[step] * self.direction


def _cumulative_logsumexp(
    start: np.ndarray | float, log_values: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of `start` and the first 0, 1, 2, ... rows."""
    initial = np.broadcast_to(start, (1, *log_values.shape[1:]))
    return np.logaddexp.accumulate(np.concatenate([initial, log_values]))


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    log_max = log_values.max(axis=0, initial=_LOG_ZERO)
    return log_max + np.log(np.maximum(np.exp(log_values - log_max).sum(axis=0), 1.0))


def _prefix_logsumexp(
    start: np.ndarray | float, log_values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Evaluate `_cumulative_logsumexp` at `counts`, summing in linear space if the range allows."""
    log_max = log_values.max(axis=0, initial=_LOG_ZERO)
    shifted = (log_values - log_max).T
    if ((shifted < -3 * _BAND) & (shifted > -np.inf)).any():
        return _cumulative_logsumexp(start, log_values)[counts]
    sums = np.cumulative_sum(np.exp(shifted), axis=-1, include_initial=True).take(
        counts, axis=-1
    )
    with np.errstate(divide="ignore"):
        return np.logaddexp(start, np.log(sums).T + log_max)


def _suffix_logsumexp(log_values: np.ndarray) -> np.ndarray:
    return _cumulative_logsumexp(_LOG_ZERO, log_values[:0:-1])[::-1]


def _death_and_risk_counts(block: Block, fold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's death and at-risk counts at each of a fit's death times."""
    deaths = block.deaths[fold]
    return deaths[deaths > 0], block.n_at_risk[deaths > 0]


def _sum_hazards(
    points: dict[int, FitState], lengths: np.ndarray, part: Slice
) -> Iterator:
    totals = dict.fromkeys(points, _LOG_ZERO)
    for block in part.blocks:
        for fold, point in points.items():
            block_total = _logsumexp(point.log_hazards(block, fold, lengths))
            totals[fold] = np.logaddexp(totals[fold], block_total)
    return (((fold, part.number), (total,)) for fold, total in totals.items())


class _LineSearchResult(NamedTuple):
    """A block's log likelihood and within-slice log baseline hazards, per step length."""

    likelihood: np.ndarray
    own_hazard: np.ndarray
    earlier_hazard: np.ndarray


def _evaluate_step_lengths(
    points: dict[int, FitState], lengths: np.ndarray, part: Slice
) -> Iterator[dict]:
    log_prefixes = {fold: point.later[part.number] for fold, point in points.items()}
    results = []
    for block in part.blocks:
        for fold, point in points.items():
            log_hazards = point.log_hazards(block, fold, lengths)
            deaths, counts = _death_and_risk_counts(block, fold)
            log_totals = _prefix_logsumexp(
                log_prefixes[fold], log_hazards, np.append(counts, len(block.time))
            )
            log_prefixes[fold], event_rows = log_totals[-1], np.flatnonzero(
                (block.fold != fold) & block.event
            )
            likelihood = (
                log_hazards.T.take(event_rows, axis=1).sum(axis=1)
                - deaths @ log_totals[:-1]
            )
            results.append(
                (likelihood, _logsumexp(np.log(deaths)[:, None] - log_totals[:-1]))
            )
    shape = (-1, len(points), len(lengths))
    likelihoods, hazards = (
        np.reshape(sums, shape) for sums in zip(*results, strict=True)
    )
    for block_results in zip(
        likelihoods, hazards, _suffix_logsumexp(hazards), strict=True
    ):
        yield dict(zip(points, map(_LineSearchResult, *block_results), strict=True))


def _sum_line_search_results(part: Slice) -> Iterator:
    for block_index, block in enumerate(part.blocks):
        for fold, result in block.carried.items():
            yield fold, (result.likelihood,)
            if block_index == 0:
                yield (fold, part.number), (
                    np.logaddexp(result.own_hazard, result.earlier_hazard),
                )


def try_steps(
    blocks: BlockDataset,
    points: dict[int, FitState],
    lengths: np.ndarray = STEP_LENGTHS,
) -> dict[int, np.ndarray]:
    """Compute each fit's log partial likelihood at each step length, in two passes.

    `lengths` must be a prefix of `STEP_LENGTHS`.
    """

    def stack_slice_sums(sums: dict, fold: int) -> np.ndarray:
        empty_sum = (np.full(len(lengths), _LOG_ZERO),)
        return np.vstack(
            [sums.get((fold, index), empty_sum) for index in range(blocks.n_slices)]
        )

    sums = blocks.run(partial(_sum_hazards, points, lengths))
    for fold, point in points.items():
        point.later = _cumulative_logsumexp(
            _LOG_ZERO, stack_slice_sums(sums, fold)[:-1]
        )
    blocks.carry(partial(_evaluate_step_lengths, points, lengths), afresh=True)
    sums = blocks.run(_sum_line_search_results)
    for fold, point in points.items():
        point.earlier = _suffix_logsumexp(stack_slice_sums(sums, fold))
    return {fold: sums[fold][0] for fold in points}


class _BlockRiskSets:
    """One fit's risk sets in a block: one per death time, plus a zero-death entry at the block's end.

    For each risk set, `passed` is the fraction contributed by rows before this block, and `beyond`
    is the fraction contributed by rows before this slice.
    """

    def __init__(
        self, block: Block, fold: int, point: FitState, number: int, log_prefix: float
    ):
        self.block, self.fold = block, fold
        self.features = StandardizedMatrix(block.features, point.scaling)
        self._logs = np.where(
            block.fold != fold, self.features.times(point.coefficients), -np.inf
        )
        self.deaths, self._counts = map(
            np.append, _death_and_risk_counts(block, fold), (0, len(block.time))
        )
        self.log_totals = _prefix_logsumexp(log_prefix, self._logs, self._counts)
        self.passed = np.exp(log_prefix - self.log_totals)
        self.beyond = np.exp(point.later[number] - self.log_totals)
        self._bands = list(self._on_common_scales())
        slice_log_baseline = block.carried[fold].earlier_hazard[point.step]
        log_baseline = np.logaddexp(point.earlier[number], slice_log_baseline)
        self.expected = self.shared_out(self.deaths) + np.exp(self._logs + log_baseline)

    def _on_common_scales(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each band's patient and time factors, whose products are the risk set weights."""
        band_ids = self.log_totals // _BAND
        for in_band in band_ids == np.unique(band_ids)[:, None]:
            log_scale = self.log_totals[in_band][-1]
            time_factors = np.exp(
                np.where(in_band, log_scale - self.log_totals, -np.inf)
            )
            yield np.exp(np.minimum(self._logs - log_scale, 0)), time_factors

    def means(self, prefix_sum_fn: Callable) -> np.ndarray:
        """Return the block's contribution to each risk set's mean, using weighted prefix sums."""
        terms = (
            prefix_sum_fn(row_factors, self._counts).T * time_factors
            for row_factors, time_factors in self._bands
        )
        return reduce(np.add, terms).T

    def pool_times(self) -> np.ndarray | None:
        """Pool death times with nearly identical risk sets, if that yields only a few pools.

        `deaths`, `passed` and `beyond` are then indexed by pool. Returns each pool's per-time
        weights, or None if pooling is skipped.
        """
        pool_ids = (self.log_totals - self.log_totals[0]) // _POOL_WIDTH
        pools = np.unique(pool_ids[:-1])
        if not 0 < len(pools) <= min(_MAX_POOLS, len(pool_ids) // _TIMES_PER_CHUNK):
            return None
        deaths = self.deaths * (pool_ids == pools[:, None])
        weights = np.vstack(
            [deaths / deaths.sum(axis=1, keepdims=True), self.deaths == 0]
        )
        self.deaths = np.append(deaths.sum(axis=1), 0)
        self.passed, self.beyond = weights @ self.passed, weights @ self.beyond
        return weights

    def shared_out(self, amounts: np.ndarray) -> np.ndarray:
        """Distribute per-time amounts by risk set weight and return each patient's total."""
        total = np.zeros(len(self._logs))
        for row_factors, time_factors in self._bands:
            binned = np.bincount(self._counts, amounts * time_factors)
            total += row_factors * np.cumsum(binned[:0:-1])[::-1]
        return total


def _visits(points: dict[int, FitState], part: Slice) -> Iterator[_BlockRiskSets]:
    log_prefixes = {fold: point.later[part.number] for fold, point in points.items()}
    for block in part.blocks:
        for fold, point in points.items():
            risk_sets = _BlockRiskSets(
                block, fold, point, part.number, log_prefixes[fold]
            )
            log_prefixes[fold] = risk_sets.log_totals[-1]
            yield risk_sets


class _SliceCoupling(NamedTuple):
    """Terms for combining a slice's means with the mean M of all later patients.

    A risk set's mean is `beyond` * M plus the slice's contribution, which equals `mean` at the end
    of the slice. Over the slice's deaths, `mixed` sums `beyond` times that contribution, and
    `weight` sums `beyond` squared.
    """

    beyond: float = 1.0
    mean: np.ndarray | float = 0.0
    mixed: np.ndarray | float = 0.0
    weight: float = 0.0

    def extended(
        self, risk_sets: _BlockRiskSets, mean: np.ndarray, mixed: np.ndarray
    ) -> _SliceCoupling:
        weight = risk_sets.deaths @ risk_sets.beyond**2
        return _SliceCoupling(
            risk_sets.beyond[-1], mean, self.mixed + mixed, self.weight + weight
        )


def _cross_slice_factors(
    couplings: list[tuple[int, _SliceCoupling]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return A and B such that later slices add A.T @ B + B.T @ A to the means' outer products."""
    couplings = [
        coupling for _, coupling in sorted(couplings, key=lambda item: item[0])
    ]
    later_means = [np.zeros_like(couplings[0].mean)]
    for coupling in couplings[:-1]:
        later_means.append(coupling.beyond * later_means[-1] + coupling.mean)
    cross_terms = [
        coupling.mixed + coupling.weight * mean / 2
        for coupling, mean in zip(couplings, later_means)
    ]
    return np.array(later_means), np.array(cross_terms)


class FeatureGroups(NamedTuple):
    """Indices of common features, whose information is computed exactly, and of rare feature groups.

    `rare` has one row per group, padded with the index one past the last column.
    """

    common: np.ndarray
    rare: np.ndarray


def _sum_supports(part: Slice) -> Iterator:
    for block in part.blocks:
        row_hashes = (block.hashes & 0xFFFF).astype(float)
        yield "supports", tuple(
            map(block.features.support, (np.ones(len(row_hashes)), row_hashes))
        )


def build_feature_groups(
    blocks: BlockDataset, n_features: int, n_common: int, group_size: int
) -> FeatureGroups:
    """Split features into the most frequent ones and small groups of the rest.

    Features present in the same patients are often collinear, and usually end up in the same group.
    """
    n_rare = max(0, n_features - n_common)
    order = (
        np.lexsort(blocks.run(_sum_supports)["supports"][::-1])
        if n_rare
        else np.arange(n_features)
    )
    rare = np.full(math.ceil(n_rare / group_size) * group_size, n_features)
    rare[:n_rare] = order[:n_rare]
    return FeatureGroups(np.sort(order[n_rare:]), rare.reshape(-1, group_size))


def _sum_derivatives(
    points: dict[int, FitState], groups: FeatureGroups, part: Slice
) -> Iterator:
    couplings = dict.fromkeys(points, _SliceCoupling())
    for risk_sets in _visits(points, part):
        block = risk_sets.block
        fold = risk_sets.fold
        expected = risk_sets.expected
        gradient = risk_sets.features.weighted_sum(
            ((block.fold != fold) & block.event) - expected
        )
        common_features = risk_sets.features
        if groups.rare.size:
            scaling = points[fold].scaling.select(groups.common)
            common_features = StandardizedMatrix(
                block.features.select(groups.common), scaling
            )
        if points[fold].pools_times and (pools := risk_sets.pool_times()) is not None:
            means = np.array(
                [
                    common_features.weighted_sum(risk_sets.shared_out(pool))
                    for pool in pools
                ]
            )
        else:
            means = risk_sets.means(common_features.leading_sums)
        means += np.outer(couplings[fold].mean, risk_sets.passed).T
        mixed = (risk_sets.deaths * risk_sets.beyond) @ means
        couplings[fold] = couplings[fold].extended(risk_sets, means[-1].copy(), mixed)
        means *= np.sqrt(risk_sets.deaths)[:, None]
        moments = common_features.second_moments(expected)
        lower_triangle = (moments - means.T @ means)[np.tri(len(moments), dtype=bool)]
        rare_moments = risk_sets.features.group_moments(expected, groups.rare)
        yield fold, (gradient, lower_triangle, np.diag(moments), rare_moments, [])
    for fold, coupling in couplings.items():
        yield fold, (0.0, 0.0, 0.0, 0.0, [(part.number, coupling)])


def _finalize_derivatives(fold: Hashable, sums: Sums) -> Sums:
    gradient, lower_triangle, moments, rare_moments, couplings = sums
    half_info, (later_means, cross_terms) = np.zeros(
        (len(moments), len(moments))
    ), _cross_slice_factors(couplings)
    half_info[np.tri(len(moments), dtype=bool)] = lower_triangle
    half_info[np.diag_indices_from(half_info)] /= 2
    half_info -= later_means.T @ cross_terms
    return gradient, half_info + half_info.T, moments, rare_moments


class Derivatives(NamedTuple):
    """The `gradient`, plus the `information` matrix and second `moments` of the common features.

    `rare` holds the second moments of each rare group, an upper bound on its information.
    """

    gradient: np.ndarray
    information: np.ndarray
    moments: np.ndarray
    rare: np.ndarray


def derivatives(
    blocks: BlockDataset, points: dict[int, FitState], groups: FeatureGroups
) -> dict[int, Derivatives]:
    sums = blocks.run(partial(_sum_derivatives, points, groups), _finalize_derivatives)
    return {fold: Derivatives(*sums[fold]) for fold in points}


def _weighted_prefix_sums(
    values: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.cumulative_sum(values * weights, include_initial=True)[counts]


def _sum_products(
    points: dict[int, FitState], vectors: dict, size: int, part: Slice
) -> Iterator:
    """Yield a slice's partial matrix-vector products in chunks of `size` features.

    Coupling vectors have one entry per feature and a final entry for the slope (features @ vector).
    """
    couplings = {
        fold: _SliceCoupling(mean=np.zeros(len(vector) + 1))
        for fold, vector in vectors.items()
    }
    products = dict.fromkeys(points, 0.0)
    for risk_sets in _visits(points, part):
        fold, weighted_sum, prev_mean = (
            risk_sets.fold,
            risk_sets.features.weighted_sum,
            couplings[risk_sets.fold].mean,
        )
        slopes = risk_sets.features.times(vectors[fold])
        mean_slopes = (
            risk_sets.means(partial(_weighted_prefix_sums, slopes))
            + risk_sets.passed * prev_mean[-1]
        )
        weights = risk_sets.deaths * mean_slopes
        products[fold] += weighted_sum(
            risk_sets.expected * slopes - risk_sets.shared_out(weights)
        )
        products[fold] -= (weights @ risk_sets.passed) * prev_mean[:-1]
        end_mean, mixed = (
            np.r_[
                weighted_sum(risk_sets.shared_out(w))
                + (w @ risk_sets.passed) * prev_mean[:-1],
                w @ mean_slopes,
            ]
            for w in (risk_sets.deaths == 0, risk_sets.deaths * risk_sets.beyond)
        )
        couplings[fold] = couplings[fold].extended(risk_sets, end_mean, mixed)
    for fold, coupling in couplings.items():
        for start in range(0, len(vectors[fold]), size):
            indices = np.r_[start : min(start + size, len(vectors[fold])), -1]
            chunk = coupling._replace(
                mean=coupling.mean[indices], mixed=coupling.mixed[indices]
            )
            yield (fold, start), (products[fold][indices[:-1]], [(part.number, chunk)])


def _finalize_products(key: Hashable, sums: Sums) -> Sums:
    later_means, cross_terms = _cross_slice_factors(sums[1])
    return (
        sums[0]
        - (cross_terms[:, -1] @ later_means + later_means[:, -1] @ cross_terms)[:-1],
    )


def compute_information_products(
    blocks: BlockDataset, points: dict[int, FitState], vectors: dict
) -> dict[int, np.ndarray]:
    """Multiply each vector by its fit's full information matrix, in a single pass."""
    points = {fold: points[fold] for fold in vectors}
    sums = blocks.run(
        partial(_sum_products, points, vectors, FEATURES_PER_SCAN), _finalize_products
    )
    starts = range(0, len(next(iter(vectors.values()))), FEATURES_PER_SCAN)
    return {
        fold: np.concatenate([sums[fold, start][0] for start in starts])
        for fold in vectors
    }
