"""Proportional hazards regression (Cox 1972) with Breslow ties and ridge and lasso penalties.

The partial likelihood is maximized by Newton steps. Each takes three passes, shared by all fits:
two try several step lengths at once, and the third sums the derivatives at the best of them. The
information matrix is summed only for the commonest features. If there are more, further passes
multiply the whole matrix with one vector each.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemarisk.functions.vectors import make_position_lookup
from hemarisk.models import likelihood
from hemarisk.models.blocks import BlockDataset
from hemarisk.models.likelihood import (
    LONG_STEPS,
    STEP_LENGTHS,
    Derivatives,
    FeatureGroups,
    FitState,
)
from hemarisk.models.newton import NewtonSystem, Solver
from hemarisk.models.sparse import MixedMatrix
from hemarisk.models.training import FitError, FitResults, TrainingSet
from hemarisk.operators.ordered import RangePartitionedRows
from hemarisk.operators.statistics import NO_FOLD, Scaling

log = logging.getLogger(__name__)

# The information of the commonest features has this many entries at most. The other features are
# preconditioned in groups of this size.
PRECONDITIONER_CELLS = 2**21
GROUP_FEATURES = 16

# From this many patients on, penalized fits take cheaper ways to their optima.
LARGE_COHORT = 200_000
# A fit that only shows others the way may stop at steps of this size.
_ROUGH_TOLERANCE = 0.02

# The hazards at one time are summed relative to the nearest multiple of this logarithm.
_LOG_STEP = 400


@dataclass(frozen=True)
class LinearModel:
    """Risk as a weighted sum of filled and standardized features."""

    scaling: Scaling
    coefficients: np.ndarray
    converged: bool = True

    def risks(self, matrix: np.ndarray) -> np.ndarray:
        return (self.scaling.standardize(matrix) * self.coefficients).sum(axis=1)

    def risk_column(self, features: Column | str = "features") -> Column:
        """The risk as a native expression, which reads only the values that a vector lists."""
        scaling = self.scaling
        slopes = self.coefficients / self.scaling.scale
        slope, median = (
            make_position_lookup(scaling.positions, part)
            for part in (slopes, scaling.median)
        )
        terms = F.transform_values(
            features, lambda at, x: F.coalesce(x, median(at)) * slope(at)
        )
        # Sorted terms give equal vectors exactly equal sums, in whatever order they list them.
        terms = F.sort_array(F.map_values(terms))
        return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) - float(
            slopes @ scaling.mean
        )

    def uncentered(self) -> LinearModel:
        """The same model with risk 0 where all raw values are 0, rather than at their means."""
        return replace(
            self, scaling=replace(self.scaling, mean=np.zeros_like(self.scaling.mean))
        )


def _zero_point(scaling: Scaling) -> FitState:
    return FitState(scaling, *np.zeros((2, len(scaling.positions))))


def _warm_start_point(model: LinearModel, scaling: Scaling) -> FitState:
    """A model's slopes under another scaling, in which constant features have none."""
    slopes = model.coefficients / model.scaling.scale * (scaling.variance > 0)
    return FitState(scaling, slopes * scaling.scale, np.zeros_like(slopes))


def _blocks(training: TrainingSet, folds: Sequence[int]) -> BlockDataset:
    dense_width = min(len(training.positions), math.isqrt(PRECONDITIONER_CELLS))
    return training.blocks(
        folds, MixedMatrix.of, fewest_rows=5000, dense_width=dense_width
    )


def _build_feature_groups(blocks: BlockDataset, training: TrainingSet) -> FeatureGroups:
    n_common = math.isqrt(PRECONDITIONER_CELLS)
    return likelihood.build_feature_groups(
        blocks, len(training.positions), n_common, GROUP_FEATURES
    )


@dataclass
class WarmStart:
    """What fits that follow one another on one training set hand on: blocks and optima."""

    coefficients: dict[int, np.ndarray] = field(default_factory=dict)
    _packed: dict[tuple[int, ...], BlockDataset] = field(default_factory=dict)

    def blocks(self, training: TrainingSet, folds: tuple[int, ...]) -> BlockDataset:
        if folds not in self._packed:
            self._packed[folds] = _blocks(training, folds)
        packed = self._packed[folds]
        return BlockDataset(packed.records, packed.n_slices, packed.n_lanes)


@dataclass(frozen=True)
class CoxRegression:
    """Maximizes the log partial likelihood minus `penalty` times half the squared coefficients.

    `l1` times their absolute values is subtracted too, which sets those of weak features to exactly
    0. Both apply to standardized features. Without a `penalty`, a fit of any width fails if it has
    no single finite optimum; constant features always get 0. A fit has converged once a Newton step
    moves no coefficient by `tolerance`, which leaves a small fraction of that as the error.
    """

    penalty: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-4
    l1: float = 0.0

    def fit(
        self,
        training: TrainingSet,
        folds: Sequence[int],
        start: WarmStart | None = None,
    ) -> FitResults:
        fits = FitResults()
        points = {}
        earlier = start or WarmStart()
        for fold in folds:
            point = _zero_point(training.scalings[fold])
            if point.scaling.variance.any():
                if self.penalty > 0:
                    point.coefficients = earlier.coefficients.get(
                        fold, point.coefficients
                    )
                points[fold] = point
            else:
                fits.models[fold] = LinearModel(point.scaling, point.coefficients)
        if points:
            is_large = (
                self.penalty > 0
                and min(map(training.sizes.get, points)) >= LARGE_COHORT
            )
            is_led = is_large and len(points) > 2
            packed = tuple(dict.fromkeys([NO_FOLD, *points]) if is_led else points)
            for point in points.values():
                point.pools_times = is_large
            with earlier.blocks(training, packed) as blocks:
                groups = _build_feature_groups(blocks, training)
                if is_led and not earlier.coefficients:
                    self._aim_at_whole(
                        blocks, groups, training.scalings[NO_FOLD], points
                    )
                self._iterate(blocks, groups, points, fits)
        earlier.coefficients |= {
            f: m.coefficients for f, m in fits.models.items() if m.converged
        }
        return fits

    def _aim_at_whole(
        self,
        blocks: BlockDataset,
        groups: FeatureGroups,
        scaling: Scaling,
        points: dict[int, FitState],
    ) -> None:
        """Point fits at the origin towards a rough optimum of all patients, which is near theirs.

        That direction is tried like any other, so it is followed only as far as it helps.
        """
        whole, found = _zero_point(scaling), FitResults()
        whole.pools_times = True
        rough = replace(self, tolerance=max(self.tolerance, _ROUGH_TOLERANCE))
        rough._iterate(blocks, groups, {NO_FOLD: whole}, found)
        if model := found.models.get(NO_FOLD):
            for point in points.values():
                point.direction = _warm_start_point(model, point.scaling).coefficients

    def fit_from_whole(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        """`fit` for many small folds, whose optima lie a step or two from that of all patients.

        A fit that does not converge from there starts again from zero, which decides its outcome.
        """
        scalings = training.scalings
        whole = FitResults()
        near = FitResults()
        varying = [fold for fold in folds if scalings[fold].variance.any()]
        if len(varying) > 1:
            with _blocks(training, [NO_FOLD, *varying]) as blocks:
                groups = _build_feature_groups(blocks, training)
                self._iterate(
                    blocks, groups, {NO_FOLD: _zero_point(scalings[NO_FOLD])}, whole
                )
                if model := whole.models.get(NO_FOLD):
                    points = {
                        fold: _warm_start_point(model, scalings[fold])
                        for fold in varying
                    }
                    self._iterate(blocks, groups, points, near)
        converged = {
            fold: model for fold, model in near.models.items() if model.converged
        }
        fits = self.fit(training, [fold for fold in folds if fold not in converged])
        fits.models |= converged
        return fits

    def path(
        self, training: TrainingSet, fold: int, n_steps: int
    ) -> Iterator[tuple[float, LinearModel]]:
        """Ever larger models with their `l1`, which halves from the least that selects nothing.

        Each fit starts from the one before it, on the same blocks and from its last derivatives.
        """
        point = _zero_point(training.scalings[fold])
        if not point.scaling.variance.any():
            yield from [(0.0, LinearModel(point.scaling, point.coefficients))] * n_steps
            return
        with _blocks(training, [fold]) as blocks:
            groups = _build_feature_groups(blocks, training)
            points = {fold: point}
            self._take_best_steps(blocks, points)
            sums = likelihood.derivatives(blocks, points, groups)
            l1 = float(np.abs(sums[fold].gradient).max())
            for _ in range(n_steps):
                l1, fits = l1 / 2, FitResults()
                sums = replace(self, l1=l1)._iterate(blocks, groups, points, fits, sums)
                yield l1, fits.complete().models[fold]

    def _iterate(
        self,
        blocks: BlockDataset,
        groups: FeatureGroups,
        points: dict[int, FitState],
        fits: FitResults,
        sums: dict[int, Derivatives] | None = None,
    ) -> dict[int, Derivatives]:
        """Take Newton steps until every fit has added a model or an error to `fits`.

        Returns the last derivatives. They hold for any penalty, so a search that goes on from the
        same points can be given them as `sums`.
        """
        for iteration in itertools.count(1):
            if iteration > 1 or sums is None:
                self._take_best_steps(blocks, points)
                sums = likelihood.derivatives(blocks, points, groups)
            self._find_directions(blocks, groups, points, sums, fits.errors)
            for fold in points.keys() - fits.errors.keys():
                try:
                    if model := self._outcome(points[fold], iteration):
                        fits.models[fold] = model
                except FitError as error:
                    fits.errors[fold] = str(error)
            ended = fits.models.keys() | fits.errors.keys()
            points = {
                fold: point for fold, point in points.items() if fold not in ended
            }
            if not points:
                return sums

    def _outcome(self, point: FitState, iteration: int) -> LinearModel | None:
        """The model if the search has ended."""
        if np.abs(point.direction).max(initial=0) < self.tolerance:
            log.info("a proportional hazards fit converged in %d steps", iteration)
            return LinearModel(point.scaling, point.coefficients + point.direction)
        stalled = iteration > 1 and not STEP_LENGTHS[point.step]
        if iteration < self.max_iterations and not stalled:
            return None
        if self.penalty <= 0:
            raise FitError(f"no finite optimum after {iteration} steps")
        log.warning(
            "a proportional hazards fit did not converge in %d steps", iteration
        )
        return LinearModel(point.scaling, point.coefficients, converged=False)

    def _take_best_steps(
        self, blocks: BlockDataset, points: dict[int, FitState]
    ) -> None:
        """The objective is concave, so short steps can win only if the least long one does."""
        best = self._best_steps(blocks, points, LONG_STEPS)
        if len(LONG_STEPS) - 1 in best.values():
            best = self._best_steps(blocks, points, STEP_LENGTHS)
        for fold, step in best.items():
            points[fold].move(step)

    def _best_steps(
        self, blocks: BlockDataset, points: dict[int, FitState], lengths: np.ndarray
    ) -> dict[int, int]:
        """The number of each fit's best step; that of the shortest if none has a finite result."""
        best = {}
        for fold, objective in likelihood.try_steps(blocks, points, lengths).items():
            point = points[fold]
            sizes = np.abs(point.coefficients + np.outer(lengths, point.direction))
            objective = objective - (sizes * (self.l1 + self.penalty * sizes / 2)).sum(
                axis=1
            )
            objective[0] += 1e-12 * abs(objective[0])
            highest = np.nan_to_num(objective, nan=-np.inf).argmax()
            best[fold] = highest if np.isfinite(objective).any() else len(lengths) - 1
        return best

    def _find_directions(
        self,
        blocks: BlockDataset,
        groups: FeatureGroups,
        points: dict[int, FitState],
        sums: dict[int, Derivatives],
        errors: dict[int, str],
    ) -> None:
        """Solve every fit's Newton system; their matrix products share passes."""
        solvers = {
            fold: self._solve(point, sums[fold], groups)
            for fold, point in points.items()
        }
        products = dict.fromkeys(solvers)
        while products:
            vectors = {}
            for fold, product in products.items():
                try:
                    vectors[fold] = solvers[fold].send(product)
                except StopIteration as solved:
                    points[fold].direction = solved.value
                except (FitError, np.linalg.LinAlgError) as error:
                    errors[fold] = str(error)
            products = vectors and likelihood.compute_information_products(
                blocks, points, vectors
            )

    def _solve(
        self, point: FitState, sums: Derivatives, groups: FeatureGroups
    ) -> Solver[np.ndarray]:
        free = point.scaling.variance > 0
        system = NewtonSystem(sums, groups, point.coefficients, free, self.penalty)
        if self.penalty <= 0:
            system.require_regular_blocks()
            # Collinear features show at the start, and a perfect order of the deaths at the end.
            if not point.coefficients.any():
                yield from system.require_regular()
        if self.l1 > 0:
            step = yield from system.lasso_step(self.l1, self.tolerance)
        else:
            step = yield from system.step(self.tolerance)
        if self.penalty <= 0 and np.abs(step).max() < self.tolerance:
            yield from system.require_regular()
        return step


@dataclass(frozen=True)
class WarmStartCox:
    """A regression whose penalized fits set out from the last optimum without the same fold.

    They reach the same optimum in fewer steps, so stored fits go by the regression's own name.
    """

    regression: CoxRegression
    start: WarmStart

    def __repr__(self) -> str:
        return repr(self.regression)

    def fit(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        return self.regression.fit(training, folds, self.start)


@dataclass(frozen=True)
class LeaveFewOutCox:
    """A regression whose fits each lack few patients, and set out from the optimum of all."""

    regression: CoxRegression

    def fit(self, training: TrainingSet, folds: Sequence[int]) -> FitResults:
        return self.regression.fit_from_whole(training, folds)


def baseline_hazard(scored: DataFrame) -> DataFrame:
    """Breslow's `cumulative_hazard` at risk 0, per death time of the scored training patients.

    It is summed as its logarithm, `log_hazard`, which stays right however extreme the risks are.
    """
    scale = F.expr(f"rint(risk / {_LOG_STEP}) * {_LOG_STEP} AS scale")
    scaled = scored.select("os_years", "os_status", "risk", scale).groupBy(
        "os_years", "scale"
    )
    sums = scaled.agg(
        F.expr("count_if(os_status) AS n"), F.expr("sum(exp(risk - scale)) AS total")
    )
    top = F.max("scale").over(Window.partitionBy("os_years"))
    times = (
        sums.withColumn("top", top)
        .groupBy("os_years", "top")
        .agg(
            F.expr("sum(n) AS deaths"), F.expr("sum(total * exp(scale - top)) AS total")
        )
    )
    return (
        RangePartitionedRows.by(times, "os_years")
        .running_log_sum("log_at_risk", "top + ln(total)", reverse=True)
        .running_log_sum("log_hazard", "ln(deaths) - log_at_risk")
        .rows.where("deaths > 0")
        .selectExpr("os_years", "exp(log_hazard) AS cumulative_hazard", "log_hazard")
    )


def death_probabilities(
    scored: DataFrame, baseline: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Each scored patient's chance of dying within each of the years."""
    reached = (f"max(if(os_years <= {year}, log_hazard, NULL))" for year in years)
    logs = F.lit(list(baseline.selectExpr(*reached).collect()[0])).cast("array<double>")
    horizons = F.explode(F.map_from_arrays(F.lit(list(years)), logs))
    return scored.select(
        "id", "risk", horizons.alias("horizon_years", "log_hazard")
    ).selectExpr(
        "id",
        "horizon_years",
        "if(log_hazard IS NULL, 0D, -expm1(-exp(log_hazard + risk))) AS death_probability",
    )
