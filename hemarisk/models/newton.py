"""Newton step solvers for a penalized likelihood whose information matrix does not fit in memory.

Solvers are generators that yield a vector and receive its product with the information matrix. This
lets several fits share passes over the data. The solvers use a block-diagonal preconditioner, and
need no matrix-vector products when a single block covers all features.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from typing import TypeVar

import numpy as np

from hemarisk.models.likelihood import Derivatives, FeatureGroups
from hemarisk.models.training import FitError

# Stopping criteria: relative residual, and maximum number of matrix-vector products (one pass each).
RESIDUAL_TOLERANCE = 0.02
MAX_PRODUCTS = 500

# Information below this threshold, relative to the sums subtracted to compute it, is rounding error.
SINGULARITY_TOLERANCE = 1e-9

Result = TypeVar("Result")
Solver = Generator[np.ndarray, np.ndarray, Result]


def _no_unique_optimum_error() -> FitError:
    return FitError(
        "no single finite optimum: there are no deaths, features are collinear,"
        " or they order the deaths perfectly"
    )


def solve_lasso(
    matrix: np.ndarray, linear_term: np.ndarray, l1: float, start: np.ndarray
) -> np.ndarray:
    """Minimize `x @ matrix @ x / 2 - linear_term @ x + l1 * sum(abs(x))` over x.

    Uses feature-sign search (Lee 2007). With the signs of x fixed, the minimizer solves a linear
    system. Coefficients that reach 0 before that solution leave the active set; at the solution,
    those whose absolute gradient exceeds `l1` enter it.
    """
    point, signs = start.copy(), np.sign(start)
    for _ in range(100 + 20 * len(point)):
        active = np.flatnonzero(signs)
        target = np.zeros_like(point)
        target[active] = np.linalg.solve(
            matrix[np.ix_(active, active)], (linear_term - l1 * signs)[active]
        )
        if len(crossing := np.flatnonzero(target * signs < 0)):
            steps_to_zero = point[crossing] / (point - target)[crossing]
            point += steps_to_zero.min() * (target - point)
            leaving = crossing[steps_to_zero <= steps_to_zero.min() * (1 + 1e-9)]
            point[leaving] = signs[leaving] = 0
        else:
            point = target
            neg_gradient = linear_term - matrix @ target
            entering = (signs == 0) & (np.abs(neg_gradient) > l1 * (1 + 1e-9))
            if not entering.any():
                return point
            signs[entering] = np.sign(neg_gradient[entering])
    raise FitError("the selected features keep changing")


class NewtonSystem:
    """Local quadratic model of one fit's objective. Only coefficients in `free_mask` are updated."""

    def __init__(
        self,
        sums: Derivatives,
        groups: FeatureGroups,
        coefficients: np.ndarray,
        free_mask: np.ndarray,
        penalty: float,
    ):
        self._coefficients = coefficients
        self._free = free_mask
        self._penalty = penalty
        self._gradient = (sums.gradient - penalty * coefficients) * free_mask
        self._is_whole = not groups.rare.size
        self._columns = [groups.common[None], groups.rare]
        self._blocks = []
        moments = np.ones(len(free_mask) + 1)
        moments[groups.common], moments[groups.rare] = sums.moments, sums.rare.diagonal(
            0, 1, 2
        )
        padded_mask = np.append(free_mask, False)
        self._sizes = np.sqrt(
            np.where(padded_mask, np.maximum(moments, np.finfo(float).tiny), 1.0)
        )
        for columns, blocks in zip(
            self._columns, (sums.information[None], sums.rare), strict=True
        ):
            block_mask = padded_mask[columns][:, None]
            diagonal = np.eye(columns.shape[1]) * np.where(block_mask, penalty, 1.0)
            self._blocks.append(
                blocks * (block_mask & block_mask.swapaxes(1, 2)) + diagonal
            )
        if not all(np.isfinite(blocks).all() for blocks in self._blocks):
            raise FitError("the derivatives are not finite")

    def _apply(self, matrices: list[np.ndarray], vector: np.ndarray) -> np.ndarray:
        """Multiply a block-diagonal matrix by a vector."""
        vector, result = np.append(vector, 0.0), np.zeros(len(vector) + 1)
        for columns, blocks in zip(self._columns, matrices, strict=True):
            result[columns] = (blocks @ vector[columns][..., None])[..., 0]
        return result[:-1]

    def _conjugate_gradients(
        self, residual: np.ndarray, has_converged: Callable
    ) -> Solver[np.ndarray]:
        """Solve the system with preconditioned conjugate gradients.

        `has_converged` receives the solution, residual, preconditioned residual and relative
        residual norm.
        """
        if self._is_whole:
            return np.linalg.solve(self._blocks[0][0], residual)
        inverses = [np.linalg.inv(blocks) for blocks in self._blocks]
        preconditioned = self._apply(inverses, residual)
        if not preconditioned.any():
            return preconditioned
        solution = np.zeros_like(residual)
        direction = preconditioned
        rho = residual @ preconditioned
        initial_rho = rho
        for _ in range(MAX_PRODUCTS):
            if has_converged(
                solution, residual, preconditioned, (rho / initial_rho) ** 0.5
            ):
                break
            product = ((yield direction) + self._penalty * direction) * self._free
            alpha = rho / (direction @ product)
            solution = solution + alpha * direction
            residual = residual - alpha * product
            preconditioned = self._apply(inverses, residual)
            direction = preconditioned + (residual @ preconditioned) / rho * direction
            rho = residual @ preconditioned
        return solution

    def require_regular_blocks(self) -> None:
        """Raise `FitError` if any diagonal block is numerically singular (see `require_regular`)."""
        for columns, blocks in zip(self._columns, self._blocks, strict=True):
            scales = self._sizes[columns][:, None]
            if (
                np.linalg.eigvalsh(blocks / scales / scales.swapaxes(1, 2))
                < SINGULARITY_TOLERANCE
            ).any():
                raise _no_unique_optimum_error()

    def require_regular(self) -> Solver[None]:
        """Raise `FitError` if the information, scaled by its second moments, has an eigenvalue near 0.

        Runs the Lanczos process via conjugate gradients, which remove every component of a random
        vector outside the null space. If a component remains, its Rayleigh quotient converges to
        the smallest eigenvalue.
        """
        scales = self._sizes[:-1]
        start = np.random.default_rng(0).normal(size=len(scales)) * self._free / scales

        def has_converged(
            solution: np.ndarray, residual: np.ndarray, *_: object
        ) -> bool:
            error_norm = np.linalg.norm((start - solution) * scales)
            if (
                error_norm >= 1e-4
                and (start - solution) @ residual
                < SINGULARITY_TOLERANCE * error_norm**2
            ):
                raise _no_unique_optimum_error()
            return error_norm < 1e-4

        if not self._is_whole:
            yield from self._conjugate_gradients(
                (yield start) * self._free, has_converged
            )

    def step(self, tolerance: float) -> Solver[np.ndarray]:
        """Solve for the Newton step that maximizes the quadratic model."""

        def has_converged(
            step: np.ndarray,
            residual: np.ndarray,
            correction: np.ndarray,
            rel_residual: float,
        ) -> bool:
            # A step small enough to end the fit is solved to full precision. The ridge penalty, if
            # any, bounds its error.
            error_bound = (
                np.linalg.norm(residual) / self._penalty if self._penalty > 0 else 0
            )
            is_exact = (
                np.abs(correction).max() < tolerance**2 and error_bound < tolerance / 10
            )
            return is_exact or (
                rel_residual <= RESIDUAL_TOLERANCE and np.abs(step).max() >= tolerance
            )

        return self._conjugate_gradients(self._gradient, has_converged)

    def _blockwise_minimum(
        self, linear_term: np.ndarray, l1: float, start: np.ndarray
    ) -> np.ndarray:
        linear_term = np.append(linear_term, 0.0)
        solution = np.append(start, 0.0)
        for columns, blocks in zip(self._columns, self._blocks, strict=True):
            is_active = (
                (solution[columns] != 0) | (np.abs(linear_term[columns]) > l1)
            ).any(axis=1)
            for indices, block in zip(
                columns[is_active], blocks[is_active], strict=True
            ):
                solution[indices] = solve_lasso(
                    block, linear_term[indices], l1, solution[indices]
                )
        return solution[:-1]

    def lasso_step(self, l1: float, tolerance: float) -> Solver[np.ndarray]:
        """Solve for the step that maximizes the quadratic model with an L1 penalty of weight `l1`.

        Uses accelerated proximal gradient steps (FISTA, Beck and Teboulle 2009) in the metric of the
        diagonal blocks. Backtracking scales the blocks by `lipschitz` until they bound the matrix.
        """
        current = extrapolated = self._coefficients
        current_gradient = gradient = self._gradient
        lipschitz, n_since_restart = 1.0, 0
        for _ in range(MAX_PRODUCTS):
            linear_term = self._apply(self._blocks, extrapolated) + gradient / lipschitz
            candidate = self._blockwise_minimum(linear_term, l1 / lipschitz, current)
            delta = candidate - extrapolated
            step_norm = np.abs(candidate - self._coefficients).max()
            if self._is_whole or lipschitz * np.abs(delta).max() <= 1e-3 * max(
                step_norm, tolerance
            ):
                return candidate - self._coefficients
            product = ((yield delta) + self._penalty * delta) * self._free
            block_product = self._apply(self._blocks, delta)
            if delta @ product > lipschitz * (delta @ block_product):
                lipschitz *= 1.5
                continue
            n_since_restart = (
                n_since_restart + 1 if block_product @ (candidate - current) > 0 else 0
            )
            momentum = n_since_restart / (n_since_restart + 3)
            candidate_gradient = gradient - product
            extrapolated = candidate + momentum * (candidate - current)
            gradient = candidate_gradient + momentum * (
                candidate_gradient - current_gradient
            )
            current = candidate
            current_gradient = candidate_gradient
        return current - self._coefficients
