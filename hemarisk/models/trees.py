"""Feature binning, tree traversal and the fitted ensemble, shared by boosting and the forest.

A tree is stored as an array of cut indexes, one per internal node, in level order. `NO_SPLIT`
routes all patients left, so every path ends at the last level, which holds the leaf values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hemarisk.functions.vectors import gather
from hemarisk.models.sparse import SparseMatrix
from hemarisk.models.training import TrainingSet
from hemarisk.operators.statistics import Scaling

MAX_BINS = 32
MAX_DEPTH = 12
NO_SPLIT = -1

# Beyond this depth, looking up each patient's node is cheaper than evaluating all nodes.
_NARROW_LEVELS = 4


@dataclass(frozen=True)
class Cuts:
    """All candidate split thresholds, in ascending order within each feature `column`.

    A value's *bin code* is the number of its feature's thresholds that it exceeds.
    """

    width: int
    column: np.ndarray
    threshold: np.ndarray

    def __len__(self) -> int:
        return len(self.column)

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each feature's first cut, followed by the total number of cuts."""
        return np.searchsorted(self.column, np.arange(self.width + 1))

    @cached_property
    def tests(self) -> tuple[np.ndarray, np.ndarray]:
        """Each cut's feature column and highest bin code routed left, with `NO_SPLIT` last."""
        code = np.arange(len(self)) - self.first[self.column]
        code = np.append(code, code.max(initial=0) + 1)
        return np.append(self.column, self.width), code.astype(
            np.min_scalar_type(code[-1])
        )

    def encode(
        self, matrix: np.ndarray, fill_value: np.ndarray | float = -np.inf
    ) -> np.ndarray:
        """Return one row of bin codes per feature, then a row of zeros. NaNs use `fill_value`."""
        codes = np.zeros((self.width + 1, len(matrix)), dtype=self.tests[1].dtype)
        fill_value = np.broadcast_to(fill_value, self.width)
        for column in np.flatnonzero(np.diff(self.first)):
            thresholds = self.threshold[
                self.first[column] : self.first[column + 1], None
            ]
            values = np.where(
                np.isnan(matrix[:, column]), fill_value[column], matrix[:, column]
            )
            codes[column] = (values > thresholds).sum(axis=0, dtype=codes.dtype)
        return codes

    def route(self, codes: np.ndarray, trees: np.ndarray, depth: int) -> np.ndarray:
        """Return the node reached at `depth` per tree and patient, zero-based within its level."""
        column, max_left_code = self.tests

        def goes_right(cuts: np.ndarray) -> np.ndarray:
            return codes[column[cuts]] > max_left_code[cuts][..., None]

        n_patients = codes.shape[1]
        top_depth = min(depth, _NARROW_LEVELS)
        nodes = route_to_leaves(goes_right, n_patients, trees, top_depth)
        if depth == top_depth or not n_patients:
            return nodes
        patients = np.arange(n_patients)
        for tree, tree_nodes in zip(trees, nodes, strict=True):
            node = tree_nodes.astype(np.intp)
            for level in range(top_depth, depth):
                cuts = tree[level_node_slice(level)]
                flat_indexes = gather(column[cuts] * n_patients, node) + patients
                node += node + (
                    gather(codes, flat_indexes) > gather(max_left_code[cuts], node)
                )
            tree_nodes[:] = node
        return nodes


def route_to_leaves(
    goes_right: Callable, n_patients: int, trees: np.ndarray, depth: int
) -> np.ndarray:
    """Evaluate all splits of each level on byte arrays, then select results by patient path.

    On levels with few nodes, this is several times faster than looking up each patient's node.
    """
    nodes = np.zeros((len(trees), n_patients), dtype=np.uint16)
    batch_size = max(1, 2**20 // (max(n_patients, 1) << depth))
    for start in range(0, len(trees), batch_size):
        node = nodes[start : start + batch_size]
        decisions = []
        for level in range(depth):
            right = goes_right(
                trees[start : start + batch_size, level_node_slice(level)]
            )
            for decision in decisions:
                half = right.shape[1] // 2
                right = right[:, :half] ^ (
                    decision & (right[:, :half] ^ right[:, half:])
                )
            decisions.append(right)
            node += node + right[:, 0]
    return nodes


class PackedRuns(NamedTuple):
    """A block's row indexes (`rows`), grouped by the non-empty `runs` of a `Binning`."""

    n_patients: int
    rows: np.ndarray
    runs: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Binning:
    """Per-fit `cuts` and their union, the `grid`, which lets blocks be packed once for all fits.

    A *run* holds the patients in one grid bin, identified by the highest cut they exceed. These
    runs are followed by one missing-value run per feature. For each fit, `cut_of_run` maps a run
    to the highest cut it exceeds, or to the fit's cut count if it exceeds none. `run_of_cut` maps
    a cut to the first run that exceeds it.
    """

    cuts: dict[int, Cuts]
    grid: Cuts
    cut_of_run: dict[int, np.ndarray]
    run_of_cut: dict[int, np.ndarray]

    @classmethod
    def learn(
        cls,
        training: TrainingSet,
        folds: Sequence[int],
        max_bins: int,
        at_zero: bool = False,
    ) -> Binning:
        positions = training.positions
        thresholds = training.statistics.thresholds(
            list(training.scalings), max_bins, at_zero
        )
        thresholds = thresholds[
            thresholds["position"].isin(positions) & thresholds["fold"].isin(folds)
        ]
        thresholds = thresholds.explode("thresholds")
        # Use complex numbers as composite sort keys: column first, then threshold.
        columns = np.searchsorted(positions, thresholds["position"])
        keys = columns + 1j * thresholds["thresholds"].astype(float)
        grid = np.unique(keys)
        cuts, cut_of_run, run_of_cut = {}, {}, {}
        for fold in folds:
            fold_keys = keys[thresholds["fold"] == fold].to_numpy()
            medians = np.arange(len(positions)) + 1j * training.scalings[fold].median
            lower_cut = (
                np.r_[
                    np.searchsorted(fold_keys, grid, "right"),
                    np.searchsorted(fold_keys, medians),
                ]
                - 1
            )
            same_column = (
                np.append(fold_keys.real, -1)[lower_cut]
                == np.r_[grid.real, medians.real]
            )
            cuts[fold] = Cuts(
                len(positions), fold_keys.real.astype(np.int64), fold_keys.imag.copy()
            )
            cut_of_run[fold] = np.where(same_column, lower_cut, len(fold_keys))
            run_of_cut[fold] = np.searchsorted(grid, fold_keys)
        shared_cuts = Cuts(len(positions), grid.real.astype(np.int64), grid.imag.copy())
        return cls(cuts, shared_cuts, cut_of_run, run_of_cut)

    def pack(self, features: SparseMatrix) -> PackedRuns:
        """Group a block's rows into runs. Only features with a negative threshold are densified."""
        grid = self.grid
        n_runs = len(self.grid) + self.grid.width
        offsets = np.cumulative_sum(features.column_lengths, include_initial=True)
        chunks = [(np.zeros(0, np.uint16), np.zeros(0, np.intp))]
        for column, entries in enumerate(map(slice, offsets[:-1], offsets[1:])):
            rows = features.packed_rows[entries]
            values = features.values[entries]
            thresholds = grid.threshold[grid.first[column] : grid.first[column + 1]]
            if len(thresholds) and thresholds[0] < 0:
                rows = np.arange(features.n_rows, dtype=np.uint16)
                values = features.select(np.array([column])).spelled_out()[:, 0]
            code = np.searchsorted(thresholds, values)
            is_missing = np.isnan(values)
            run_ids = np.where(
                is_missing, len(grid) + column, grid.first[column] + code - 1
            )
            is_stored = is_missing | (code > 0)
            chunks.append((rows[is_stored], run_ids[is_stored]))
        rows, run_ids = map(np.concatenate, zip(*chunks, strict=True))
        rows = rows[
            np.argsort(run_ids.astype(np.min_scalar_type(n_runs)), kind="stable")
        ]
        sizes = np.bincount(run_ids).astype(np.int32)
        runs = np.flatnonzero(sizes).astype(np.int32)
        return PackedRuns(features.n_rows, rows, runs, sizes[runs])

    def codes(self, fold: int, packed: PackedRuns) -> np.ndarray:
        """Unpack a block into bin codes using a fit's cuts and medians, matching `Cuts.encode`."""
        cuts, (n_patients, rows, runs, sizes) = self.cuts[fold], packed
        column, max_left_code = (
            part[self.cut_of_run[fold][runs]] for part in cuts.tests
        )
        codes = np.zeros((cuts.width + 1, n_patients), dtype=max_left_code.dtype)
        flat_indexes = rows + np.repeat(column * n_patients, sizes)
        codes.ravel()[flat_indexes] = np.repeat(max_left_code + 1, sizes)
        codes[-1] = 0
        return codes


def level_node_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def init_empty_trees(n_trees: int, depth: int) -> np.ndarray:
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be between 1 and {MAX_DEPTH}")
    return np.full((n_trees, 2**depth - 1), NO_SPLIT, dtype=np.int32)


def sum_right_of_cuts(
    histogram: np.ndarray, cuts_per_feature: np.ndarray
) -> np.ndarray:
    """Sum the bins to the right of each cut. The last axis is indexed by highest exceeded cut."""
    last_cut = np.repeat(np.cumsum(cuts_per_feature) - 1, cuts_per_feature)
    cumulative = np.cumsum(histogram, axis=-1)
    return cumulative.take(last_cut, axis=-1) - cumulative + histogram


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that predicts risk as `intercept` plus one of the `leaf_values` of each tree.

    `gains` holds the loss reduction of each split, if the learner records it.
    """

    scaling: Scaling
    cuts: Cuts
    trees: np.ndarray
    leaf_values: np.ndarray
    intercept: float = 0.0
    gains: np.ndarray | None = None

    @property
    def depth(self) -> int:
        return self.trees.shape[1].bit_length()

    def risks(self, matrix: np.ndarray) -> np.ndarray:
        return sum(self.contributions(matrix), np.full(len(matrix), self.intercept))

    def contributions(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Return an iterator over each tree's contribution to the risk scores."""
        codes = self.cuts.encode(matrix, self.scaling.median)
        return map(
            gather, self.leaf_values, self.cuts.route(codes, self.trees, self.depth)
        )

    def splits(self) -> list[tuple]:
        """List splits as `(tree, node, position, threshold, gain)`; node k has children 2k, 2k + 1."""
        tree, node = np.nonzero(self.trees != NO_SPLIT)
        cut = self.trees[tree, node]
        gains = [None] * len(cut) if self.gains is None else self.gains[tree, node]
        position = self.scaling.positions[self.cuts.column[cut]]
        return list(zip(tree + 1, node + 1, position, self.cuts.threshold[cut], gains))
