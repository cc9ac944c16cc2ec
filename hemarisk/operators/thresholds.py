"""Candidate split thresholds for trees, computed from the exact ranks of each feature's values.

Each feature is summarized as patient counts per distinct value and training split. The counts are
additive, so a value shared by most patients is pre-aggregated to one number before the shuffle.
They are shuffled as arrays and ranked per value range on the executors. Only range totals and bin
bounds are collected to the driver.

Bins depend only on the order of the values, so shifting or rescaling a feature yields the same
patient splits. A feature's *dominant* value, often zero, gets its own bin and is excluded from the
quantiles, so sparse features are binned as finely as dense ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hemarisk.cluster import materialize, ship_package, compute_task_count
from hemarisk.functions.vectors import rebatch
from hemarisk.operators.value_ranges import (
    group_nonzeros_by_feature,
    sample_range_bounds,
    iter_key_slices,
)

# Patients per counting batch, and the approximate number of a feature's values per range.
BATCH_ROWS = 2**15
RANGE_VALUES = 200_000
# Minimum and maximum patients per ranking task. Each task processes one range at a time.
_TASK_PATIENTS = (5_000, 50_000)

# Cap the number of quantile bins so that each holds roughly this many patients or more.
MIN_BIN_VALUES = 5

# Relative tolerance within which values are treated as equal up to floating-point error.
ROUNDING_TOLERANCE = 4e-9


class _RankStats(NamedTuple):
    """A feature's patient count, rank offset for one range, and mode, per training split."""

    total: np.ndarray
    n_lower: np.ndarray
    commonest: np.ndarray
    n_commonest: np.ndarray


def _count_by_value(
    values: np.ndarray, folds: np.ndarray, weights: np.ndarray, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and a matrix of their counts by fold."""
    distinct, value_idx = np.unique(values, return_inverse=True)
    counts = np.bincount(value_idx * n_folds + folds, weights, len(distinct) * n_folds)
    return distinct, counts.astype(np.int64).reshape(-1, n_folds)


def _add_zero_counts(
    entries: Sequence[np.ndarray], n_zeros: np.ndarray
) -> list[np.ndarray]:
    zero_entries = np.zeros(len(n_zeros)), np.arange(len(n_zeros)), n_zeros
    return list(map(np.concatenate, zip(entries, zero_entries, strict=True)))


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(~int(np.abs(values).max())))


def _count_batches(
    width: int,
    n_folds: int,
    bounds: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count values per feature, range and fold. Non-zero or NaN entries decrement the zero count."""
    for batch in rebatch(batches, 1, BATCH_ROWS):
        row_folds, records = batch["fold"].to_numpy(), []
        for position, (rows, values) in group_nonzeros_by_feature(
            batch["features"], np.arange(width) + 1
        ).items():
            not_nan = ~np.isnan(values)
            n_explicit = np.bincount(row_folds[rows], minlength=n_folds)
            entries = values[not_nan], row_folds[rows[not_nan]], np.ones(not_nan.sum())
            distinct, counts = _count_by_value(
                *_add_zero_counts(entries, -n_explicit), n_folds
            )
            value_idx, folds = np.nonzero(counts)
            entries = (
                distinct[value_idx],
                _downcast_integers(folds),
                _downcast_integers(counts[value_idx, folds]),
            )
            for range_id, span in iter_key_slices(
                np.searchsorted(bounds.get(position, ()), entries[0], "right")
            ):
                serialized = pickle.dumps([array[span] for array in entries])
                records.append(
                    {"position": position, "range": range_id, "counts": serialized}
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _iter_training_counts(
    counts: np.ndarray, held_out: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each training split's value counts from a matrix of counts by value and fold."""
    totals = counts.sum(axis=1, dtype=np.int64)
    return (
        totals - counts[:, f] if 0 <= f < counts.shape[1] else totals for f in held_out
    )


def _merge_range(
    fold_sizes: np.ndarray, held_out: Sequence[int], partial_counts: pa.Table
) -> pa.Table:
    """Merge a range's partial `counts` and add a `summary` of each training split's size and mode."""
    entries = list(
        map(
            np.concatenate,
            zip(*map(pickle.loads, partial_counts["counts"].to_pylist())),
        )
    )
    entries = entries if entries[0].all() else _add_zero_counts(entries, fold_sizes)
    values, counts = _count_by_value(*entries, len(fold_sizes))
    summary = [
        (n.sum(), n.max(), values[n == n.max()][-1])
        for n in _iter_training_counts(counts, held_out)
    ]
    payloads = {
        "counts": (values, _downcast_integers(counts)),
        "summary": np.array(summary, float).T,
    }
    keys = {name: partial_counts[name][:1] for name in ("position", "range")}
    return pa.table(
        keys | {name: [pickle.dumps(payload)] for name, payload in payloads.items()}
    )


def _ranks(ranges_df: DataFrame) -> dict[tuple[int, int], _RankStats]:
    """Collect the small range summaries and derive feature-wide rank statistics for each range."""
    ranks = {}
    summaries = sorted(ranges_df.select("position", "range", "summary").collect())
    for position, feature_summaries in groupby(summaries, lambda row: row.position):
        feature_summaries = {
            row.range: pickle.loads(row.summary) for row in feature_summaries
        }
        sizes, mode_counts, modes = np.stack(list(feature_summaries.values()), axis=1)
        sizes = sizes.astype(np.int64)
        max_counts = mode_counts.max(axis=0).astype(np.int64)
        modes = np.where(mode_counts == max_counts, modes, -np.inf).max(axis=0)
        for range_id, n_lower in zip(
            feature_summaries, np.cumsum(sizes, axis=0) - sizes, strict=True
        ):
            ranks[position, range_id] = _RankStats(
                sizes.sum(axis=0), n_lower, modes, max_counts
            )
    return ranks


def _compute_bin_bounds(
    values: np.ndarray,
    counts: np.ndarray,
    ranks: _RankStats,
    max_bins: int,
    at_zero: bool,
) -> dict[str, np.ndarray]:
    """Compute each bin's `low` and `high` bounds. A value that fills a quantile starts a new bin."""
    total, n_lower, mode, mode_count = ranks
    n_dominant = mode_count if mode_count > 1 and mode_count * max_bins >= total else 0
    is_above = (values > mode) | (n_dominant == 0)
    n_remaining = max(total - n_dominant, 1)
    n_bins = min(max_bins, n_remaining // MIN_BIN_VALUES)
    key = (
        (n_lower + np.cumsum(counts) - counts - is_above * n_dominant)
        * n_bins
        // n_remaining
    )
    is_dominant = (values == mode) & ~is_above
    is_frequent = counts * n_bins >= n_remaining
    for flag in (is_above, is_dominant, is_frequent, at_zero & (values > 0)):
        key = 2 * key + flag
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return {
        "bin": key[starts],
        "low": values[starts],
        "high": np.maximum.reduceat(values, starts),
    }


def _bin_ranges(
    ranks: Mapping[tuple[int, int], _RankStats],
    held_out: Sequence[int],
    max_bins: int,
    at_zero: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for row in batch.to_pylist():
            (values, counts), position = pickle.loads(row["counts"]), row["position"]
            split_stats = map(_RankStats, *ranks[position, row["range"]])
            for fold, n, stats in zip(
                held_out,
                _iter_training_counts(counts, held_out),
                split_stats,
                strict=True,
            ):
                if n.any():
                    bins = _compute_bin_bounds(
                        values[n > 0], n[n > 0], stats, max_bins, at_zero
                    )
                    repeat = partial(np.full, len(bins["bin"]), dtype=np.int32)
                    chunks.append(
                        {"fold": repeat(fold), "position": repeat(position)} | bins
                    )
        if chunks:
            yield pa.record_batch(
                {c: np.concatenate([chunk[c] for chunk in chunks]) for c in chunks[0]}
            )


def compute_quantile_thresholds(
    patients: DataFrame,
    width: int,
    fold_sizes: np.ndarray,
    held_out: Sequence[int],
    max_bins: int,
    at_zero: bool = False,
) -> pd.DataFrame:
    """Compute ascending `thresholds` per held-out `fold` and `position`, using only the other folds.

    `patients` is a materialized table with `features` of size `width` and a `fold` column matching
    `fold_sizes`. Thresholds are midpoints between adjacent bins. With `at_zero`, zero is also a
    threshold whenever it separates a feature's values.
    """
    spark = patients.sparkSession
    n_patients = int(fold_sizes.sum())
    keys = ["fold", "position"]
    ship_package(spark)
    bounds = sample_range_bounds(patients, n_patients, RANGE_VALUES)
    counts_schema = "position bigint, range bigint, counts binary"
    merged_schema = f"{counts_schema}, summary binary"
    ranges_df = materialize(
        patients.select("fold", "features")
        .mapInArrow(
            partial(_count_batches, width, len(fold_sizes), bounds), counts_schema
        )
        .repartition(
            compute_task_count(spark, n_patients, *_TASK_PATIENTS), "position", "range"
        )
        .groupBy("position", "range")
        .applyInArrow(
            lambda table: _merge_range(fold_sizes, held_out, table), merged_schema
        )
    )
    compute_bins = partial(_bin_ranges, _ranks(ranges_df), held_out, max_bins, at_zero)
    partial_bins = ranges_df.mapInArrow(
        compute_bins, "fold int, position int, bin bigint, low double, high double"
    )
    by_bin = partial_bins.toArrow().to_pandas().groupby([*keys, "bin"], as_index=False)
    bins = by_bin.agg({"low": "min", "high": "max"})
    bins = bins.sort_values([*keys, "low"], ignore_index=True)
    prev_high = bins.groupby(keys)["high"].shift()
    low = bins["low"]
    bins["thresholds"] = (prev_high / 2 + low / 2).mask(
        at_zero & (prev_high <= 0) & (low > 0), 0.0
    )
    valid_splits = bins[low - prev_high > ROUNDING_TOLERANCE * low.abs()]
    return (
        valid_splits.groupby(keys)["thresholds"].apply(pd.Series.to_numpy).reset_index()
    )
