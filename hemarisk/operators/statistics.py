"""Exact medians, means and variances of every feature, for all training splits at once.

No patient-level table is sorted or shuffled. The first scan builds a log-scale histogram per
feature and fold, and later scans refine the buckets that contain a median. Histograms are
summarized on the executors, so only a few numbers per feature and fold are collected to the driver.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemarisk.cluster import (
    broadcast_if_small,
    materialize,
    ship_package,
    create_small_df,
)
from hemarisk.functions.vectors import rebatch, to_lists, to_matrix
from hemarisk.operators.features import explode_nonzero_values
from hemarisk.operators.thresholds import compute_quantile_thresholds

# Sentinel held-out fold for a fit that trains on all patients.
NO_FOLD = -1

# A feature's variance must exceed this threshold for it to be used in training.
MIN_VARIANCE = 0.001

# First-scan buckets are 1/64 (1.6%) wide. The offset keeps the log of any non-zero double positive.
_LOG_BUCKET = "sign(value) * floor((ln(abs(value)) + 750) * 64)"
ZOOM_BUCKETS = 2048


@dataclass(frozen=True)
class Scaling:
    """Imputation and standardization parameters for the features at `positions`, fit on training data.

    The mean and population variance are computed after median imputation.
    """

    positions: np.ndarray
    median: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def select(self, indexer: np.ndarray | Sequence[int]) -> Scaling:
        arrays = (self.positions, self.median, self.mean, self.variance)
        return Scaling(*(array[indexer] for array in arrays))

    def extended(self, other: Scaling) -> Scaling:
        return Scaling(
            *map(np.concatenate, zip(astuple(self), astuple(other), strict=True))
        )

    def rescaled(self) -> Scaling:
        """Return the scaling for the same features after dividing them by their `scale`."""
        has_variance = (self.variance > 0) & np.isfinite(self.variance)
        median = self.median / self.scale
        mean = self.mean / self.scale
        return Scaling(self.positions, median, mean, has_variance.astype(float))

    def standardize(self, matrix: np.ndarray) -> np.ndarray:
        imputed = np.where(np.isnan(matrix), self.median, matrix)
        imputed -= self.mean
        imputed /= self.scale
        return imputed

    def transform(self, patients: DataFrame) -> DataFrame:
        """Convert `features` to an imputed and standardized array."""
        ship_package(patients.sparkSession)
        index = patients.columns.index("features")
        schema = patients.withColumn(
            "features", F.lit(None).cast("array<double>")
        ).schema

        def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, len(self.positions)):
                matrix = self.standardize(
                    to_matrix(batch.column(index), self.positions)
                )
                yield batch.set_column(index, "features", to_lists(matrix))

        return patients.mapInArrow(standardize, schema)


class _Histogram(NamedTuple):
    """Counts and summary statistics per `bucket` and `fold`, sorted ascending by both."""

    bucket: np.ndarray
    fold: np.ndarray
    n: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table | pd.DataFrame, fold_sizes: np.ndarray | None = None
    ) -> _Histogram:
        """Build a histogram of non-missing values. With `fold_sizes`, include implicit zeros."""
        histogram = cls(*(table[name].to_numpy() for name in cls._fields))
        if fold_sizes is not None:
            folds = np.arange(len(fold_sizes))
            n_zeros = fold_sizes - np.bincount(
                histogram.fold, histogram.n, len(folds)
            ).astype(np.int64)
            zeros = np.zeros(len(folds))
            zero_buckets = cls(zeros, folds, n_zeros, zeros, zeros, zeros, zeros)
            histogram = cls(
                *map(np.concatenate, zip(histogram, zero_buckets, strict=True))
            )
        histogram = histogram.where(np.lexsort([histogram.fold, histogram.bucket]))
        return histogram.where((histogram.n > 0) & ~np.isnan(histogram.bucket))

    def where(self, indexer: np.ndarray) -> _Histogram:
        return _Histogram(*(array[indexer] for array in self))

    def locate(self, held_out: int, rank: int) -> dict:
        """Find the bucket containing a training split's 0-based `rank`, and the rank within it."""
        train_counts = self.n * (self.fold != held_out)
        bucket = self.bucket[
            np.searchsorted(np.cumsum(train_counts), rank, side="right")
        ]
        bucket_stats = self.where(self.bucket == bucket)
        return {
            "rank": rank - train_counts[self.bucket < bucket].sum(),
            "low": bucket_stats.low.min(),
            "high": bucket_stats.high.max(),
            "size": bucket_stats.n.sum(),
        }


def _aggregate_histogram(values: DataFrame, key: str, bucket: Column) -> DataFrame:
    return values.groupBy(key, bucket.alias("bucket"), "fold").agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )


_MEDIAN_BOUNDS_SCHEMA = "n long, mean double, variance double, rank long, low double, high double, size long"


def _find_median_bounds(histogram: _Histogram, held_out: int) -> Iterator[dict]:
    """Yield bounds on a training split's two middle values, with moments of its non-missing values."""
    train = histogram.where(histogram.fold != held_out)
    if n := train.n.sum():
        # Give constant features their exact value and zero variance to avoid rounding error.
        has_variance = train.low.min() < train.high.max()
        mean = (train.n / n) @ train.mean if has_variance else train.low[0]
        variance = (
            (train.n / n) @ (train.variance + (train.mean - mean) ** 2)
            if has_variance
            else 0.0
        )
        for rank in ((n - 1) // 2, n // 2):
            yield {
                "n": n,
                "mean": mean,
                "variance": variance,
                **histogram.locate(held_out, rank),
            }


class FeatureStatistics:
    """Feature distributions of a materialized table with `features` and a 0-based `fold`."""

    def __init__(self, patients: DataFrame, width: int):
        ship_package(patients.sparkSession)
        self.width = width
        self._patients = patients.select("fold", "features")
        self._values = explode_nonzero_values(self._patients)
        sizes = dict(patients.groupBy("fold").count().collect())
        folds = range(max(sizes, default=-1) + 1)
        self._fold_sizes = np.array([sizes.get(fold, 0) for fold in folds], np.int64)
        self._thresholds: dict[tuple, pd.DataFrame] = {}
        self._thresholds_lock = threading.Lock()

    @cached_property
    def _cells(self) -> DataFrame:
        return materialize(
            _aggregate_histogram(self._values, "position", F.expr(_LOG_BUCKET))
        )

    def n_patients(self, held_out: int = NO_FOLD) -> int:
        return int(self._fold_sizes[np.arange(len(self._fold_sizes)) != held_out].sum())

    def scalings(
        self, held_out: Sequence[int], is_imputed: bool = False
    ) -> dict[int, Scaling]:
        """Fit a scaling for each held-out fold on the patients in the other folds.

        A feature with only missing values has median 0. If `is_imputed` is set, the medians are
        never used, so the scans that make them exact are skipped.
        """
        bounds = self._locate_middles(held_out)
        bounds = bounds if is_imputed else self._zoom(bounds)
        return {
            fold: self._scaling(fold, bounds[bounds["fold"] == fold])
            for fold in held_out
        }

    def thresholds(
        self, held_out: Sequence[int], max_bins: int, at_zero: bool = False
    ) -> pd.DataFrame:
        """Return `compute_quantile_thresholds` for all features, cached for reuse across learners."""
        cache_key = (tuple(held_out), max_bins, at_zero)
        with self._thresholds_lock:
            if cache_key not in self._thresholds:
                table_args = self._patients, self.width, self._fold_sizes
                self._thresholds[cache_key] = compute_quantile_thresholds(
                    *table_args, *cache_key
                )
        return self._thresholds[cache_key]

    def _locate_middles(self, held_out: Sequence[int]) -> pd.DataFrame:
        """Apply `_find_median_bounds` to each feature's histogram for each held-out fold."""
        schema = StructType.fromDDL(f"position int, fold int, {_MEDIAN_BOUNDS_SCHEMA}")
        arrow_schema = to_arrow_schema(schema)
        fold_sizes = self._fold_sizes
        folds = list(held_out)

        def summarize_feature(table: pa.Table) -> pa.Table:
            histogram = _Histogram.of(table, fold_sizes)
            position = table["position"][0].as_py()
            keys = ({"position": position, "fold": fold} for fold in folds)
            records = [
                key | row
                for key in keys
                for row in _find_median_bounds(histogram, key["fold"])
            ]
            return pa.Table.from_pylist(records, arrow_schema)

        bounds_df = self._cells.groupBy("position").applyInArrow(
            summarize_feature, schema
        )
        return (
            bounds_df.toArrow()
            .to_pandas()
            .sort_values(["fold", "position"], ignore_index=True)
        )

    def _zoom(self, bounds: pd.DataFrame) -> pd.DataFrame:
        """Refine each interval to one value, splitting small buckets by value and others by width."""
        while len(pending := bounds[bounds["low"] < bounds["high"]]):
            pending = pending.assign(
                search=pending.groupby(["position", "low"]).ngroup()
            )
            intervals = pending.drop_duplicates("search")
            intervals_df = create_small_df(
                self._values.sparkSession,
                intervals[["search", "position", "low", "high", "size"]].itertuples(
                    index=False
                ),
                "search int, position int, start double, end double, size bigint",
            )
            joined_df = self._values.join(
                broadcast_if_small(intervals_df, len(intervals)), "position"
            )
            sub_bucket = f"floor((value - start) / (end - start) * {ZOOM_BUCKETS})"
            bucket = F.expr(f"if(size <= {ZOOM_BUCKETS}, value, {sub_bucket})")
            counts = _aggregate_histogram(
                joined_df.where("value BETWEEN start AND end"), "search", bucket
            )
            by_search = counts.toArrow().to_pandas().groupby("search")
            histograms = {
                search_id: _Histogram.of(group) for search_id, group in by_search
            }
            locations = [
                histograms[row.search].locate(row.fold, row.rank)
                for row in pending.itertuples()
            ]
            for name in locations[0]:
                bounds.loc[pending.index, name] = [
                    location[name] for location in locations
                ]
        return bounds

    def _scaling(self, held_out: int, bounds: pd.DataFrame) -> Scaling:
        def average_by_position(name: str) -> np.ndarray:
            halves = bounds[name].to_numpy() / 2
            return np.bincount(
                bounds["position"].to_numpy() - 1, halves, self.width
            ).astype(float)

        median, mean, variance, n = map(
            average_by_position, ("low", "mean", "variance", "n")
        )
        missing_rate = 1 - n / max(self.n_patients(held_out), 1)
        return Scaling(
            np.arange(1, self.width + 1),
            median,
            mean + missing_rate * (median - mean),
            (1 - missing_rate) * (variance + missing_rate * (median - mean) ** 2),
        )
