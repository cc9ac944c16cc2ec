"""Range partitioning of feature values, so they can be shuffled as arrays instead of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.functions.vectors import to_coo

_SAMPLED_PER_RANGE = 100


def sample_range_bounds(
    patients: DataFrame, n_patients: int, range_size: int
) -> dict[int, np.ndarray]:
    """Estimate range bounds per feature position, targeting `range_size` values per range.

    As in Spark's range partitioning, the bounds are sampled and only affect how work is distributed.
    """
    if n_patients <= range_size:
        return {}
    step = min(_SAMPLED_PER_RANGE, range_size)
    sampled_df = patients.sample(step / range_size, seed=0).select(
        F.explode("features")
    )
    bounds_expr = f"filter(sort_array(collect_list(value)), (v, i) -> i % {step} = {step - 1}) AS bounds"
    bounds_df = (
        sampled_df.groupBy("key").agg(F.expr(bounds_expr)).where("size(bounds) > 0")
    )
    return {position: np.unique(values) for position, values in bounds_df.collect()}


def iter_key_slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield `(key, slice)` for each distinct key. Keys must be non-negative and sorted ascending."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
    return zip(keys[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def group_nonzeros_by_feature(
    vectors: pa.MapArray, positions: np.ndarray
) -> dict[int, tuple[np.ndarray, ...]]:
    """Map each position to the ascending row indices and values of its non-zero or missing entries."""
    rows, columns, values = to_coo(vectors, positions)
    nonzero_idx = np.flatnonzero((columns >= 0) & (values != 0))
    columns = columns[nonzero_idx].astype(np.min_scalar_type(len(positions)))
    order = np.argsort(columns, kind="stable")
    rows, values = rows[nonzero_idx[order]], values[nonzero_idx[order]]
    return {
        int(positions[i]): (rows[span], values[span])
        for i, span in iter_key_slices(columns[order])
    }
