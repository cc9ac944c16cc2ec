"""Sparse feature vectors.

Each patient has only a few dozen of the hundreds of features, so vectors are stored as maps from
1-based position to value. An absent position means 0 and a null value means missing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of dense matrix cells that a task materializes at once.
MAX_MATRIX_CELLS = 2**23


def feature_map(values: Sequence[Column | str]) -> Column:
    """Build a feature vector from the given columns, in order."""
    positions = F.sequence(F.lit(1), F.lit(len(values)))
    return F.map_from_arrays(positions, F.array(*values).cast("array<double>"))


def literal_array(values: np.ndarray) -> Column:
    """Encode a large numeric array as a single literal, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def make_position_lookup(
    positions: np.ndarray, values: np.ndarray
) -> Callable[[Column], Column]:
    """Return a function that looks up a value by position, defaulting to 0."""
    lookup_table = np.zeros(positions.max(initial=0) + 1)
    lookup_table[positions] = values
    literal = literal_array(lookup_table)
    return lambda position: F.coalesce(F.get(literal, position), F.lit(0.0))


def dense_array(entries_col: str, width: int, value_field: str = "value") -> Column:
    """Convert sparse entries (structs sorted by `key`) to a dense array of length `width`.

    Each entry is left-padded with zeros, which is cheaper than one lookup per position.
    """
    return F.expr(f"""
        concat(
            flatten(transform({entries_col}, (entry, i) -> concat(
                array_repeat(0, entry.key - coalesce(get({entries_col}, i - 1).key, 0) - 1),
                array(entry.{value_field})
            ))),
            array_repeat(0, {width} - coalesce(try_element_at({entries_col}, -1).key, 0))
        )
    """)


def gather(
    values: np.ndarray, indexes: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Like `values.take(indexes)` for valid indexes, but skips bounds checks for a 2x speedup."""
    return values.take(indexes, axis, mode="wrap")


def span_indexes(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given spans."""
    ends = np.cumsum(sizes, dtype=np.intp)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], width: int, max_rows: int = 2**14
) -> Iterator:
    """Rebatch to a fixed row count that bounds the size of a dense matrix with `width` columns."""
    batch_size = max(1, min(max_rows, MAX_MATRIX_CELLS // max(width, 1)))
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cutoff = len(combined) - len(combined) % batch_size
        yield from (
            combined[start : start + batch_size]
            for start in range(0, cutoff, batch_size)
        )
        pending = [combined[cutoff:]]
    yield from (remainder for remainder in pending if len(remainder))


def to_coo(vectors: pa.MapArray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert vectors to COO (row, column, value) arrays; keys not in `positions` get column -1."""
    offsets = vectors.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    keys = vectors.keys.to_numpy()[entry_slice]
    values = vectors.items.to_numpy(zero_copy_only=False)[entry_slice]
    key_to_column = np.full(max(keys.max(initial=0), positions.max(initial=0)) + 1, -1)
    key_to_column[positions] = np.arange(len(positions))
    return (
        np.repeat(np.arange(len(vectors)), np.diff(offsets)),
        key_to_column[keys],
        values,
    )


def to_matrix(vectors: pa.MapArray, positions: np.ndarray) -> np.ndarray:
    """Convert vectors to a dense matrix with one column per given position; nulls become NaN."""
    rows, columns, values = to_coo(vectors, positions)
    # Column-major, to match how models read it. Unselected positions go to an extra last column.
    matrix = np.zeros((len(positions) + 1, len(vectors)))
    matrix.ravel()[columns * len(vectors) + rows] = values
    return matrix[:-1].T


def to_dense_lists(vectors: pa.MapArray, width: int) -> pa.ListArray:
    """Convert sparse vectors to dense arrays of length `width`, preserving nulls."""
    rows, columns, values = to_coo(vectors, np.arange(1, width + 1))
    is_null_entry = vectors.items.slice(vectors.offsets[0].as_py(), len(rows)).is_null()
    in_range = columns >= 0
    flat_indexes = (rows * width + columns)[in_range]
    elements = np.zeros(len(vectors) * width)
    is_null = np.zeros(len(vectors) * width, bool)
    elements[flat_indexes], is_null[flat_indexes] = (
        values[in_range],
        is_null_entry.to_numpy(zero_copy_only=False)[in_range],
    )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * width
    elements = pa.array(elements, mask=is_null)
    return pa.ListArray.from_arrays(offsets, elements, mask=vectors.is_null())


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
