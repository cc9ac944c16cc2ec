"""Weighted 2D dominance sums, computed without materializing the pairs.

A query point *dominates* the mass points that have a greater x and a smaller y. With time as x and
risk as y, these are a death and the patients who survived longer with a lower risk.

`aggregate_pair_sums` range-partitions each group into slices by x. Each slice sums its internal
pairs, collapses its points onto a single x to avoid double counting, and merges points with equal
coordinates. Later passes alternate between y and x. Two passes leave about (rows / slice size)²
points, so even a very large group soon fits in one task. Each pass costs one shuffle and
O(n log n) work.

Channels are processed in small *bands*, so task memory does not grow with the channel count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, ship_package, compute_task_count, union_all
from hemarisk.functions.vectors import gather, to_lists

# Groups of up to this many rows are summed in a single task. Slices may be `SLICE_GROWTH` times
# larger once all cores are in use.
SLICE_ROWS = 100_000
SLICE_GROWTH = 4

# Rows per prefix-sum block, chosen to fit in the CPU cache.
_CACHE_BLOCK_ROWS = 2048

# Converts an integer-valued double to an exact decimal. A direct cast would round it to 17 digits.
_EXACT_TOTAL_EXPR = (
    "cast(floor(total / 4294967296) AS decimal(27)) * 4294967296"
    " + bigint(pmod(total, 4294967296))"
)


class Points(NamedTuple):
    """Weighted 2D points. `amount` has one row per point and one column per channel."""

    x: np.ndarray
    y: np.ndarray
    amount: np.ndarray

    def where(self, selector: np.ndarray) -> Points:
        selector = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Points(*(field.take(selector, axis=0) for field in self))

    def merged(self) -> Points:
        """Merge points with equal coordinates, summing their amounts."""
        if not len(self.x):
            return self
        x, y, amount = self.where(np.lexsort((self.y, self.x)))
        starts = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        return Points(x[starts], y[starts], np.add.reduceat(amount, starts))


# Converts a group's rows to its mass points, followed by one set of query points per sum.
ToPoints = Callable[[pa.Table], list[Points]]


def _prefix_sums(amount: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading zero row. The sums must fit in the input dtype."""
    prefix_sums = np.zeros((len(amount) + 1, amount.shape[1]), amount.dtype)
    for start in range(0, len(amount), _CACHE_BLOCK_ROWS):
        block = prefix_sums[start : start + _CACHE_BLOCK_ROWS + 1]
        block[1:] = amount[start : start + _CACHE_BLOCK_ROWS]
        np.cumsum(block, axis=0, dtype=amount.dtype, out=block)
    return prefix_sums


def _query_wavelet_matrix(
    rank: np.ndarray, amount: np.ndarray, end: np.ndarray, rank_limit: np.ndarray
) -> np.ndarray:
    """Traverse a wavelet matrix from each position (Claude, Navarro and Ordóñez 2015).

    Each level stably partitions the masses by one bit of their rank, zeros first, so a contiguous
    range stays contiguous on each side. A query branches on the matching bit of `rank_limit` and,
    when that bit is 1, adds the amounts of the preceding zero-bit masses. The difference between
    the results for two positions is the total amount between them with a rank below the limit.
    """
    totals = np.zeros((len(end), amount.shape[1]), amount.dtype)
    for bit in reversed(range(int(rank.max(initial=0)).bit_length())):
        is_bit_set = rank & (1 << bit) > 0
        zero_counts = np.cumulative_sum(~is_bit_set, include_initial=True)
        order = np.argsort(is_bit_set, kind="stable")
        rank = gather(rank, order)
        amount = gather(amount, order, axis=0)
        prefix_sums = _prefix_sums(amount[: zero_counts[-1]])
        zeros_before = gather(zero_counts, end)
        limit_bit = (rank_limit >> bit) & 1
        totals += gather(prefix_sums, zeros_before * limit_bit, axis=0)
        end = zeros_before + limit_bit * (zero_counts[-1] + end - 2 * zeros_before)
    return totals


def sum_dominated_mass(masses: Points, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each query (x, y), sum the amounts of the masses with a greater x and a smaller y."""
    masses = masses.where(np.argsort(-masses.x, kind="stable"))
    unique_y, rank = np.unique(masses.y, return_inverse=True)
    end = np.searchsorted(-masses.x, -x)
    rank_limit = np.searchsorted(unique_y, y)
    totals = gather(
        _prefix_sums(masses.amount), end * (rank_limit == len(unique_y)), axis=0
    )

    interior_idx = np.flatnonzero((0 < rank_limit) & (rank_limit < len(unique_y)))
    rank_limit = rank_limit[interior_idx]
    all_limits = np.arange(len(unique_y))
    wavelet_sums = _query_wavelet_matrix(
        rank,
        masses.amount,
        np.r_[all_limits * 0, end[interior_idx]],
        np.r_[all_limits, rank_limit],
    )
    totals[interior_idx] = wavelet_sums[len(unique_y) :] - gather(
        wavelet_sums, rank_limit, axis=0
    )
    return totals


def sum_dominance_pairs(
    masses: Points, query_sets: Sequence[Points]
) -> list[np.ndarray]:
    """Sum query amount times mass amount over all dominance pairs, per query set and channel."""
    return [parts[0] for parts in _sum_dominance_pairs_exact(masses, query_sets)]


def _sum_dominance_pairs_exact(
    masses: Points, query_sets: Sequence[Points]
) -> list[np.ndarray]:
    x, y = (
        np.concatenate([queries[axis] for queries in query_sets]) for axis in (0, 1)
    )
    dominated = np.split(
        sum_dominated_mass(masses, x, y), np.cumsum([len(q.x) for q in query_sets])
    )
    return [
        _exact_dot(queries.amount, mass) for queries, mass in zip(query_sets, dominated)
    ]


def _exact_dot(amount: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Return the per-channel dot product as two rows: the rounded total and its residual.

    Integer totals in the first channel, such as pair counts, can exceed a double's 53-bit
    precision. They are then summed as integers, and the second row holds the rounding error.
    """
    totals = np.pad((amount * mass).sum(axis=0)[None], ((0, 1), (0, 0)))
    if (
        abs(totals[0, 0]) >= 2**52
        and not (amount[:, 0] % 1).any()
        and not (mass[:, 0] % 1).any()
    ):
        exact_total = sum(
            int(a) * int(m) for a, m in zip(amount[:, 0], mass[:, 0], strict=True)
        )
        totals[:, 0] = float(exact_total), exact_total - int(float(exact_total))
    return totals


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition that is sorted by the `by` columns."""

    def iter_keyed_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            bounds = {0, len(batch)}
            for name in by:
                bounds.update(
                    pc.run_end_encode(batch.column(name)).run_ends.to_pylist()
                )
            for start, end in pairwise(sorted(bounds)):
                yield [batch.column(name)[start].as_py() for name in by], batch[
                    start:end
                ]

    for _, group in groupby(iter_keyed_chunks(), key=itemgetter(0)):
        yield pa.Table.from_batches(chunk for _, chunk in group)


def _deserialize_points(n_sums: int, rows: pa.Table) -> list[Points]:
    point_sets = []
    for role in range(n_sums + 1):
        role_rows = rows.filter(pc.equal(rows["role"], role))
        amount = pc.list_flatten(role_rows["amount"]).to_numpy()
        amount = amount.reshape(len(role_rows), -1 if len(role_rows) else 1)
        point_sets.append(
            Points(role_rows["x"].to_numpy(), role_rows["y"].to_numpy(), amount)
        )
    return point_sets


def _split_and_merge_points(
    point_sets: list[Points],
) -> tuple[list[Points], list[Points]]:
    """Return a slice's interior points and the merged, axis-swapped points for the next pass.

    Points at the slice's minimum or maximum x may tie with an adjacent slice, so they keep their x.
    """
    all_x = np.concatenate([points.x for points in point_sets])
    min_x, max_x = all_x.min(), all_x.max()
    collapsed_x = all_x[all_x > min_x].min(initial=max_x)
    interior_sets, next_pass_sets = [], []
    for points in point_sets:
        is_interior = (min_x < points.x) & (points.x < max_x)
        interior_sets.append(points.where(is_interior))
        next_pass_sets.append(
            Points(
                -points.y, -np.where(is_interior, collapsed_x, points.x), points.amount
            ).merged()
        )
    return interior_sets, next_pass_sets


def _sum_slices(
    by: Sequence[str],
    bands: Mapping[int, ToPoints],
    whole: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's partial sums (rows with NaN coordinates) and its points for the next pass.

    If `whole` is true, every slice is a complete group and only the sums are emitted.
    """
    nan_coords = np.full(2, np.nan)
    for rows in _iter_sorted_groups(batches, by):
        for band, to_points in bands.items():
            point_sets = to_points(rows)
            (masses, *queries), next_pass_sets = (
                (point_sets, []) if whole else _split_and_merge_points(point_sets)
            )
            sums = [
                Points(nan_coords, nan_coords, total)
                for total in _sum_dominance_pairs_exact(masses, queries)
            ]
            for role, (x, y, amount) in [
                *enumerate(sums, 1),
                *enumerate(next_pass_sets),
            ]:
                columns = {name: pa.repeat(rows[name][0], len(x)) for name in by}
                columns.setdefault("band", np.full(len(x), band, dtype=np.int32))
                columns |= {
                    "role": np.full(len(x), role, dtype=np.int32),
                    "x": x,
                    "y": y,
                }
                yield pa.record_batch(
                    columns | {"amount": to_lists(np.asarray(amount, float))}
                )


def get_slice_size_bounds(n_rows: int, row_cost: int = 1) -> tuple[int, int]:
    """Return the minimum and maximum rows per slice for a group of `n_rows` rows.

    Merging only reduces the point count if slices are larger than the square root of `n_rows`.
    """
    base_rows = SLICE_ROWS // row_cost
    sqrt_rows = math.isqrt(n_rows)
    return max(base_rows, 24 * sqrt_rows), max(SLICE_GROWTH * base_rows, 48 * sqrt_rows)


def _get_task_size_bounds(n_rows: int, row_cost: int) -> tuple[int, int]:
    """Return `get_slice_size_bounds`, capped at `SLICE_ROWS` unless the square-root bound is higher.

    Each row expands to several points, each with about a dozen indexes regardless of channel count.
    """
    min_rows, max_rows = get_slice_size_bounds(n_rows, row_cost)
    return min_rows, min(max_rows, get_slice_size_bounds(n_rows, SLICE_GROWTH)[1])


def aggregate_pair_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    to_points: ToPoints | Mapping[int, ToPoints],
    sums: Sequence[str],
    row_cost: int = 1,
) -> DataFrame:
    """Compute `sum_dominance_pairs` per group and `channel`; `sums` names each query set's column.

    `rows` is scanned more than once. `order` must sort rows by the x of their points and include a
    tiebreaker to keep slices small. `to_points` may map each band's first channel to its function.
    `row_cost` reduces the slice size for bands with many channels.
    When amounts are counts, `whole_<name>` holds the first channel's sum as an exact decimal.
    """
    spark = rows.sparkSession
    ship_package(spark)
    key_ddl = "".join(f"{name} {dtype}, " for name, dtype in rows.select(*by).dtypes)
    schema = f"{key_ddl}band int, role int, x double, y double, amount array<double>"
    bands = to_points if isinstance(to_points, Mapping) else {0: to_points}
    group_cols, partial_sums = list(by), []
    while True:
        size_stats = (
            rows.groupBy(*group_cols)
            .count()
            .agg(F.count("*"), F.sum("count"), F.max("count"))
        )
        n_groups, n_rows, max_group_rows = (
            size or 0 for size in size_stats.collect()[0]
        )
        min_slice_rows, max_slice_rows = _get_task_size_bounds(max_group_rows, row_cost)
        n_tasks = compute_task_count(spark, n_rows, min_slice_rows, max_slice_rows)
        whole = max_group_rows <= min_slice_rows or n_tasks == 1
        if whole:
            n_tasks = compute_task_count(
                spark, n_rows, min_slice_rows // 20 + 1, max_slice_rows
            )
            slices = rows.repartition(max(1, min(n_tasks, n_groups)), *group_cols)
        else:
            slices = rows.repartitionByRange(n_tasks, *group_cols, *order)
        slices = slices.sortWithinPartitions(*group_cols) if group_cols else slices
        result = slices.mapInArrow(
            partial(_sum_slices, group_cols, bands, whole), schema
        )
        if whole:
            partial_sums.append(result)
            break
        result = materialize(result)
        partial_sums.append(result.where("isnan(x)"))
        rows, order = result.where("NOT isnan(x)"), ("x", "y")
        group_cols = [*by, "band"]
        bands = {0: partial(_deserialize_points, len(sums))}

    agg_exprs = [
        F.expr(f"sum(if(role = {i}, total, 0D)) AS {name}")
        for i, name in enumerate(sums, 1)
    ]
    whole = "sum(if(role = {} AND channel = 0, {}, 0)) AS whole_{}"
    agg_exprs += [
        F.expr(whole.format(i, _EXACT_TOTAL_EXPR, name))
        for i, name in enumerate(sums, 1)
    ]
    return (
        union_all(partial_sums)
        .select(*by, "band", "role", F.posexplode("amount").alias("channel", "total"))
        .withColumn("channel", F.expr("band + channel"))
        .groupBy(*by, "channel")
        .agg(*agg_exprs)
    )
