"""Exact concordance index for each feature of a sparse table, using its value as the risk score.

Patients are shuffled once, as full vectors, into time slices. Each slice scores its internal pairs,
at a cost that scales with the number of non-zero values. It then emits each feature's distinct
values as arrays, and downstream tasks score the cross-slice pairs within each value range. The
remaining pairs differ in both slice and range, and are scored from (slice, range) tile totals.

A pair scores 2 if concordant and 1 if tied, multiplied by the weight of its death.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import (
    get_default_parallelism,
    materialize,
    ship_package,
    create_small_df,
    compute_task_count,
)
from hemarisk.operators.concordance import (
    TIE_TOLERANCE,
    break_censoring_ties,
    build_pair_queries,
)
from hemarisk.operators.dominance import (
    Points,
    sum_dominance_pairs,
    aggregate_pair_sums,
    get_slice_size_bounds,
)
from hemarisk.operators.ordered import RangePartitionedRows
from hemarisk.operators.value_ranges import (
    group_nonzeros_by_feature,
    sample_range_bounds,
    iter_key_slices,
)

# Task cost of one patient's feature vector, relative to a scalar risk score.
_VECTOR_COST = 8

_EMPTY_CELLS = np.zeros(0, np.intp), np.zeros(0)


def _compute_pair_weights(
    time: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each patient's total pair weight as death and as survivor. `time` must be ascending."""
    survivor_weight = np.cumulative_sum(weight, include_initial=True)[
        np.searchsorted(time, time)
    ]
    return weight * (len(time) - np.searchsorted(time, time, "right")), survivor_weight


def _build_points(
    risk: np.ndarray, time: np.ndarray, counts: np.ndarray, weight: np.ndarray
) -> list[Points]:
    deaths = Points(time, risk, weight[:, None]).where(weight != 0)
    return [Points(time, risk, counts[:, None]), *build_pair_queries(deaths)[:2]]


def _compute_score_delta(
    risk: np.ndarray, time: np.ndarray, weight: np.ndarray, net_weight: np.ndarray
) -> float:
    """Return how much these patients' risks change a slice's score from the all-zero (tied) baseline.

    `net_weight` is each patient's pair weight as the death minus their pair weight as the survivor.
    """
    masses, *queries = _build_points(risk, time, np.ones(len(risk), np.int32), weight)
    death_weight, survivor_weight = _compute_pair_weights(time, weight)
    risk_sign = np.sign(risk) * (np.abs(risk) > TIE_TOLERANCE)
    nonzero_pair_delta = (
        np.sum(sum_dominance_pairs(masses, queries)) - death_weight.sum()
    )
    return nonzero_pair_delta + risk_sign @ (
        net_weight - death_weight + survivor_weight
    )


def _split_cells_by_range(
    cells: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each range with the cells whose risk or either tie bound falls in it, sorted by risk."""
    lower, lower_or_tied, _ = build_pair_queries(Points(cells[1], cells[0], cells[3]))
    cell_ranges = np.searchsorted(bounds, [lower.y, cells[0], lower_or_tied.y], "right")
    keys = np.sort(
        (cell_ranges * cells.shape[1] + np.arange(cells.shape[1])).ravel(),
        kind="stable",
    )
    range_ids, cell_idx = np.divmod(keys[np.diff(keys, prepend=-1) > 0], cells.shape[1])
    return (
        (range_id, cells.take(cell_idx[key_slice], axis=1))
        for range_id, key_slice in iter_key_slices(range_ids)
    )


def _score_slice(
    fills: Mapping[int, float],
    bounds: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score a time slice and yield `cells` (risk, time, patient count, weight) by feature and range.

    Each feature's first row holds its score. Patients at the slice's first or last time may tie
    with an adjacent slice, so their pairs are deferred to `_score_range`. All other patients are
    collapsed onto a single time to avoid double counting.
    """
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    patients = pa.concat_batches(batches)
    died = patients["os_status"].to_numpy(zero_copy_only=False)
    time = break_censoring_ties(patients["os_years"].to_numpy(), ~died)
    weight = patients["weight"].to_numpy() * died
    is_interior = (time[0] < time) & (time < time[-1])
    net_weight = np.zeros(len(time))
    death_weight, survivor_weight = _compute_pair_weights(
        time[is_interior], weight[is_interior]
    )
    net_weight[is_interior] = death_weight - survivor_weight
    times, time_idx = np.unique(
        np.where(is_interior, time[is_interior.argmax()], time), return_inverse=True
    )
    amounts = np.column_stack([np.ones(len(time)), weight])

    def sum_by_time(row_idx: np.ndarray | slice) -> np.ndarray:
        return np.column_stack(
            [np.bincount(time_idx[row_idx], a, len(times)) for a in amounts[row_idx].T]
        )

    slice_totals = sum_by_time(slice(None))
    baseline_score = death_weight.sum()
    nonzeros_by_feature = group_nonzeros_by_feature(
        patients["features"], np.array(list(fills), int)
    )
    for position, fill_value in fills.items():
        row_idx, risk = nonzeros_by_feature.get(position, _EMPTY_CELLS)
        risk = np.where(np.isnan(risk), fill_value, risk)
        interior_idx = row_idx[is_interior[row_idx]]
        score = baseline_score + _compute_score_delta(
            risk[is_interior[row_idx]],
            time[interior_idx],
            weight[interior_idx],
            net_weight[interior_idx],
        )
        nonzero_points = Points(risk, times[time_idx[row_idx]], amounts[row_idx])
        zero_points = Points(
            np.zeros(len(times)), times, slice_totals - sum_by_time(row_idx)
        )
        field_pairs = zip(
            nonzero_points, zero_points.where(zero_points.amount[:, 0] > 0), strict=True
        )
        merged = Points(*map(np.concatenate, field_pairs)).merged()
        cells = np.vstack([merged.x, merged.y, merged.amount.T])
        range_ids, chunks = zip(
            *_split_cells_by_range(cells, bounds.get(position, ())), strict=True
        )
        yield pa.record_batch(
            {
                "position": np.full(len(chunks), position, np.int32),
                "range": np.array(range_ids, np.int32),
                "score": np.r_[score, np.zeros(len(chunks) - 1)],
                "cells": [chunk.tobytes() for chunk in chunks],
            }
        )


def _score_range(bounds: Mapping[int, np.ndarray], chunks: pa.Table) -> pa.Table:
    """Return a range's tiles with patient counts and weights. The first holds the score so far."""
    position = chunks["position"][0].as_py()
    range_id = chunks["range"][0].as_py()
    cells = np.hstack(
        [np.frombuffer(part.as_buffer()).reshape(4, -1) for part in chunks["cells"]]
    )
    point_sets = [
        part.where(
            np.searchsorted(bounds.get(position, ()), part.y, "right") == range_id
        )
        for part in _build_points(*cells)
    ]
    # Swapping the axes gives the same sum at a lower cost, because there are few distinct times.
    masses, *queries = (Points(-part.y, -part.x, part.amount) for part in point_sets)
    score = (
        np.sum(sum_dominance_pairs(masses, queries)) + chunks["score"].to_numpy().sum()
    )
    times = np.unique(cells[1])
    counts, *weights = (
        np.bincount(times.searchsorted(x), a[:, 0], len(times))
        for x, _, a in point_sets
    )
    return pa.table(
        {
            "position": np.full(len(times), position, np.int32),
            "range": np.full(len(times), float(range_id)),
            "score": np.r_[score, np.zeros(len(times) - 1)],
            "time": times,
            "n": counts.astype(float),
            "weight": np.sum(weights, axis=0, dtype=float),
        }
    )


def _build_tile_points(tiles: pa.Table) -> list[Points]:
    time = tiles["time"].to_numpy()
    range_ids = tiles["range"].to_numpy()
    return [
        Points(time, range_ids, tiles[name].to_numpy()[:, None])
        for name in ("n", "weight")
    ]


def _sum_comparable_pair_weights(patients: DataFrame) -> float:
    """Return the total weight of all comparable pairs."""
    totals_by_time = patients.groupBy("os_years").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(os_status) AS deaths"),
        F.expr("sum(if(os_status, weight, 0)) AS weight"),
    )
    life_table = (
        RangePartitionedRows.by(totals_by_time, "os_years")
        .running_sums({"at_risk": "n"}, reverse=True)
        .rows
    )
    return (
        life_table.selectExpr("sum(weight * (at_risk - deaths))").collect()[0][0] or 0.0
    )


def compute_sparse_concordance(
    patients: DataFrame, fills: Mapping[int, float]
) -> DataFrame:
    """Return the `method` and `cindex` for each feature `position` in `fills`.

    Each feature is used as the risk score, with missing values imputed from `fills`.
    `patients` must be a materialized table with a label, a censoring `weight` and `features`.
    """
    spark = patients.sparkSession
    ship_package(spark)
    n_patients, n_null_weights, first_weighted_time, last_outcome = patients.selectExpr(
        "count(*)",
        "count_if(weight IS NULL)",
        "min(if(weight > 0, os_years, NULL))",
        "max((os_years, NOT os_status))",
    ).collect()[0]
    use_ipcw = (
        not n_null_weights
        and first_weighted_time is not None
        and (first_weighted_time, False) < last_outcome
    )
    if not use_ipcw:
        patients = patients.withColumn("weight", F.col("os_status").cast("double"))

    bounds = sample_range_bounds(
        patients, n_patients, get_slice_size_bounds(n_patients)[1]
    )
    n_slices = compute_task_count(
        spark, n_patients, *get_slice_size_bounds(n_patients, _VECTOR_COST)
    )
    sort_cols = ("os_years", F.desc("os_status"))
    cell_schema = "position int, range int, score double, cells binary"
    tile_schema = (
        "position int, range double, score double, time double, n double, weight double"
    )
    tiles = materialize(
        patients.selectExpr(
            "os_years", "os_status", "hash(id) AS hash", "weight", "features"
        )
        .repartitionByRange(n_slices, *sort_cols, "hash")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_score_slice, dict(fills), bounds), cell_schema)
        .repartition(
            max(get_default_parallelism(spark), 2 * n_slices), "position", "range"
        )
        .groupBy("position", "range")
        .applyInArrow(lambda chunks: _score_range(bounds, chunks), tile_schema)
    )
    cross_tile_scores = aggregate_pair_sums(
        tiles, ["position"], ["time", "range"], _build_tile_points, ["score"]
    )
    scores = tiles.select("position", "score").union(
        cross_tile_scores.select("position", "score")
    )
    scores = scores.groupBy("position").agg(F.sum("score").alias("score"))
    return (
        create_small_df(spark, zip(fills), "position int")
        .join(scores, "position", "left")
        .select(
            "position",
            F.lit("ipcw" if use_ipcw else "harrell").alias("method"),
            F.try_divide(
                "score", F.lit(2 * _sum_comparable_pair_weights(patients))
            ).alias("cindex"),
        )
    )
