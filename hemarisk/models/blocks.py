"""Patient training data, packed into blocks for iterative fitting.

Iterative fits scan the same patients many times, so the data is range-partitioned once into
*slices* by descending time and packed into blocks of NumPy arrays. A pass streams through each
slice and returns only aggregates. Blocks are immutable and checkpointed once. Per-block state, such
as running predictions, is stored in a small co-partitioned dataset, so losing an executor costs
only a few task retries. A fit makes hundreds of passes, so they run on an RDD to avoid query
planning overhead.

With this sort order, the risk set for a given time is every patient up to the last one with that
time. A marker row at that position holds the time's death counts, which allows ties of any size to
span slices.
"""

from __future__ import annotations

import gc
import math
import pickle
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import (
    get_default_parallelism,
    materialize,
    ship_package,
    compute_task_count,
    union_all,
)
from hemarisk.functions.vectors import rebatch
from hemarisk.models.sparse import SparseMatrix

BLOCK_ROWS = 2**14
SLICE_ROWS = 500_000
# Each pass collects a few sums per slice. Past this limit, slices hold more blocks instead.
MAX_SLICES = 4096
# With more slices than this, partial sums are merged on executors first, `MERGE_FAN_IN` at a time.
MAX_COLLECTED = 8
MERGE_FAN_IN = 64
# Higher collect limit for short passes with small sums, where a shuffle is slower than the pass.
MAX_RECOLLECTED = 32
# Ordered merges must buffer all of their inputs, so they use a smaller fan-in.
ORDERED_FAN_IN = 16

# Relative rounding error allowed between two passes that sum the same hazard increments.
_ROUNDING_TOLERANCE = 1e-11

Sums = tuple[np.ndarray, ...]


@dataclass
class Block:
    """A contiguous batch of patients within a slice.

    For each of the `death_times` with a marker row in this block, `n_at_risk` counts the block's
    patients before the marker, and `deaths` holds the cohort-wide death count for each fit.
    `copies` has one row per patient if the table includes per-tree sample counts, and `carried`
    holds the fit's state for this block; see `BlockDataset.carry`.
    """

    hashes: np.ndarray
    time: np.ndarray
    event: np.ndarray
    fold: np.ndarray
    n_at_risk: np.ndarray
    deaths: dict[int, np.ndarray]
    features: Any
    death_times: np.ndarray | None = None
    copies: np.ndarray | None = None
    carried: dict = field(default_factory=dict)


@dataclass
class Slice:
    """The input to one task. Small cohorts are replicated into lanes to increase parallelism."""

    number: int
    lane: int
    n_lanes: int
    blocks: Iterator[Block]

    def share(self, items: Iterable) -> list:
        """Return the fits or trees assigned to this lane."""
        items = list(items)
        return [
            item
            for i, item in enumerate(items)
            if i * self.n_lanes // len(items) == self.lane
        ]


SliceTask = Callable[[Slice], Iterable[tuple[Hashable, Sums]]]
Finalizer = Callable[[Hashable, Sums], Sums]


class RiskSets:
    """Running sums over risk sets, updated as a task scans its slice.

    `later` is the total weight of slices with later times, `hazard` is the cumulative hazard at the
    slice's latest time, and `floor` is the portion of that hazard from slices with earlier times.
    All three come from previous passes.
    """

    def __init__(
        self, later: np.ndarray | float = 0.0, hazard: float = 0.0, floor: float = 0.0
    ):
        self.later = later
        self.hazard = hazard
        self._floor = floor
        self._noise = _ROUNDING_TOLERANCE * hazard

    def totals(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the risk set at each of the block's death times."""
        prefix_sums = np.cumulative_sum(weights, axis=0, include_initial=True)
        totals = prefix_sums[block.n_at_risk] + self.later
        self.later = self.later + prefix_sums[-1]
        return totals

    def hazard_steps(self, block: Block, fold: int, weights: np.ndarray) -> np.ndarray:
        """Return the Breslow hazard increment at each of the block's death times."""
        totals = self.totals(block, weights)
        return block.deaths[fold] / np.where(totals > 0, totals, 1.0)

    def cumulative_hazard(self, block: Block, increments: np.ndarray) -> np.ndarray:
        """Return the cumulative hazard at each patient's time."""
        remaining = self.hazard - increments.sum()
        # Discard rounding error from this slice's increments, which an extreme relative hazard
        # would amplify.
        self.hazard = (
            remaining if remaining - self._floor > self._noise else self._floor
        )
        increments_by_row = np.bincount(
            block.n_at_risk, increments, len(block.time) + 1
        )
        return self.hazard + np.cumsum(increments_by_row[:0:-1])[::-1]


def exclusive_prefix_sums(totals: np.ndarray) -> np.ndarray:
    """For each slice, sum the totals of all slices with later times."""
    return np.cumulative_sum(totals[:-1], axis=0, include_initial=True)


def inclusive_suffix_sums(totals: np.ndarray) -> np.ndarray:
    """For each slice, sum the totals of that slice and all slices with earlier times."""
    return np.cumsum(totals[::-1], axis=0)[::-1]


def _slice_count(
    spark: SparkSession, n_patients: int, min_rows: int, n_cores: int
) -> int:
    """Return the number of slices to use, which is at least two.

    Slices can be as small as `min_rows` while their sums can be collected directly. Beyond that,
    slices are kept large so that merging their sums costs less than computing them.
    """
    n_small_slices = min(MAX_COLLECTED, n_cores, n_patients // min_rows)
    n_large_slices = compute_task_count(spark, n_patients, SLICE_ROWS // 5, SLICE_ROWS)
    return min(max(2, n_small_slices, n_large_slices), MAX_SLICES)


def _pack_blocks(
    positions: np.ndarray,
    folds: Sequence[int],
    encode: Callable[[SparseMatrix], Any] | None,
    dense_width: int,
    most_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, dense_width, most_rows):
        is_marker = batch.column("deaths").is_valid().to_numpy(zero_copy_only=False)
        patients = batch.filter(~is_marker)
        deaths = batch.column("deaths").flatten().to_numpy().reshape(-1, len(folds))
        features = SparseMatrix.of(patients.column("features"), positions)
        block = Block(
            hashes=patients.column("hash").to_numpy(),
            time=patients.column("os_years").to_numpy(),
            event=patients.column("os_status").to_numpy(zero_copy_only=False),
            fold=patients.column("fold").to_numpy(),
            n_at_risk=np.cumsum(~is_marker)[is_marker],
            deaths=dict(zip(folds, deaths.T)),
            features=encode(features) if encode else features,
            death_times=batch.column("os_years").to_numpy()[is_marker],
        )
        if "copies" in patients.column_names and len(patients):
            block.copies = (
                patients["copies"].flatten().to_numpy().reshape(len(patients), -1)
            )
        yield pa.record_batch(
            {"slice": batch.column("slice")[:1], "block": [pickle.dumps(block)]}
        )


def _load_lane_record(lane: int, row: tuple[int, bytes]) -> tuple[int, int, Block]:
    return row[0], lane, pickle.loads(row[1])


def _disable_batching(rdd: RDD) -> RDD:
    """Serialize records individually, so Spark can zip two such RDDs without a Python round trip."""
    return rdd._reserialize(CPickleSerializer())


def _attach(pair: tuple[tuple[int, int, Block], dict]) -> tuple[int, int, Block]:
    record, state = pair
    record[2].carried = state
    return record


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC run after each task does not slow short tasks."""
    gc.freeze()


def _open_slice(
    records: Iterator[tuple[int, int, Block]], n_lanes: int
) -> Slice | None:
    first = next(records, None)
    if first is None:
        return None
    _freeze_gc()
    return Slice(
        *first[:2], n_lanes, (block for _, _, block in chain([first], records))
    )


class _PackedIntegers(NamedTuple):
    """An integer array compressed for transfer: a nonzero bitmap plus downcast nonzero values."""

    shape: tuple[int, ...]
    bits: np.ndarray
    values: np.ndarray


def _pack_integers(part: Any) -> Any:
    if not isinstance(part, np.ndarray) or part.dtype.kind != "i":
        return part
    nonzero = part.ravel() != 0
    values = part.ravel().take(np.flatnonzero(nonzero))
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return _PackedIntegers(
        part.shape, np.packbits(nonzero), values.astype(np.min_scalar_type(~max_abs))
    )


def _unpack_integers(part: Any) -> Any:
    if isinstance(part, _PackedIntegers):
        dense = np.zeros(part.shape, np.int64)
        dense.ravel()[np.flatnonzero(np.unpackbits(part.bits).view(bool))] = part.values
        return dense
    return (
        part
        if isinstance(part, list)
        else np.asarray(part, np.result_type(part, np.int64))
    )


def _add_sums(first: Sums, second: Sums) -> Sums:
    """Merge two partial sums by adding arrays in 64-bit precision and concatenating lists."""
    return tuple(
        _unpack_integers(a) + _unpack_integers(b)
        for a, b in zip(first, second, strict=True)
    )


def _reduce_by_key(
    pairs: Iterable[tuple[Hashable, Sums]], merge: Callable = _add_sums
) -> dict[Hashable, Sums]:
    totals: dict[Hashable, Sums] = {}
    for key, parts in pairs:
        parts = tuple(map(_unpack_integers, parts))
        totals[key] = merge(totals[key], parts) if key in totals else parts
    return totals


def _scan_slice(
    task: SliceTask, merge: Callable, n_lanes: int, records: Iterator
) -> Iterator:
    """Run `task` on one slice and yield its partial sums, keyed by `(key, slice number)`."""
    if part := _open_slice(records, n_lanes):
        for key, parts in _reduce_by_key(task(part), merge).items():
            yield (key, part.number), tuple(map(_pack_integers, parts))


def _run_with_local_property(
    task: Callable[[Any, Slice], Iterable], name: str, part: Slice
) -> Iterable:
    return task(
        pickle.loads(bytes.fromhex(TaskContext.get().getLocalProperty(name))), part
    )


def _apply_update(
    update: Callable[[Slice], Iterable[dict]], n_lanes: int, records: Iterator
) -> Iterable:
    return update(part) if (part := _open_slice(records, n_lanes)) else ()


def _rekey_for_merge(fan_in: int, pair: tuple) -> tuple:
    (key, index), sums = pair
    return (key, index // fan_in), (index, sums)


def _merge_in_order(merge: Callable, parts: Iterable[tuple[int, Sums]]) -> Sums:
    sorted_parts = sorted(parts, key=lambda part: part[0])
    return reduce(
        merge, (tuple(map(_unpack_integers, sums)) for _, sums in sorted_parts)
    )


def _finalize_sums(
    finish: Finalizer | None, pair: tuple[Hashable, Sums]
) -> tuple[Hashable, Sums]:
    key = pair[0]
    sums = tuple(map(_unpack_integers, pair[1]))
    return key, finish(key, sums) if finish else sums


class BlockDataset:
    """Checkpointed `(slice, lane, block)` records, with one partition per slice and lane.

    When used as a context manager, the partitions are also cached on the executors.
    """

    def __init__(self, records: RDD, n_slices: int, n_lanes: int):
        self.records = records
        self.n_slices = n_slices
        self.n_lanes = n_lanes
        self.n_passes = 0
        self._source = records
        # The last RDD is the current state; earlier ones are needed until a pass materializes it.
        self._carried: list[RDD] = []
        self._prepared: dict[Callable, RDD] = {}
        # Threads may share Spark local properties, so each fit uses a unique property name.
        self._message_name = f"hemarisk.message.{uuid.uuid4().hex}"

    def __enter__(self) -> BlockDataset:
        self.records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rdd in (self.records, *self._carried):
            rdd.unpersist()
        self.records.context.setLocalProperty(self._message_name, None)

    @classmethod
    def pack(
        cls,
        patients: DataFrame,
        n_patients: int,
        positions: np.ndarray,
        folds: Sequence[int],
        encode: Callable[[SparseMatrix], Any] | None,
        min_rows: int,
        max_lanes: int = 1,
        dense_width: int | None = None,
        core_fraction: float = 1.0,
        block_scale: int = 1,
    ) -> BlockDataset:
        """Pack patients into blocks for the fits that hold out `folds`.

        `encode` optionally transforms the features. Slices are replicated into at most `max_lanes`
        lanes to use idle cores within `core_fraction` of the cluster. Blocks are sized so that a
        task can densify `dense_width` features per patient (all by default). `block_scale`
        multiplies that size, for encodings that are narrower than the raw values.
        """
        spark = patients.sparkSession
        ship_package(spark)
        n_cores = math.ceil(core_fraction * get_default_parallelism(spark))
        n_slices = _slice_count(spark, n_patients, min_rows, n_cores)
        n_lanes = max(1, min(max_lanes, n_cores // n_slices))
        if len(folds) == 1:
            patients = patients.where(f"fold != {folds[0]}")
        deaths = F.expr(
            f"array({', '.join(f'count_if(fold != {fold})' for fold in folds)})"
        )
        markers_df = (
            patients.where("os_status").groupBy("os_years").agg(deaths.alias("deaths"))
        )
        columns = ["xxhash64(id) AS hash", "os_years", "os_status", "fold", "features"]
        columns += {"copies"}.intersection(patients.columns)
        sort_keys = (F.desc("os_years"), F.asc_nulls_last("hash"))
        width = math.ceil((dense_width or len(positions)) / block_scale)
        max_rows = min(block_scale * BLOCK_ROWS, np.iinfo(np.uint16).max)
        pack_rows = partial(
            _pack_blocks, positions, list(folds), encode, width, max_rows
        )
        blocks_df = materialize(
            union_all([patients.selectExpr(*columns), markers_df])
            .repartitionByRange(n_slices, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("slice", F.spark_partition_id())
            .mapInArrow(pack_rows, "slice int, block binary")
        )
        lane_rdds = [
            _disable_batching(blocks_df.rdd.map(partial(_load_lane_record, lane)))
            for lane in range(n_lanes)
        ]
        return cls(spark.sparkContext.union(lane_rdds), n_slices, n_lanes)

    def run(
        self,
        task: SliceTask,
        finish: Finalizer | None = None,
        large_results: bool = False,
    ) -> dict[Hashable, Sums]:
        """Run one pass and sum, by key, the tuples of arrays that the tasks yield.

        `finish` reduces each total where it is aggregated. That happens on the executors if there
        are more than a few slices, or if `large_results` marks the totals as too large to collect.
        """
        sums, n_tasks = self._sums(task, _add_sums), self.n_slices * self.n_lanes
        if self.n_slices <= MAX_COLLECTED and not large_results:
            totals = _reduce_by_key(
                (key, parts) for (key, _), parts in self._collect(sums)
            )
            return dict(map(partial(_finalize_sums, finish), totals.items()))
        if self.n_slices > MERGE_FAN_IN:
            sums = sums.map(
                lambda pair: ((pair[0][0], pair[0][1] // MERGE_FAN_IN), pair[1])
            )
            sums = sums.reduceByKey(_add_sums, n_tasks)
        sums = sums.map(lambda pair: (pair[0][0], pair[1])).reduceByKey(
            _add_sums, min(n_tasks, 1024)
        )
        return dict(self._collect(sums.map(partial(_finalize_sums, finish))))

    def rerun(
        self, task: Callable[[Any, Slice], Iterable], message: Any
    ) -> dict[Hashable, Sums]:
        """Like `run`, but for a task that is reused across passes with a small `message` for each.

        Job setup takes a quarter of a short pass. With few slices, the same RDD is therefore
        collected again, and the message is passed as a Spark local property.
        """
        if self.n_slices > MAX_RECOLLECTED:
            return self.run(partial(task, message))
        if task not in self._prepared:
            wrapped_task = partial(_run_with_local_property, task, self._message_name)
            self._prepared[task] = self._sums(wrapped_task, _add_sums)
        self.records.context.setLocalProperty(
            self._message_name, pickle.dumps(message).hex()
        )
        return _reduce_by_key(
            (key, parts) for (key, _), parts in self._collect(self._prepared[task])
        )

    def run_in_order(
        self, task: SliceTask, merge: Callable[[Sums, Sums], Sums], finish: Finalizer
    ) -> dict[Hashable, Sums]:
        """Run one pass, merging its sums in slice order and finalizing them on the executors.

        `merge` must be associative. It takes the sums of two adjacent time ranges, later one first.
        """
        sums = self._sums(task, merge)
        n_parts = self.n_slices
        while n_parts > 1:
            groups = sums.map(partial(_rekey_for_merge, ORDERED_FAN_IN))
            groups = groups.groupByKey(self.n_slices * self.n_lanes)
            sums = groups.mapValues(partial(_merge_in_order, merge))
            n_parts /= ORDERED_FAN_IN
        totals = sums.map(lambda pair: _finalize_sums(finish, (pair[0][0], pair[1])))
        return dict(self._collect(totals))

    def _sums(self, task: SliceTask, merge: Callable) -> RDD:
        return self._source.mapPartitions(
            partial(_scan_slice, task, merge, self.n_lanes)
        )

    def _collect(self, rdd: RDD) -> list:
        results = rdd.collect()
        self.n_passes += 1
        while len(self._carried) > 1:
            self._carried.pop(0).unpersist()
        return results

    def by_slice(self, sums: dict[Hashable, Sums], key: Hashable) -> Sums:
        """Stack the results keyed by `(key, slice number)`, filling empty slices with zeros."""
        slice_sums = [sums.get((key, index)) for index in range(self.n_slices)]
        zeros = [np.zeros_like(part) for part in next(filter(None, slice_sums), ())]
        return tuple(
            np.stack(parts) for parts in zip(*(parts or zeros for parts in slice_sums))
        )

    def carry(
        self,
        update: Callable[[Slice], Iterable[dict]],
        checkpoint: bool = False,
        afresh: bool = False,
    ) -> None:
        """Set each block's `carried` state for later passes to the dict `update` yields for it.

        The update is lazy: it is computed during the next pass and triggers no job of its own.
        `update` sees the previous state unless `afresh` is set. If `checkpoint` is set, the state
        is checkpointed, truncating the lineage to recompute after an executor is lost.
        """
        source = self.records if afresh else self._source
        state_rdd = _disable_batching(
            source.mapPartitions(partial(_apply_update, update, self.n_lanes))
        )
        state_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if checkpoint:
            state_rdd.checkpoint()
        self._carried.append(state_rdd)
        self._source, self._prepared = self.records.zip(state_rdd).map(_attach), {}
