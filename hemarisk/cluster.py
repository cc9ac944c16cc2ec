"""Cluster utilities: shared storage, checkpointing, partition sizing and concurrent jobs."""

from __future__ import annotations

import io
import math
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemarisk.sources import files

MAX_BROADCAST_ROWS = 200_000

# Vectors contain long runs of a few repeated values, which Snappy compresses by about 20x at most.
PARQUET_CODEC = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by the cluster"
                )
            shared_dir = tempfile.mkdtemp(prefix="hemarisk-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet: slower to start, several times smaller for wide rows."""
    path = new_shared_path(df.sparkSession, "table")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_shared_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for data of unknown size."""
    return max(
        get_default_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that keeps each task within `max_rows` rows.

    Uses more tasks, up to the default parallelism, as long as each gets at least `min_rows` rows.
    """
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(get_default_parallelism(spark), n_rows // min_rows),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has too few partitions to keep the cores busy."""
    n_cores = get_default_parallelism(df.sparkSession)
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `MAX_BROADCAST_ROWS`, to avoid a shuffle join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or metrics via Arrow, so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Apply `func` to a few independent items, one driver thread each; yield results in order."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        yield from (future.result() for future in futures)


def submit_in_background(
    spark: SparkSession, func: Callable[[], Result]
) -> Future[Result]:
    """Run `func` and its Spark jobs in a background thread, returning a future for the result."""
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        return pool.submit(inheritable_thread_target(spark)(func))
    finally:
        pool.shutdown(wait=False)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps))
