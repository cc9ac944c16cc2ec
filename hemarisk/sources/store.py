"""Versioned, crash-safe storage for job outputs.

Every write goes to a new numbered subdirectory and is committed by Spark's `_SUCCESS` marker. An
interrupted write therefore leaves the previous version readable, and nothing is ever overwritten
or deleted. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemarisk.cluster import PARQUET_CODEC, new_shared_path, create_small_df
from hemarisk.sources import files

log = logging.getLogger(__name__)

# Compact into a new full snapshot after this many upserts to keep reads cheap.
UPSERTS_PER_VERSION = 32
N_BUCKETS = 256

# Standard CSV: embedded quotes are doubled and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FULL = "full"
_PART_NAME = re.compile(r"(\d{8})-(.+)-[0-9a-f]{8}")


class _Part(NamedTuple):
    number: int
    label: str
    path: str


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _create_parquet_writer(rows: DataFrame) -> Callable[[str], None]:
    return partial(_create_writer(rows).parquet, compression=PARQUET_CODEC)


class VersionedOutput:
    """A directory of committed writes, each either a full snapshot or an incremental delta."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def _parts(self) -> list[_Part]:
        matches = map(_PART_NAME.fullmatch, files.list_names(self.spark, self.folder))
        parts = [_Part(int(m[1]), m[2], f"{self.folder}/{m[0]}") for m in matches if m]
        return [
            part for part in parts if files.exists(self.spark, f"{part.path}/_SUCCESS")
        ]

    def exists(self) -> bool:
        return bool(self._parts)

    def paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        start = max(
            (i for i, part in enumerate(self._parts) if part.label == _FULL), default=0
        )
        return [part.path for part in self._parts[start:]]

    def _next_number(self) -> int:
        return self._parts[-1].number + 1 if self._parts else 1

    def _publish(self, write: Callable[[str], None], label: str = _FULL) -> None:
        """Write a new part. Delta writes are idempotent: each label is committed at most once."""
        if label != _FULL and any(part.label == label for part in self._parts):
            return
        part_number = self._next_number()
        path = f"{self.folder}/{part_number:08d}-{label}-{uuid.uuid4().hex[:8]}"
        write(path)
        self._parts.append(_Part(part_number, label, path))
        log.info("wrote %s", path)


class Table(VersionedOutput):
    """A Parquet table that supports full replacement and appends."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new full snapshot and return them read back from storage."""
        self._publish(_create_parquet_writer(rows))
        return self.read(rows.schema)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, skipping the write if `label` has already been committed."""
        self._publish(_create_parquet_writer(rows), label)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(self.paths(), "parquet", schema)

    def read_or_empty(self, schema: str) -> DataFrame:
        return (
            self.read(schema)
            if self.exists()
            else create_small_df(self.spark, [], schema)
        )


class KeyedTable(VersionedOutput):
    """A merge-on-read Parquet table with one row per key. Upserts write only the changed rows."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder)
        self.key = list(key)

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, _FULL)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert rows by key, skipping the write if `label` has already been committed."""
        self._write(rows, label or f"change{self._next_number()}")
        if len(self.paths()) > UPSERTS_PER_VERSION:
            self.replace(self.read())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key.

        If `keys_df` is given, keep only rows whose first key column matches it. Files are sorted by
        a hash bucket of that column, so looking up a few keys skips most of each file.
        """
        paths = self.paths()
        rows = self.spark.read.parquet(*paths)
        columns = rows.drop("_part", "_bucket").columns
        if keys_df is not None:
            buckets = [
                row[0] for row in keys_df.select(self._bucket).distinct().collect()
            ]
            rows = rows.where(F.col("_bucket").isin(buckets)).join(
                keys_df, self.key[0], "left_semi"
            )
        if len(paths) == 1:
            return rows.select(columns)
        latest = F.max_by(F.struct(*columns), "_part").alias("latest")
        return (
            rows.groupBy(self.key)
            .agg(latest)
            .select(
                *(name if name in self.key else f"latest.{name}" for name in columns)
            )
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key[0]), F.lit(N_BUCKETS))

    def _write(self, rows: DataFrame, label: str) -> None:
        rows = rows.withColumns(
            {"_part": F.lit(self._next_number()), "_bucket": self._bucket}
        )
        self._publish(
            _create_parquet_writer(rows.sortWithinPartitions("_bucket")), label
        )


class CsvExport(VersionedOutput):
    """CSV part files, each with a header. Reading them in file name order preserves row order."""

    def replace(self, rows: DataFrame) -> None:
        self._publish(_create_writer(rows).options(**CSV_OPTIONS).csv)


class Document(VersionedOutput):
    """A small text file, such as a model or a report."""

    def __init__(self, spark: SparkSession, folder: str, file_name: str):
        super().__init__(spark, folder)
        self.file_name = file_name

    def replace(self, text: str) -> None:
        def write(path: str) -> None:
            files.write_bytes(self.spark, f"{path}/{self.file_name}", text.encode())
            files.write_bytes(self.spark, f"{path}/_SUCCESS", b"")

        self._publish(write)

    def read(self) -> str:
        return files.read_bytes(
            self.spark, f"{self.paths()[-1]}/{self.file_name}"
        ).decode()


class Store:
    """A job's output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Store:
        return Store(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def keyed_table(self, name: str, key: Sequence[str] = ("id",)) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key)

    def csv(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.path(name))

    def document(self, name: str, extension: str = "json") -> Document:
        return Document(self.spark, self.path(name), f"{name}.{extension}")

    def write_json(self, name: str, content: Any) -> None:
        self.document(name).replace(json.dumps(content))

    def read_json(self, name: str) -> Any:
        return json.loads(self.document(name).read())
