"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> str | None:
    """Return the path of the first name that exists under `folder`, or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return next(
        (f"{folder}/{n}" for n in names if fs.exists(hadoop_path.suffix(f"/{n}"))), None
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes under `path` and its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file, failing if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
