"""Shared Structured Streaming utilities.

A job processes all available files and then returns. Its progress and state are checkpointed in the
output directory, so rerunning with the same directory processes only new files. Every write is
labelled with its batch ID, which makes replaying an interrupted batch idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hemarisk.cluster import materialize, create_small_df
from hemarisk.sources import files
from hemarisk.sources.schemas import MOLECULAR_FIELDS, require_columns, to_ddl_schema
from hemarisk.sources.store import Store

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream `NAME.parquet`, either a directory that receives new files or a single file."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_mutation_stream(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    """Stream a cohort's mutations. As in batch reads, missing optional columns are omitted."""
    name, fields = f"molecular_{cohort}", MOLECULAR_FIELDS
    path = f"{data_dir}/{name}.parquet"
    if (
        files.exists(spark, path)
        and spark.read.schema("id string").parquet(path).inputFiles()
    ):
        source_columns = spark.read.parquet(path).columns
        require_columns(source_columns, fields, path)
        fields = [field for field in fields if field.name in source_columns]
    return read_table_stream(spark, data_dir, name, to_ddl_schema(fields))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, however late they arrive.

    Streaming deduplication has no partial aggregation, so each Arrow batch is deduplicated before
    the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def run_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `process_batch` on each batch of new or updated rows, with a label stable on replay."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"progress/{name}"))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                materialize(batch_df), f"batch{batch_id}"
            )
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame, store: Store, name: str, key_columns: list[str]
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return its contents."""
    table = store.keyed_table(name, key_columns)
    run_batches(stream, store, name, table.upsert)
    return (
        table.read()
        if table.exists()
        else create_small_df(store.spark, [], stream.schema.toDDL())
    )
