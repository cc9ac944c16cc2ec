"""Streaming ingestion of delivered files and follow-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import map_concurrently, run_concurrently, union_all
from hemarisk.operators.outcomes import (
    LABEL_COLUMNS,
    clean_outcomes,
    get_invalid_outcomes,
)
from hemarisk.operators.upserts import REPORT_ORDER
from hemarisk.sources.deliveries import (
    get_accepted_lines,
    summarize_deliveries,
    validate_lines,
    get_rejected_lines,
)
from hemarisk.sources.schemas import DELIVERY_KINDS, DELIVERY_SCHEMA, REPORT_SCHEMA
from hemarisk.sources.store import Store
from hemarisk.streaming.runner import (
    deduplicate_stream,
    upsert_stream,
    run_batches,
    read_table_stream,
)


def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest clinical and mutation files as they arrive, recording each file in a ledger table.

    Accepted lines are appended to typed tables and rejected ones quarantined, each exactly once.
    """
    store = Store(spark, output_dir).child("delivery_stream")

    def ingest(kind: str) -> DataFrame:
        lines = store.table(f"{kind}_lines")
        quarantine = store.table(f"{kind}_quarantine")
        ledger = store.table(f"{kind}_ledger")

        def write_batch(batch_df: DataFrame, label: str) -> None:
            lines.append(get_accepted_lines(batch_df), label)
            quarantine.append(get_rejected_lines(batch_df), label)
            ledger.append(summarize_deliveries(batch_df), label)

        deliveries = read_table_stream(
            spark, data_dir, f"{kind}_files", DELIVERY_SCHEMA
        )
        validated = validate_lines(deliveries, DELIVERY_KINDS[kind])
        run_batches(validated, store, kind, write_batch)
        ledger_df = ledger.read_or_empty(summarize_deliveries(validated).schema.toDDL())
        return ledger_df.select(F.lit(kind).alias("kind"), "*")

    return union_all(map_concurrently(spark, ingest, DELIVERY_KINDS))


def stream_outcome_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's latest survival label and quarantine invalid reports.

    No watermark is used because reports can arrive over a year late and must still be processed.
    """
    store = Store(spark, output_dir).child("outcome_stream")
    reports = read_table_stream(spark, data_dir, "outcome_updates", REPORT_SCHEMA)
    latest_report = F.max_by(
        F.struct(*LABEL_COLUMNS, "update_id"), F.struct(*REPORT_ORDER)
    )
    outcomes = (
        deduplicate_stream(clean_outcomes(reports))
        .groupBy("id")
        .agg(latest_report.alias("newest"), F.count("*").alias("n_reports"))
        .select("id", "newest.*", "n_reports")
    )
    quarantine = store.table("quarantine")
    current_outcomes, _ = run_concurrently(
        spark,
        lambda: upsert_stream(outcomes, store, "outcomes", ["id"]),
        lambda: run_batches(
            get_invalid_outcomes(reports), store, "quarantine", quarantine.append
        ),
    )
    return current_outcomes
