"""Upserts that keep the latest report per patient, even when updates arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.sources.store import KeyedTable

# Ordering columns that determine a patient's latest row; nulls sort as oldest.
DELIVERY_ORDER = ("sent_at", "delivery_id", "line_no")
REPORT_ORDER = ("reported_at", "update_id")


def get_latest_per_patient(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per id. Unlike a window, this reduces skewed ids before the shuffle."""
    latest_row = F.max_by(F.struct(*df.drop("id").columns), F.struct(*order_cols))
    return df.groupBy("id").agg(latest_row.alias("newest")).select("id", "newest.*")


def upsert_newer_rows(
    table: KeyedTable,
    initial_df: DataFrame,
    updates_df: DataFrame,
    order_cols: Sequence[str],
) -> DataFrame:
    """Upsert the updates that are newer than the stored rows, and return the table.

    A missing table is initialized from `initial_df`, whose rows are older than any update.
    """
    if not table.exists():
        table.replace(union_all([initial_df, updates_df.where("false")]))
    stored_versions = table.read().select("id", F.struct(*order_cols).alias("stored"))
    newer_df = (
        get_latest_per_patient(updates_df, order_cols)
        .join(stored_versions, "id", "left")
        .where(F.isnull("stored") | (F.struct(*order_cols) > F.col("stored")))
    )
    table.upsert(newer_df.drop("stored"))
    return table.read()
