"""Jobs that ingest raw files and follow-up reports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemarisk.cluster import map_concurrently, materialize
from hemarisk.functions.labs import finite_labs
from hemarisk.operators.outcomes import (
    LABEL_COLUMNS,
    clean_outcomes,
    get_invalid_outcomes,
)
from hemarisk.operators.profiles import profile_columns
from hemarisk.operators.upserts import (
    DELIVERY_ORDER,
    REPORT_ORDER,
    upsert_newer_rows,
    get_latest_per_patient,
)
from hemarisk.sources.deliveries import (
    get_accepted_lines,
    validate_lines,
    get_rejected_lines,
)
from hemarisk.sources.folder import DataFolder
from hemarisk.sources.schemas import COHORT_TABLES, DELIVERY_KINDS
from hemarisk.sources.store import Store


def load_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the five cohort CSV files to typed tables, and profile their columns.

    Outcomes are cleaned before writing. Other jobs can use the output folder as their data folder.
    """
    data = DataFolder(spark, data_dir)
    store = Store(spark, output_dir)
    tables = dict(
        zip(
            COHORT_TABLES,
            map_concurrently(spark, data.table, COHORT_TABLES),
            strict=True,
        )
    )
    tables["target_train"] = clean_outcomes(tables["target_train"])
    stored_tables = map_concurrently(
        spark, lambda name: store.table(name).replace(tables[name]), tables
    )
    return profile_columns(dict(zip(tables, stored_tables, strict=True)))


def _parse_deliveries(data: DataFolder, kind: str) -> DataFrame:
    """Parse and validate all lines of the `clinical` or `molecular` deliveries."""
    return validate_lines(data.table(f"{kind}_files"), DELIVERY_KINDS[kind])


def load_delivered_cohort(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    """Return each delivered patient's latest valid clinical record, and all valid mutations."""
    clinical, mutations = (
        get_accepted_lines(_parse_deliveries(data, kind)) for kind in DELIVERY_KINDS
    )
    return materialize(get_latest_per_patient(clinical, DELIVERY_ORDER)), mutations


def _ingest(data: DataFolder, kind: str, store: Store) -> DataFrame:
    parsed_df = materialize(_parse_deliveries(data, kind))
    store.table(f"{kind}_quarantine").replace(get_rejected_lines(parsed_df))
    return (
        store.table(f"{kind}_lines")
        .replace(get_accepted_lines(parsed_df))
        .drop("sent_at")
    )


def clinical_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered clinical files into one typed table, and quarantine bad files and lines."""
    return _ingest(DataFolder(spark, data_dir), "clinical", Store(spark, output_dir))


def molecular_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered mutation files into one typed table, and quarantine bad files and lines."""
    return _ingest(DataFolder(spark, data_dir), "molecular", Store(spark, output_dir))


def merge_clinical_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's most recently sent record into a stored copy of the test cohort.

    The table tracks each row's source delivery, so stale or duplicate deliveries are no-ops.
    If `output_dir` equals `data_dir`, downstream jobs score the merged cohort.
    """
    data = DataFolder(spark, data_dir)
    initial_df = data.clinical("test").select(
        "id", "center", *finite_labs(), "cytogenetics"
    )
    updates_df = get_accepted_lines(_parse_deliveries(data, "clinical"))
    table = Store(spark, output_dir).keyed_table("current_patients")
    merged_df = upsert_newer_rows(table, initial_df, updates_df, DELIVERY_ORDER)
    return merged_df.select(*initial_df.columns, "delivery_id")


def merge_outcome_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's latest valid follow-up report into the stored outcomes.

    If `output_dir` equals `data_dir`, downstream jobs train on the merged outcomes.
    """
    data = DataFolder(spark, data_dir)
    store = Store(spark, output_dir)
    reports = data.table("outcome_updates")
    store.table("report_quarantine").replace(get_invalid_outcomes(reports))
    initial_df = clean_outcomes(data.outcomes())
    updates_df = clean_outcomes(reports)
    merged_df = upsert_newer_rows(
        store.keyed_table("current_outcomes"), initial_df, updates_df, REPORT_ORDER
    )
    return merged_df.select("id", *LABEL_COLUMNS, "update_id")
