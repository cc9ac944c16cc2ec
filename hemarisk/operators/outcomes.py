"""Survival labels: `os_years` until death or last follow-up, and `os_status`, true for death."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.functions.labs import finite_labs
from hemarisk.functions.numbers import parse_decimal
from hemarisk.operators.mutations import with_mutation_burden

LABEL_COLUMNS = ("os_years", "os_status")


def _parse_os_years() -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return parse_decimal(F.col("os_years").cast("string")) + 0.0


def _parse_os_status() -> Column:
    return F.expr("nanvl(try_cast(os_status AS double), NULL) != 0")


def coerce_outcomes(outcomes: DataFrame) -> DataFrame:
    """Cast the label columns. Unparseable values become null; any non-zero status is a death."""
    return outcomes.withColumns(
        {"os_years": _parse_os_years(), "os_status": _parse_os_status()}
    )


def clean_outcomes(outcomes: DataFrame) -> DataFrame:
    """Cast the labels and drop rows with an invalid time or status. Other columns pass through."""
    return coerce_outcomes(outcomes).dropna(subset=LABEL_COLUMNS)


def get_invalid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_outcomes` drops, with a rejection `reason`."""
    reason = F.when(_parse_os_years().isNull(), "no usable time").when(
        _parse_os_status().isNull(), "no usable status"
    )
    return outcomes.withColumn("reason", reason).where("reason IS NOT NULL")


def with_labels(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join survival labels to patients, dropping those without a valid outcome."""
    return patients.join(clean_outcomes(outcomes).select("id", *LABEL_COLUMNS), "id")


def labelled_cohort(
    clinical: DataFrame, mutations: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return labelled patients with their center, finite lab values and mutation burden."""
    labelled = with_labels(clinical, outcomes).select(
        "id", "center", *LABEL_COLUMNS, *finite_labs()
    )
    return with_mutation_burden(labelled, mutations)
