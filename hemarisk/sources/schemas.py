"""The columns of every input."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from hemarisk.functions.labs import LABS


@dataclass(frozen=True)
class Field:
    """A column: its name in tables, its type, and its header in the files that centers send."""

    name: str
    type: str
    header: str
    required: bool = True


CLINICAL_FIELDS = (
    Field("id", "string", "ID"),
    Field("center", "string", "CENTER", required=False),
    *(Field(lab, "double", lab.upper()) for lab in LABS),
    Field("cytogenetics", "string", "CYTOGENETICS"),
)

MOLECULAR_FIELDS = (
    Field("id", "string", "ID"),
    Field("chr", "string", "CHR", required=False),
    Field("start_pos", "bigint", "START", required=False),
    Field("end_pos", "bigint", "END", required=False),
    Field("ref_allele", "string", "REF", required=False),
    Field("alt_allele", "string", "ALT", required=False),
    Field("gene", "string", "GENE"),
    Field("protein_change", "string", "PROTEIN_CHANGE", required=False),
    Field("effect", "string", "EFFECT", required=False),
    Field("vaf", "double", "VAF", required=False),
)

OUTCOME_FIELDS = (
    Field("id", "string", "ID"),
    Field("os_years", "string", "OS_YEARS"),
    Field("os_status", "double", "OS_STATUS"),
)

COHORTS = ("train", "test")

COHORT_TABLES = {
    "clinical_train": CLINICAL_FIELDS,
    "clinical_test": CLINICAL_FIELDS,
    "molecular_train": MOLECULAR_FIELDS,
    "molecular_test": MOLECULAR_FIELDS,
    "target_train": OUTCOME_FIELDS,
}

DELIVERY_KINDS = {"clinical": CLINICAL_FIELDS, "molecular": MOLECULAR_FIELDS}

DELIVERY_SCHEMA = "delivery_id bigint, sent_at timestamp_ntz, csv_text string"
REPORT_SCHEMA = "update_id bigint, id string, os_years string, os_status double, reported_at timestamp_ntz"


def to_ddl_schema(fields: Collection[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def require_columns(
    columns: Collection[str], fields: Collection[Field], source: str
) -> None:
    """Fail, naming them, if any required fields are not among the columns."""
    missing = [
        field.name for field in fields if field.required and field.name not in columns
    ]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
