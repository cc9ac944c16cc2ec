"""Data profiling for the raw tables: column statistics, center summaries and integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import create_small_df, union_all
from hemarisk.functions.labs import LABS, finite_labs
from hemarisk.operators.mutations import with_mutation_burden
from hemarisk.operators.outcomes import clean_outcomes, coerce_outcomes


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and distinct values for each table and column."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        # Add zero so that -0.0 and 0.0 cast to the same string.
        stack_args = ", ".join(
            f"'{column}', string({column}{' + 0D' if dtype == 'double' else ''})"
            for column, dtype in table.dtypes
        )
        stack_expr = (
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, value)"
        )
        return table.selectExpr(f"'{name}' AS table_name", stack_expr)

    keys = ["table_name", "column_name"]
    value_counts = (
        union_all(unpivot_table(*item) for item in tables.items())
        .groupBy(*keys, "value")
        .count()
    )
    zero_counts = create_small_df(
        value_counts.sparkSession,
        [
            (name, column, 0)
            for name, table in tables.items()
            for column in table.columns
        ],
        "table_name string, column_name string, count bigint",
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy(keys)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
        )
    )


def profile_centers(
    clinical: DataFrame, mutations: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Compute patient, label, death and mutation counts and missing-value rates per center."""
    patients = clinical.select(
        "id", "center", "cytogenetics", *finite_labs()
    ).selectExpr(
        "id",
        "center",
        "int(cytogenetics IS NULL) AS no_karyotype",
        " + ".join(f"int({lab} IS NULL)" for lab in LABS) + " AS missing_labs",
    )
    patients = with_mutation_burden(patients, mutations)
    if outcomes is None:
        patients = patients.withColumn("os_status", F.lit(None).cast("boolean"))
    else:
        patients = patients.join(clean_outcomes(outcomes), "id", "left")
    return patients.groupBy("center").agg(
        F.expr("count(*) AS n_patients"),
        F.expr("count(os_status) AS n_labelled"),
        F.expr("count_if(os_status) AS n_deaths"),
        F.expr("sum(n_mutations) AS n_mutations"),
        F.expr("avg(no_karyotype) AS karyotype_missing_share"),
        F.expr(f"avg(missing_labs) / {len(LABS)} AS lab_missing_share"),
    )


def find_integrity_issues(
    clinical: DataFrame,
    mutations: DataFrame,
    outcomes: DataFrame | None = None,
    training_patients: DataFrame | None = None,
) -> DataFrame:
    """Return an `(issue, id, n_rows)` row for each data issue that training would silently ignore.

    Also checks `outcomes` and overlap with `training_patients` when provided. All tables are
    unioned and aggregated by id once, which avoids a join per check.
    """
    mutation_counts = mutations.groupBy(mutations.columns).count()
    count_dfs = [
        clinical.selectExpr("id", "1L AS patients"),
        mutation_counts.selectExpr("id", "count AS mutations", "count - 1 AS repeats"),
    ]
    issue_exprs = {
        "mutation_without_patient": "if(patients = 0, mutations, 0)",
        "repeated_mutation": "repeats",
        "patient_without_mutation": "if(mutations = 0, patients, 0)",
    }
    if outcomes is not None:
        invalid_expr = "bigint(os_years IS NULL OR os_status IS NULL) AS unusable"
        count_dfs.append(
            coerce_outcomes(outcomes).selectExpr("id", "1L AS outcomes", invalid_expr)
        )
        issue_exprs |= {
            "patient_without_outcome": "if(outcomes = 0, patients, 0)",
            "outcome_without_patient": "if(patients = 0, outcomes, 0)",
            "unusable_outcome": "unusable",
        }
    if training_patients is not None:
        count_dfs.append(training_patients.selectExpr("id", "1L AS in_train"))
        issue_exprs["also_in_train"] = "least(patients, in_train)"

    combined_df = union_all(count_dfs)
    agg_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.drop("id").columns
    ]
    stack_args = ", ".join(f"'{issue}', {expr}" for issue, expr in issue_exprs.items())
    return (
        combined_df.groupBy("id")
        .agg(*agg_exprs)
        .selectExpr("id", f"stack({len(issue_exprs)}, {stack_args}) AS (issue, n_rows)")
        .where("n_rows > 0")
        .select("issue", "id", "n_rows")
    )
