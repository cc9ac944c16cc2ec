"""Per-patient summaries of the mutation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.functions.numbers import reduce_precision, zero_if_undefined
from hemarisk.operators.terms import TOTAL, explode_term_mentions, vaf_statistics

VAF_FEATURES = ("mean_vaf", "max_vaf", "std_vaf", "min_vaf")
SUMMARY_FEATURES = (
    "n_mutations",
    "n_unique_genes",
    *VAF_FEATURES,
    "n_distinct_effects",
    "n_clonal",
    "n_subclonal",
    "clonal_ratio",
)


def distinct_term_counts() -> list[Column]:
    """Return gene and effect count aggregates. Terms are unique per patient, so need no DISTINCT."""
    return [
        F.expr("count_if(kind = 'gene') AS n_unique_genes"),
        F.expr("count_if(kind = 'effect') AS n_distinct_effects"),
    ]


def summary_aggregates() -> list[Column]:
    """Return aggregates that reduce a patient's terms to the inputs of `summary_features`."""
    source_cols = {"n_mutations": "n_rows"}
    source_cols |= {name: name for name in (*VAF_FEATURES, "n_clonal", "n_subclonal")}
    total_exprs = (
        f"max(if(kind = '{TOTAL}', {source}, NULL)) AS {alias}"
        for alias, source in source_cols.items()
    )
    return [*map(F.expr, total_exprs), *distinct_term_counts()]


def summary_features() -> list[Column]:
    """Return the `SUMMARY_FEATURES` columns, which are all 0 for patients without mutations."""

    def build_feature_column(name: str) -> Column:
        if name in ("mean_vaf", "std_vaf"):
            # Reduce precision so patients with identical mutations tie regardless of partitioning.
            return zero_if_undefined(reduce_precision(F.col(name))).alias(name)
        if name in VAF_FEATURES:
            return zero_if_undefined(F.col(name)).alias(name)
        value_expr = "n_clonal / (n_mutations + 1)" if name == "clonal_ratio" else name
        return F.expr(f"coalesce({value_expr}, 0) AS {name}")

    return [build_feature_column(name) for name in SUMMARY_FEATURES]


def summarize_mutations(patients: DataFrame, mutations: DataFrame) -> DataFrame:
    """Compute mutation burden, diversity, VAF statistics and clonality for every patient."""
    by_id = explode_term_mentions(mutations, [TOTAL]).groupBy("id")
    totals = by_id.agg(F.count("*").alias("n_mutations"), *vaf_statistics())
    terms = explode_term_mentions(mutations, ["gene", "effect"]).drop("vaf").distinct()
    distinct_counts = terms.groupBy("id").agg(*distinct_term_counts())
    summary = (
        patients.select("id")
        .join(totals, "id", "left")
        .join(distinct_counts, "id", "left")
    )
    return summary.select("id", *summary_features())


def with_mutation_burden(patients: DataFrame, mutations: DataFrame) -> DataFrame:
    """Add `n_mutations`, the number of mutation rows per patient."""
    mutation_counts = mutations.groupBy("id").agg(F.count("*").alias("n_mutations"))
    return patients.join(mutation_counts, "id", "left").fillna(0, ["n_mutations"])
