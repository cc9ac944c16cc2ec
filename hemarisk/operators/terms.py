"""Term extraction: each patient's genes, effects, chromosomes and karyotype tokens.

Vocabularies and features are both built from one table with a row per patient, kind and term.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.functions.karyotype import karyotype_tokens
from hemarisk.functions.text import chromosome_key

MUTATION_KINDS = ("gene", "effect", "chromosome")

# Synthetic kind with a single term shared by all mutations; its row holds the patient's totals.
TOTAL = "total"

# A mutation is clonal above this variant allele fraction (VAF), and subclonal at or below it.
CLONAL_VAF = 0.3


def select_term_columns(mutations: DataFrame) -> DataFrame:
    """Select the columns used for term extraction, skipping any that are absent."""
    term_cols = ("id", "gene", "effect", "chr", "vaf")
    return mutations.select(*(name for name in term_cols if name in mutations.columns))


def explode_term_mentions(
    mutations: DataFrame, kinds: Sequence[str] = MUTATION_KINDS
) -> DataFrame:
    """Return an `(id, kind, term, vaf)` row per mutation and kind. Absent columns yield no terms."""
    input_cols = mutations.columns
    null_term = F.lit(None).cast("string")
    term_exprs = {
        TOTAL: F.lit(""),
        "gene": F.col("gene"),
        "effect": F.col("effect") if "effect" in input_cols else null_term,
        "chromosome": (
            chromosome_key(F.col("chr")) if "chr" in input_cols else null_term
        ),
    }
    stack_args = (
        column for kind in kinds for column in (F.lit(kind), term_exprs[kind])
    )
    return mutations.select(
        "id",
        F.stack(F.lit(len(kinds)), *stack_args).alias("kind", "term"),
        F.expr(
            "nanvl(double(vaf), NULL)" if "vaf" in input_cols else "double(NULL)"
        ).alias("vaf"),
    ).where("term IS NOT NULL")


def vaf_statistics() -> list[Column]:
    """Return aggregate expressions over the `vaf` of term mentions."""
    return [
        F.expr("avg(vaf) AS mean_vaf"),
        F.expr("max(vaf) AS max_vaf"),
        F.expr("if(min(vaf) = max(vaf), 0D, stddev_samp(vaf)) AS std_vaf"),
        F.expr("min(vaf) AS min_vaf"),
        F.expr(f"count_if(vaf > {CLONAL_VAF}D) AS n_clonal"),
        F.expr(f"count_if(vaf <= {CLONAL_VAF}D) AS n_subclonal"),
    ]


def aggregate_mutation_terms(
    mutations: DataFrame, kinds: Sequence[str] = (TOTAL, *MUTATION_KINDS)
) -> DataFrame:
    """Compute `n_rows` and `max_vaf` per id, kind and term.

    Only an id's `TOTAL` row has the full VAF statistics. Both groupings use partial aggregation,
    so a heavily skewed id is reduced to its distinct terms before the shuffle and is then
    distributed across partitions by term.
    """
    mentions = explode_term_mentions(
        mutations, [kind for kind in kinds if kind != TOTAL]
    )
    terms = mentions.groupBy("id", "kind", "term").agg(
        F.count("*").alias("n_rows"), F.max("vaf").alias("max_vaf")
    )
    if TOTAL not in kinds:
        return terms
    by_id = explode_term_mentions(mutations, [TOTAL]).groupBy("id", "kind", "term")
    totals = by_id.agg(F.count("*").alias("n_rows"), *vaf_statistics())
    return totals.unionByName(terms, allowMissingColumns=True)


@cache
def _tokens() -> Column:
    return karyotype_tokens(F.col("cytogenetics"))


def extract_token_terms(clinical: DataFrame) -> DataFrame:
    """Return one row per patient and distinct karyotype token."""
    return clinical.select(
        "id", F.lit("token").alias("kind"), F.explode(_tokens()).alias("term")
    )


def union_token_terms(terms: DataFrame, clinical: DataFrame) -> DataFrame:
    """Union mutation terms with the patients' karyotype tokens."""
    return terms.unionByName(extract_token_terms(clinical), allowMissingColumns=True)


def build_patient_terms(clinical: DataFrame, mutations: DataFrame | None) -> DataFrame:
    """Build the full term table for a cohort. The mutation table is optional."""
    if mutations is None:
        mutations = clinical.selectExpr("id", "string(NULL) AS gene").where("false")
    return union_token_terms(aggregate_mutation_terms(mutations), clinical)


def count_term_support(terms: DataFrame) -> DataFrame:
    """Compute `support`, the number of distinct ids, for each kind and term."""
    non_total_terms = terms.where(F.col("kind") != TOTAL)
    return non_total_terms.groupBy("kind", "term").agg(F.count("*").alias("support"))
