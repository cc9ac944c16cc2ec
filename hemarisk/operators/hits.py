"""Detection of multi-hit genes per patient, which may indicate biallelic inactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.functions.karyotype import has_loss_or_deletion, karyotype_tokens

VARIANT_COLUMNS = ("start_pos", "end_pos", "ref_allele", "alt_allele")


def count_gene_hits(clinical: DataFrame, mutations: DataFrame) -> DataFrame:
    """Count distinct variants and flag chromosome loss for each patient and mutated gene.

    A gene is `multi_hit` if it has at least two variants, or one variant plus the loss of a
    chromosome listed in any of its rows. Missing optional columns are treated as null. Mutations
    are pre-aggregated before the join to patients, so a skewed id is spread over many tasks.
    """
    missing_cols = {
        name: F.lit(None)
        for name in ("chr", *VARIANT_COLUMNS)
        if name not in mutations.columns
    }
    gene_mutations = mutations.withColumns(missing_cols).where("gene IS NOT NULL")
    variant_counts = (
        gene_mutations.select("id", "gene", *VARIANT_COLUMNS)
        .distinct()
        .groupBy("id", "gene")
        .count()
    )
    chromosomes = gene_mutations.selectExpr(
        "id", "gene", "string(chr) AS chr"
    ).distinct()
    patients = clinical.select(
        "id", karyotype_tokens(F.col("cytogenetics")).alias("tokens")
    )
    chromosome_lost = F.bool_or(
        has_loss_or_deletion(F.col("chr"), F.col("tokens"))
    ).alias("chromosome_lost")
    return (
        union_all([variant_counts, chromosomes])
        .join(patients, "id")
        .groupBy("id", "gene")
        .agg(F.max("count").alias("n_variants"), chromosome_lost)
        .withColumn("multi_hit", F.expr("n_variants >= 2 OR chromosome_lost"))
    )
