"""Co-occurrence statistics for mutated genes.

Both operators compute the product of the patient-by-gene matrix with its transpose, without
exploding each patient's genes into one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, ship_package


def count_candidate_pair_support(
    mutations: DataFrame, genes: Sequence[str]
) -> dict[tuple[str, str], int]:
    """Count the patients carrying each pair from a short gene list, keyed by name-sorted pair."""
    if len(genes) < 2:
        return {}
    positions = range(1, len(genes) + 1)
    flags = (
        mutations.where(F.col("gene").isin(*genes))
        .select(
            "id", F.array_position(F.lit(list(genes)), F.col("gene")).alias("place")
        )
        .groupBy("id")
        .agg(
            F.expr(
                f"array({', '.join(f'bool_or(place = {i})' for i in positions)}) AS flags"
            )
        )
    )
    cooccurrences = (
        flags.selectExpr("flags", "posexplode(flags) AS (index, carried)")
        .where("carried")
        .groupBy("index")
        .agg(
            F.expr(
                f"array({', '.join(f'count_if(flags[{i - 1}])' for i in positions)})"
            )
        )
    )
    return {
        (genes[index], other_gene): support
        for index, supports in cooccurrences.collect()
        for other_gene, support in zip(genes, supports)
        if genes[index] < other_gene
    }


def _count_batch_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each batch's sparse co-occurrence matrix, one row at a time."""
    for batch in batches:
        gene_lists = batch.column("genes")
        genes = gene_lists.flatten().to_numpy()
        order = np.argsort(genes, kind="stable")
        distinct_genes, starts = np.unique(genes[order], return_index=True)
        carriers = np.split(
            pc.list_parent_indices(gene_lists).to_numpy()[order], starts[1:]
        )
        for gene, patients in zip(distinct_genes, carriers):
            carrier_genes = gene_lists.take(patients).flatten().to_numpy()
            other_genes, support = np.unique(
                carrier_genes[carrier_genes > gene], return_counts=True
            )
            yield pa.record_batch(
                {
                    "position1": np.full_like(other_genes, gene),
                    "position2": other_genes,
                    "support": support,
                }
            )


def compute_pair_enrichment(
    terms: DataFrame, genes: DataFrame, n_genes: int, n_patients: int
) -> DataFrame:
    """Compute patient `support` and `lift` over independence for every pair of vocabulary genes."""
    ship_package(terms.sparkSession)
    genes = genes.select("term", "position", "support")
    cooccurrences = (
        terms.where("kind = 'gene'")
        .join(broadcast_if_small(genes, n_genes), "term")
        .groupBy("id")
        .agg(F.collect_list("position").alias("genes"))
        .where("size(genes) > 1")
        .select("genes")
        .mapInArrow(
            _count_batch_cooccurrences, "position1 int, position2 int, support bigint"
        )
    )
    all_pairs = genes.where("position > 1").selectExpr(
        "explode(sequence(1, position - 1)) AS position1",
        "position AS position2",
        "0L AS support",
    )
    pair_counts = (
        cooccurrences.unionByName(all_pairs)
        .groupBy("position1", "position2")
        .agg(F.sum("support").alias("support"))
    )
    for side in (1, 2):
        gene_lookup = genes.selectExpr(
            f"position AS position{side}", f"(term, support) AS side{side}"
        )
        pair_counts = pair_counts.join(
            broadcast_if_small(gene_lookup, n_genes), f"position{side}"
        )
    return pair_counts.selectExpr(
        "least(side1, side2) AS first", "greatest(side1, side2) AS second", "support"
    ).selectExpr(
        "first.term AS gene1",
        "second.term AS gene2",
        "first.support AS support1",
        "second.support AS support2",
        "support",
        f"double(support) * {n_patients} / (double(first.support) * second.support) AS lift",
    )
