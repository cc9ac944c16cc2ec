"""Fit the vocabulary of terms that are frequent enough in the training cohort to be features."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize, create_small_df, union_all
from hemarisk.operators.comutation import count_candidate_pair_support
from hemarisk.operators.ordered import RangePartitionedRows
from hemarisk.operators.terms import count_term_support
from hemarisk.sources.store import Store

KINDS = ("gene", "effect", "token", "pair", "chromosome")
SCHEMA = "kind string, position int, term string, term2 string, support bigint"

MAX_COLLECTED_TERMS = 50_000


@dataclass(frozen=True)
class Thresholds:
    """Minimum support (patient count) per term kind, and the number of top genes used for pairs.

    Chromosomes share the gene threshold.
    """

    min_gene_patients: int = 5
    min_token_patients: int = 8
    min_effect_patients: int = 5
    top_genes: int = 20
    min_pair_patients: int = 8

    def is_reached(self) -> Column:
        """Return whether a row's `support` meets the threshold for its `kind`."""
        return F.expr(f"""
            support >= CASE kind
                WHEN 'token' THEN {self.min_token_patients}
                WHEN 'effect' THEN {self.min_effect_patients}
                ELSE {self.min_gene_patients}
            END
        """)


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: its `terms`, term counts by kind, and each pair's gene positions."""

    terms: DataFrame
    sizes: dict[str, int]
    pairs: list[tuple[int, int]]
    thresholds: Thresholds

    def of_kind(self, kind: str) -> DataFrame:
        return self.terms.where(F.col("kind") == kind)

    def locate(self, terms: DataFrame, how: str = "inner") -> DataFrame:
        """Add each term's `position`; the default inner join drops out-of-vocabulary terms."""
        lookup_df = self.terms.where("kind != 'pair'").select(
            "kind", "term", "position"
        )
        lookup_df = broadcast_if_small(lookup_df, sum(self.sizes.values()))
        return terms.join(lookup_df, ["kind", "term"], how)

    def pair_positions(self, genes_col: str) -> Column:
        """Return the positions of pairs that have both gene positions in the array `genes_col`."""
        pairs_by_gene = [
            [] for _ in range(max((first for first, _ in self.pairs), default=0) + 1)
        ]
        for position, (first, second) in enumerate(self.pairs, 1):
            pairs_by_gene[first].append({"gene": second, "position": position})
        pairs_json = json.dumps(pairs_by_gene)
        # Constant folding is faster for one JSON string than for hundreds of struct literals.
        lookup = f"from_json('{pairs_json}', 'array<array<struct<gene: int, position: int>>>')"
        return F.expr(f"""
            filter(
                flatten(transform({genes_col}, gene -> coalesce(get({lookup}, gene), array()))),
                pair -> array_contains({genes_col}, pair.gene)
            ).position
        """)

    def locate_pairs(self, terms: DataFrame) -> DataFrame:
        """Return an `(id, kind, position)` row per vocabulary pair co-mutated in a patient."""
        position = F.explode_outer(self.pair_positions("genes")).alias("position")
        return (
            self.locate(terms.where("kind = 'gene'"))
            .where(f"position <= {self.thresholds.top_genes}")
            .groupBy("id")
            .agg(F.collect_list("position").alias("genes"))
            .select("id", F.lit("pair").alias("kind"), position)
            .dropna()
        )

    def save(self, store: Store) -> dict:
        """Save the vocabulary and return the metadata that `load` needs to read this version."""
        table = store.table("vocabulary_terms")
        table.replace(self.terms)
        metadata = {
            "terms": table.paths()[0].removeprefix(store.path("")),
            "sizes": self.sizes,
            "pairs": self.pairs,
            "thresholds": asdict(self.thresholds),
        }
        store.write_json("vocabulary", metadata)
        return metadata

    @classmethod
    def load(cls, store: Store, metadata: dict | None = None) -> Vocabulary:
        """Load the vocabulary version identified by `metadata`, or the latest by default."""
        if not store.document("vocabulary").exists():
            raise FileNotFoundError(
                f"no vocabulary has been fitted and saved in {store.folder}"
            )
        saved = metadata or store.read_json("vocabulary")
        terms = store.spark.read.schema(SCHEMA).parquet(store.path(saved["terms"]))
        pairs = [tuple(pair) for pair in saved["pairs"]]
        return cls(terms, saved["sizes"], pairs, Thresholds(**saved["thresholds"]))


class _IndexedTerms(NamedTuple):
    terms: DataFrame
    sizes: Mapping[str, int]
    top_genes: list[str]


def _index_terms_on_driver(
    spark: SparkSession, frequent_terms: list[Row], n_top_genes: int
) -> _IndexedTerms:
    rows, sizes = [], Counter()
    for kind, _, term, support in sorted(frequent_terms):
        sizes[kind] += 1
        rows.append((kind, sizes[kind], term, None, support))
    genes = [term for kind, _, term, _, _ in rows if kind == "gene"]
    return _IndexedTerms(
        create_small_df(spark, rows, SCHEMA), sizes, genes[:n_top_genes]
    )


def _index_terms_distributed(
    frequent_terms: DataFrame, n_top_genes: int
) -> _IndexedTerms:
    terms = materialize(
        RangePartitionedRows.by(frequent_terms, "kind", "rarity", "term")
        .numbered("place", within=["kind"])
        .selectExpr(
            "kind", "int(place) AS position", "term", "string(NULL) AS term2", "support"
        )
    )
    top_gene_rows = (
        terms.where("kind = 'gene'").orderBy("position").limit(n_top_genes).collect()
    )
    return _IndexedTerms(
        terms,
        dict(terms.groupBy("kind").count().collect()),
        [r.term for r in top_gene_rows],
    )


def fit_vocabulary(
    terms: DataFrame,
    thresholds: Thresholds = Thresholds(),
    mutations: DataFrame | None = None,
) -> Vocabulary:
    """Index the terms that meet the minimum support: genes by descending support, others by name.

    Up to `MAX_COLLECTED_TERMS` terms are collected and indexed on the driver; larger vocabularies
    are indexed on the cluster. Gene pairs are mined from `mutations`, if given.
    """
    spark = terms.sparkSession
    frequent_terms = (
        count_term_support(terms)
        .where(thresholds.is_reached())
        .selectExpr(
            "kind", "if(kind = 'gene', -support, 0) AS rarity", "term", "support"
        )
    )
    head = frequent_terms.take(MAX_COLLECTED_TERMS + 1)
    if len(head) <= MAX_COLLECTED_TERMS:
        indexed_terms, sizes, top_genes = _index_terms_on_driver(
            spark, head, thresholds.top_genes
        )
    else:
        indexed_terms, sizes, top_genes = _index_terms_distributed(
            frequent_terms, thresholds.top_genes
        )

    pair_support = (
        {} if mutations is None else count_candidate_pair_support(mutations, top_genes)
    )
    pairs = sorted(
        pair
        for pair, count in pair_support.items()
        if count >= thresholds.min_pair_patients
    )
    pair_rows = [
        ("pair", position, *pair, pair_support[pair])
        for position, pair in enumerate(pairs, 1)
    ]
    return Vocabulary(
        terms=(
            indexed_terms.union(create_small_df(spark, pair_rows, SCHEMA))
            if pair_rows
            else indexed_terms
        ),
        sizes={kind: sizes.get(kind, 0) for kind in KINDS} | {"pair": len(pairs)},
        pairs=[
            (top_genes.index(first) + 1, top_genes.index(second) + 1)
            for first, second in pairs
        ],
        thresholds=thresholds,
    )


def compute_vocabulary_coverage(
    train_terms: DataFrame, test_terms: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mark terms as `shared`, `unseen` in the test cohort, or `ignored` by the vocabulary."""
    support_df = union_all(
        [
            count_term_support(train_terms).withColumn("test_support", F.lit(0)),
            count_term_support(test_terms).selectExpr(
                "kind", "term", "0 AS support", "support AS test_support"
            ),
        ]
    )
    return (
        support_df.groupBy("kind", "term")
        .agg(
            F.sum("support").alias("support"),
            F.sum("test_support").alias("test_support"),
        )
        .withColumn("kept", thresholds.is_reached())
        .where("kept OR test_support > 0")
        .selectExpr(
            "kind",
            "term",
            "support AS train_support",
            "test_support",
            "if(kept, if(test_support > 0, 'shared', 'unseen'), 'ignored') AS status",
        )
    )


def sweep_support_thresholds(terms: DataFrame) -> DataFrame:
    """Count retained terms and covered patients, using each observed support as the threshold.

    A patient stays covered up to the support of their most frequent term, so both counts are
    running sums in descending order of support.
    """
    terms = materialize(terms.select("id", "kind", "term"))
    support_df = materialize(count_term_support(terms))
    max_support_df = (
        terms.join(broadcast_if_small(support_df, support_df.count()), ["kind", "term"])
        .groupBy("id", "kind")
        .agg(F.max("support").alias("support"))
    )
    counts_by_support = (
        union_all([support_df, max_support_df])
        .groupBy("kind", F.col("support").alias("min_support"))
        .agg(F.count("term").alias("terms"), F.count("id").alias("patients"))
    )
    return (
        RangePartitionedRows.by(counts_by_support, "kind", "min_support")
        .running_sums(
            {"n_terms": "terms", "n_patients": "patients"}, ["kind"], reverse=True
        )
        .rows.drop("terms", "patients")
    )
