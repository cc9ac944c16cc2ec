"""Jobs that fit the feature vocabulary and help tune its support thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemarisk.cluster import materialize
from hemarisk.operators import approximate, vocabulary
from hemarisk.operators.comutation import compute_pair_enrichment
from hemarisk.operators.terms import TOTAL, aggregate_mutation_terms
from hemarisk.operators.vocabulary import Thresholds, Vocabulary
from hemarisk.plans.study import Study
from hemarisk.sources.folder import DataFolder
from hemarisk.sources.store import Store


def _get_frequent_terms(
    spark: SparkSession, data_dir: str, kind: str, thresholds: Thresholds
) -> DataFrame:
    frequent_terms = Study(spark, data_dir, thresholds).vocabulary_of_kind(kind).terms
    return frequent_terms.selectExpr(f"term AS {kind}", "support", "position")


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Fit and save the feature vocabulary of genes, effects, tokens, gene pairs and chromosomes."""
    store = Store(spark, output_dir)
    Study(spark, data_dir, thresholds).vocabulary_alone().save(store)
    return Vocabulary.load(store).terms


def gene_vocabulary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the genes that meet minimum support, flagging the top genes used for pair mining."""
    genes = _get_frequent_terms(spark, data_dir, "gene", thresholds)
    return genes.selectExpr("*", f"position <= {thresholds.top_genes} AS is_top")


def effect_vocabulary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the mutation effects that meet minimum support; empty if none are reported."""
    return _get_frequent_terms(spark, data_dir, "effect", thresholds)


def chromosome_vocabulary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the mutated chromosomes that meet minimum support; empty if none are reported."""
    return _get_frequent_terms(spark, data_dir, "chromosome", thresholds)


def token_vocabulary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the karyotype abnormalities that meet minimum support."""
    return _get_frequent_terms(spark, data_dir, "token", thresholds)


def comutation_pairs(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the co-mutated pairs of top genes that meet minimum support."""
    pairs = (
        Study(spark, data_dir, thresholds).vocabulary_of_kind("pair").of_kind("pair")
    )
    return pairs.selectExpr("term AS gene1", "term2 AS gene2", "support", "position")


def comutation_enrichment(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare observed and expected co-occurrence for every pair of vocabulary genes."""
    terms = aggregate_mutation_terms(
        DataFolder(spark, data_dir).mutations(), [TOTAL, "gene"]
    )
    terms = materialize(terms.select("id", "kind", "term"))
    gene_vocab = vocabulary.fit_vocabulary(terms, thresholds)
    n_patients = terms.where(f"kind = '{TOTAL}'").count()
    return compute_pair_enrichment(
        terms, gene_vocab.terms, gene_vocab.sizes["gene"], n_patients
    )


def feature_layout(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List the feature names and positions shared by all cohorts and models."""
    return Study(spark, data_dir, thresholds).layout.names()


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report out-of-vocabulary test terms and vocabulary terms missing from the test cohort."""
    study = Study(spark, data_dir)
    return vocabulary.compute_vocabulary_coverage(
        study.terms("train"), study.terms("test"), thresholds
    )


def vocabulary_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary size and patient coverage at each possible support threshold."""
    return vocabulary.sweep_support_thresholds(Study(spark, data_dir).terms())


def approx_term_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate term support with sketches, to size a very large cohort's vocabulary cheaply."""
    return approximate.estimate_term_support(DataFolder(spark, data_dir).mutations())
