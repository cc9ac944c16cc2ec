"""Jobs that build patient features, in full or by group, and compare them across cohorts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import materialize_as_parquet, run_concurrently
from hemarisk.functions import karyotype, labs
from hemarisk.functions.numbers import zero_if_undefined
from hemarisk.operators import mutations
from hemarisk.operators.features import (
    FeatureLayout,
    expand_feature_columns,
    describe_features,
    explode_nonzero_values,
    pivot_terms,
    with_feature_names,
    densify_features,
    explode_dense_nonzero_values,
)
from hemarisk.operators.hits import count_gene_hits
from hemarisk.operators.vocabulary import Thresholds, Vocabulary
from hemarisk.plans.ingest import load_delivered_cohort
from hemarisk.plans.study import Study
from hemarisk.sources.folder import DataFolder, union_cohorts
from hemarisk.sources.schemas import COHORTS
from hemarisk.sources.store import Store


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's lab features: values, logarithms, and pairwise ratios and products."""
    patients = union_cohorts(DataFolder(spark, data_dir).clinical)
    return patients.select("cohort", "id", *labs.lab_features())


def karyotype_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct chromosome abnormalities of each training patient."""
    return (
        Study(spark, data_dir).terms_of_kind("token").selectExpr("id", "term AS token")
    )


def karyotype_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, normal and complex karyotypes, and count their clones and abnormalities."""
    patients = union_cohorts(DataFolder(spark, data_dir).clinical)
    return patients.select(
        "cohort", "id", *karyotype.karyotype_features(F.col("cytogenetics"))
    )


def karyotype_clone_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse karyotype clones and summarize abnormal cells, chromosome counts and monosomies."""
    data = DataFolder(spark, data_dir)
    karyotype_col = F.col("cytogenetics")
    monosomal = karyotype.is_monosomal(karyotype_col).cast("int").alias("monosomal")
    parsed_df = union_cohorts(data.clinical).withColumn(
        "clones", karyotype.parse_clones(karyotype_col)
    )
    return parsed_df.select(
        "cohort", "id", *karyotype.clone_burden(F.col("clones")), monosomal
    )


def mutation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's mutation burden, diversity, allele fractions and clonality."""
    data = DataFolder(spark, data_dir)
    return union_cohorts(
        lambda cohort: mutations.summarize_mutations(
            data.clinical(cohort), data.mutations(cohort)
        )
    )


def multi_hit_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's multi-hit genes: those with two variants, or one variant and a loss."""
    data = DataFolder(spark, data_dir)
    return union_cohorts(
        lambda cohort: count_gene_hits(data.clinical(cohort), data.mutations(cohort))
    )


def _pivot_cohort_terms(
    study: Study, kind: str, values: Mapping[str, Column]
) -> DataFrame:
    """Pivot both cohorts' terms of one kind into arrays indexed by the training vocabulary."""
    vocabulary = study.vocabulary_of_kind(kind)

    def pivot_cohort(cohort: str) -> DataFrame:
        indexed_terms = vocabulary.locate(study.terms_of_kind(kind, cohort))
        return pivot_terms(
            study.data.clinical(cohort), indexed_terms, vocabulary.sizes[kind], values
        )

    return union_cohorts(pivot_cohort)


def karyotype_token_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Flag which of the vocabulary's karyotype abnormalities each patient has."""
    return _pivot_cohort_terms(
        Study(spark, data_dir, thresholds), "token", {"flags": F.lit(1)}
    )


def gene_features(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each patient's mutation flag, count and max allele fraction per vocabulary gene."""
    values = {
        "gene_has": F.lit(1),
        "gene_cnt": F.col("n_rows"),
        "gene_vaf": zero_if_undefined(F.col("max_vaf")),
    }
    return _pivot_cohort_terms(Study(spark, data_dir, thresholds), "gene", values)


def effect_counts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count each patient's mutations by vocabulary effect."""
    return _pivot_cohort_terms(
        Study(spark, data_dir, thresholds), "effect", {"counts": F.col("n_rows")}
    )


def chromosome_counts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count each patient's mutations by vocabulary chromosome."""
    return _pivot_cohort_terms(
        Study(spark, data_dir, thresholds), "chromosome", {"counts": F.col("n_rows")}
    )


def comutation_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Flag which of the vocabulary's gene pairs are co-mutated in each patient."""
    study = Study(spark, data_dir, thresholds)
    vocabulary = study.vocabulary_of_kind("pair")

    def build_flags(cohort: str) -> DataFrame:
        patient_pairs = vocabulary.locate_pairs(study.terms_of_kind("gene", cohort))
        patients = study.data.clinical(cohort)
        return pivot_terms(
            patients, patient_pairs, vocabulary.sizes["pair"], {"flags": F.lit(1)}
        )

    return union_cohorts(build_flags)


def train_test_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Build and write the feature tables of both cohorts, using only the training vocabulary.

    The output tables have one dense vector per patient. The returned DataFrame lists only the
    missing and nonzero values.
    """
    study = Study(spark, data_dir, thresholds)
    store = Store(spark, output_dir)
    layout = study.layout

    def write_features(cohort: str) -> DataFrame:
        dense_df = densify_features(study.features(cohort), layout.width)
        return store.table(f"features_{cohort}").replace(dense_df)

    train, test, _ = run_concurrently(
        spark,
        lambda: write_features("train"),
        lambda: write_features("test"),
        lambda: layout.save(store),
    )
    return with_feature_names(
        explode_dense_nonzero_values(union_cohorts({"train": train, "test": test}.get)),
        layout,
    )


def named_feature_table(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return both cohorts as a wide table with one named column per feature, for external tools."""
    study = Study(spark, data_dir, thresholds)
    return expand_feature_columns(union_cohorts(study.features), study.layout)


def delivered_cohort_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Build features for newly delivered patients in the exact layout the models were trained on.

    Uses the vocabulary saved in `vocabulary_dir`. If omitted, a vocabulary is first fitted on the
    training cohort and saved with the output.
    """
    study = Study(spark, data_dir)
    store = Store(spark, output_dir)
    if vocabulary_dir is None:
        study.layout.save(store)
    layout = FeatureLayout(
        Vocabulary.load(Store(spark, vocabulary_dir or store.folder))
    )
    features = materialize_as_parquet(layout.build(*load_delivered_cohort(study.data)))
    store.table("features_delivered").replace(densify_features(features, layout.width))
    return with_feature_names(explode_nonzero_values(features), layout)


def feature_missing_share(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each feature's missing rate in the training cohort, before imputation."""
    study = Study(spark, data_dir, thresholds)
    return describe_features(study.features(), study.layout).selectExpr(
        "position",
        "feature",
        "n_missing",
        "try_divide(n_missing, n_patients) AS missing_share",
    )


def train_test_feature_shift(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare each feature's test mean with its training mean, in training standard deviations.

    Large shifts show where cross-validated scores may not generalize to the test cohort.
    """
    study = Study(spark, data_dir, thresholds)
    train_stats, test_stats = (
        describe_features(study.features(cohort), study.layout) for cohort in COHORTS
    )
    return train_stats.join(
        test_stats.selectExpr("position", "mean AS test_mean"), "position"
    ).selectExpr(
        "position",
        "feature",
        "mean AS train_mean",
        "test_mean",
        "sd AS train_sd",
        "(test_mean - mean) / if(sd > 0, sd, 1) AS shift",
    )
