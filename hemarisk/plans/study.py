"""Shared pipeline steps for building a training set from a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import (
    materialize,
    materialize_as_parquet,
    run_concurrently,
    ensure_min_partitions,
)
from hemarisk.functions.vectors import feature_map
from hemarisk.models.training import TrainingSet
from hemarisk.operators.curves import with_censoring_weights
from hemarisk.operators.features import FeatureLayout
from hemarisk.operators.outcomes import LABEL_COLUMNS, labelled_cohort, with_labels
from hemarisk.operators.splits import N_FOLDS, assign_holdout_split
from hemarisk.operators.statistics import MIN_VARIANCE
from hemarisk.operators.terms import (
    aggregate_mutation_terms,
    build_patient_terms,
    select_term_columns,
    extract_token_terms,
)
from hemarisk.operators.vocabulary import Thresholds, Vocabulary, fit_vocabulary
from hemarisk.sources.folder import DataFolder

FOLDS = tuple(range(N_FOLDS))

# Fold index of the holdout set in a holdout split; the other fold is the training set.
HOLDOUT = 0

# A function that adds a `fold` column to labelled patients.
Split = Callable[[DataFrame], DataFrame]


def one_fold(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("fold", F.lit(0))


def assign_holdout_folds(labelled: DataFrame) -> DataFrame:
    fold = F.expr(f"if(side = 'holdout', {HOLDOUT}, {1 - HOLDOUT})")
    return assign_holdout_split(labelled).withColumn("fold", fold)


class Study:
    """A data folder with the vocabulary and feature layout fitted on its training cohort."""

    def __init__(
        self, spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
    ):
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.thresholds = thresholds

    def labelled(self, *columns: Column | str) -> DataFrame:
        """Return the id, labels and clinical `columns` of training patients with valid outcomes."""
        patients = with_labels(self.data.clinical(), self.data.outcomes())
        return patients.select("id", *LABEL_COLUMNS, *columns)

    def labelled_cohort(self) -> DataFrame:
        return labelled_cohort(
            self.data.clinical(), self.data.mutations(), self.data.outcomes()
        )

    @cached_property
    def weighted(self) -> DataFrame:
        """The labelled patients, with censoring weights estimated from the full labelled cohort."""
        labelled = self.labelled()
        return with_censoring_weights(labelled, labelled)

    def terms(self, cohort: str = "train") -> DataFrame:
        """Return a cohort's terms, one row per patient id and term."""
        return self._training_terms if cohort == "train" else self._find_terms(cohort)

    def _find_terms(self, cohort: str) -> DataFrame:
        return build_patient_terms(self._karyotypes(cohort), self._mutations(cohort))

    @cached_property
    def _training_terms(self) -> DataFrame:
        """The training terms, materialized for reuse by the vocabulary, gene pairs and features."""
        return materialize_as_parquet(self._find_terms("train"))

    def terms_of_kind(self, kind: str, cohort: str = "train") -> DataFrame:
        if kind == "token":
            return extract_token_terms(self._karyotypes(cohort))
        return aggregate_mutation_terms(self.data.mutations(cohort), [kind])

    def vocabulary_of_kind(self, kind: str) -> Vocabulary:
        """Fit a vocabulary for one kind of term, reading fewer columns than a full fit."""
        if kind == "pair":
            genes = self.terms_of_kind("gene")
            return fit_vocabulary(genes, self.thresholds, self.data.mutations())
        return fit_vocabulary(self.terms_of_kind(kind), self.thresholds)

    def _karyotypes(self, cohort: str) -> DataFrame:
        return ensure_min_partitions(
            self.data.clinical(cohort).select("id", "cytogenetics")
        )

    def _mutations(self, cohort: str) -> DataFrame:
        return ensure_min_partitions(select_term_columns(self.data.mutations(cohort)))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        genes = self.terms().where("kind = 'gene'").selectExpr("id", "term AS gene")
        return fit_vocabulary(self.terms(), self.thresholds, genes)

    def vocabulary_alone(self) -> Vocabulary:
        """Fit the vocabulary without materializing the terms, for jobs that build no features."""
        return fit_vocabulary(
            self._find_terms("train"), self.thresholds, self._mutations("train")
        )

    @cached_property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(self.vocabulary)

    def features(self, cohort: str = "train") -> DataFrame:
        """Build a feature vector for every patient in a cohort, using the training layout."""
        return self.layout.build_from_terms(
            self.data.clinical(cohort), self.terms(cohort)
        )

    def labelled_features(self, split: Split = one_fold) -> DataFrame:
        """Assign folds to labelled patients, join their features and materialize the result."""
        labelled = self.labelled()
        features, folds_df = run_concurrently(
            self.spark, self.features, lambda: split(labelled)
        )
        return materialize_as_parquet(folds_df.join(features, "id"))

    def training_set(
        self,
        split: Split = one_fold,
        folds: Sequence[int] = (),
        max_bins: int | None = None,
    ) -> TrainingSet:
        """Prepare a training set for fits that hold out `folds`, dropping low-variance features."""
        patients = self.labelled_features(split)
        n_features = self.layout.width
        return TrainingSet.prepare(
            patients, n_features, folds, MIN_VARIANCE, max_bins=max_bins
        )


def assemble_feature_vector(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble `columns`, in order, into a `features` vector and drop the source columns."""
    return patients.withColumn("features", feature_map(columns)).drop(*columns)


def build_column_training_set(
    folds_df: DataFrame, columns: Sequence[str], folds: Sequence[int] = ()
) -> TrainingSet:
    """Build a training set that uses the given columns as features."""
    return TrainingSet.prepare(
        materialize(assemble_feature_vector(folds_df, columns)), len(columns), folds
    )
