"""Jobs that split labelled patients and fit feature imputation, selection and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hemarisk.cluster import create_small_df
from hemarisk.functions.labs import LAB_FEATURES, LABS, lab_features
from hemarisk.models.persistence import to_document
from hemarisk.operators import approximate, splits
from hemarisk.operators.outcomes import LABEL_COLUMNS
from hemarisk.operators.statistics import (
    MIN_VARIANCE,
    NO_FOLD,
    FeatureStatistics,
    Scaling,
)
from hemarisk.operators.vocabulary import Thresholds
from hemarisk.plans.study import FOLDS, Study, build_column_training_set, one_fold
from hemarisk.sources.folder import union_cohorts
from hemarisk.sources.store import Store


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = splits.N_FOLDS,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign labelled patients to shuffled folds, stratified by survival status."""
    folds_df = splits.stratified_folds(Study(spark, data_dir).labelled(), n_folds, seed)
    return folds_df.select("id", "os_status", "fold")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = splits.HOLDOUT_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly split labelled patients into training and holdout sets."""
    return splits.assign_holdout_split(
        Study(spark, data_dir).labelled().select("id"), share, seed
    )


def _impute_labs(study: Study, columns: Sequence[str]) -> tuple[DataFrame, Scaling]:
    """Impute lab features of labelled and test patients with the labelled patients' medians."""
    cohorts = {"train": study.labelled(*LABS), "test": study.data.clinical("test")}
    combined_df = union_cohorts(cohorts.get).select("cohort", "id", *lab_features())
    combined_df = combined_df.select("cohort", "id", *columns)
    scaling = build_column_training_set(
        one_fold(combined_df.where("cohort = 'train'")), columns
    ).scalings[NO_FOLD]
    return combined_df.fillna(dict(zip(columns, scaling.median.tolist()))), scaling


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lab features in both cohorts with the labelled patients' exact medians."""
    return _impute_labs(Study(spark, data_dir), LAB_FEATURES)[0]


def standardize_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the labs of both cohorts using the labelled patients' statistics."""
    imputed_df, scaling = _impute_labs(Study(spark, data_dir), LABS)
    lab_stats = zip(LABS, scaling.mean, scaling.scale)
    scaled_exprs = (
        f"({lab} - ({mean}D)) / {scale}D AS {lab}" for lab, mean, scale in lab_stats
    )
    return imputed_df.selectExpr("cohort", "id", *scaled_exprs)


def _described(study: Study, scalings: dict[int, Scaling]) -> DataFrame:
    """Return the scaling statistics with feature names, one row per held-out fold and feature."""
    rows = [
        (fold, *row)
        for fold, scaling in scalings.items()
        for row in zip(
            scaling.positions,
            scaling.median,
            scaling.mean,
            scaling.variance,
            scaling.scale,
        )
    ]
    schema = "fold int, position int, median double, mean double, variance double, scale double"
    return create_small_df(study.spark, rows, schema).join(
        study.layout.names(), "position"
    )


def variance_filter(
    spark: SparkSession,
    data_dir: str,
    min_variance: float = MIN_VARIANCE,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Identify features excluded from training due to low variance among labelled patients."""
    study = Study(spark, data_dir, thresholds)
    statistics = FeatureStatistics(study.labelled_features(), study.layout.width)
    return _described(study, statistics.scalings([NO_FOLD])).selectExpr(
        "position",
        "feature",
        "median",
        "variance",
        f"variance > {min_variance}D AS kept",
    )


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write each labelled patient's filtered, imputed and standardized feature vector.

    The vocabulary and scaling parameters are saved with the output.
    """
    study = Study(spark, data_dir, thresholds)
    store = Store(spark, output_dir)
    training_set = study.training_set()
    scaling = training_set.scalings[NO_FOLD]
    study.vocabulary.save(store)
    store.write_json("scaling", to_document(scaling))
    store.table("kept_features").replace(
        _described(study, {NO_FOLD: scaling}).drop("fold")
    )
    matrix = scaling.transform(
        training_set.patients.select("id", *LABEL_COLUMNS, "features")
    )
    return store.table("design_matrix").replace(matrix)


def fold_preprocessing_stats(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each fold's medians, means and scales using only patients in the other folds."""
    study = Study(spark, data_dir, thresholds)
    scalings = study.training_set(splits.stratified_folds, FOLDS).scalings
    return _described(study, {fold: scalings[fold] for fold in FOLDS}).select(
        "fold", "position", "feature", "median", "mean", "scale"
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fold's lab feature medians from quantile sketches, in a single scan."""
    folds_df = splits.stratified_folds(Study(spark, data_dir).labelled(*LABS))
    training_folds_df = splits.explode_training_folds(
        folds_df.select("fold", *lab_features())
    )
    expected_keys = [(fold, name) for fold in FOLDS for name in LAB_FEATURES]
    return (
        create_small_df(spark, expected_keys, "fold int, feature string")
        .join(
            approximate.estimate_medians(training_folds_df, LAB_FEATURES, ["fold"]),
            ["fold", "feature"],
            "left",
        )
        .fillna(0)
    )
