"""Jobs that measure how well individual labs and features rank patients by survival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import (
    materialize,
    get_shuffle_partitions,
    create_small_df,
    ensure_min_partitions,
)
from hemarisk.functions.labs import LAB_FEATURES, LABS, finite_labs, lab_features
from hemarisk.operators.approximate import MAX_BOUND_WIDTH, compute_concordance_bounds
from hemarisk.operators.concordance import (
    RESAMPLES,
    bootstrap_concordance,
    concordance,
    evaluate_risk,
)
from hemarisk.operators.curves import HORIZON_YEARS, with_censoring_weights
from hemarisk.operators.feature_concordance import compute_sparse_concordance
from hemarisk.operators.ordered import with_mean_ranks
from hemarisk.operators.outcomes import LABEL_COLUMNS
from hemarisk.operators.splits import SEED, assign_holdout_split
from hemarisk.operators.statistics import NO_FOLD
from hemarisk.operators.vocabulary import Thresholds
from hemarisk.plans.study import Study
from hemarisk.sources.folder import DataFolder

MARKERS = (*LABS, "n_mutations")


def _unpivot_risks(
    weighted_df: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    return weighted_df.unpivot(
        ["id", *LABEL_COLUMNS, "weight"], list(columns), name, "risk"
    )


def _build_weighted_markers(study: Study, horizon: float = HORIZON_YEARS) -> DataFrame:
    weighted_df = with_censoring_weights(
        study.labelled_cohort(), study.labelled(), horizon=horizon
    )
    return _unpivot_risks(weighted_df, MARKERS, "marker")


def _include_missing_markers(
    scores: DataFrame, name: str, values: Sequence[str], *columns: str
) -> DataFrame:
    """Return a row for every marker, including markers that are missing for all patients."""
    all_markers = create_small_df(scores.sparkSession, zip(values), f"{name} string")
    return all_markers.join(scores, name, "left").selectExpr(
        name, "coalesce(n_patients, 0) AS n_patients", *columns
    )


def concordance_harrell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Harrell's unweighted C-index for each lab and the mutation burden."""
    cohort = Study(spark, data_dir).labelled_cohort().withColumn("weight", F.lit(1.0))
    scores = concordance(_unpivot_risks(cohort, MARKERS, "marker"), ["marker"])
    count_exprs = (
        f"nvl({name}, 0) AS {name}"
        for name in ("n_comparable", "n_concordant", "n_tied")
    )
    return _include_missing_markers(
        scores, "marker", MARKERS, *count_exprs, "harrell AS cindex"
    )


def concordance_ipcw(
    spark: SparkSession, data_dir: str, horizon: float = HORIZON_YEARS
) -> DataFrame:
    """Compute the censoring-weighted (IPCW) C-index for each lab and the mutation burden."""
    scores = concordance(
        _build_weighted_markers(Study(spark, data_dir), horizon), ["marker"]
    )
    return _include_missing_markers(scores, "marker", MARKERS, "method", "cindex")


def concordance_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Bootstrap the standard error of each marker's C-index, to separate real gains from noise."""
    markers = _build_weighted_markers(Study(spark, data_dir))
    scores = bootstrap_concordance(markers, ["marker"], resamples, seed)
    return _include_missing_markers(scores, "marker", MARKERS, "cindex", "std_error")


def evaluate_risk_by_center(
    spark: SparkSession, data_dir: str, lab: str = "bm_blast"
) -> DataFrame:
    """Compute one lab's C-index on each center's holdout set, with per-center censoring weights."""
    patients = Study(spark, data_dir).labelled(
        "center", finite_labs([lab])[0].alias("risk")
    )
    split_df = materialize(assign_holdout_split(patients))
    holdout_df = split_df.where("side = 'holdout' AND risk IS NOT NULL")
    scores = evaluate_risk(holdout_df, split_df.where("side = 'fit'"), ["center"])
    return scores.select("center", "n_patients", "n_deaths", "method", "cindex")


def feature_concordance_screen(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each model feature's univariate C-index, to screen for predictors of survival."""
    study = Study(spark, data_dir, thresholds)
    training_set = study.training_set(
        lambda _: study.weighted.withColumn("fold", F.lit(0))
    )
    scaling = training_set.scalings[NO_FOLD]
    scores = compute_sparse_concordance(
        training_set.patients, dict(zip(scaling.positions, scaling.median))
    )
    return study.layout.names().join(scores, "position")


def approx_concordance(
    spark: SparkSession, data_dir: str, max_width: float = MAX_BOUND_WIDTH
) -> DataFrame:
    """Compute C-index bounds for every lab feature from a coarse grid of times and risk scores."""
    study = Study(spark, data_dir)
    weighted_df = materialize(
        with_censoring_weights(study.labelled(*LABS), study.labelled())
    )
    time_partitioned_df = weighted_df.repartitionByRange(
        get_shuffle_partitions(spark), "os_years", "id"
    )

    def build_lab_risks(patients: DataFrame) -> DataFrame:
        features = patients.select("id", *LABEL_COLUMNS, "weight", *lab_features())
        return _unpivot_risks(features, LAB_FEATURES, "feature")

    sorted_risks = build_lab_risks(time_partitioned_df.sortWithinPartitions("os_years"))
    bounds = compute_concordance_bounds(
        build_lab_risks(ensure_min_partitions(weighted_df)), max_width, sorted_risks
    )
    columns = ("cindex_estimate", "cindex_low", "cindex_high")
    return _include_missing_markers(bounds, "feature", LAB_FEATURES, *columns)


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training patients by each lab, with ties sharing their mean rank."""
    labs = DataFolder(spark, data_dir).clinical().select("id", *finite_labs())
    lab_values = labs.unpivot("id", list(LABS), "lab", "value").dropna()
    return with_mean_ranks(lab_values, "value", ["lab"]).select(
        "lab", "id", "value", "mean_rank"
    )
