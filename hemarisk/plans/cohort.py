"""Jobs that profile and validate cohort data before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import create_small_df, union_all
from hemarisk.operators import outcomes, profiles
from hemarisk.operators.vocabulary import KINDS, Thresholds
from hemarisk.plans.study import Study
from hemarisk.sources.folder import DataFolder, union_cohorts
from hemarisk.sources.schemas import COHORTS


def cohort_preview(
    spark: SparkSession, data_dir: str, n_patients: int = 5
) -> DataFrame:
    """Preview the raw clinical columns of the first training patients, ordered by id."""
    return DataFolder(spark, data_dir).clinical().orderBy("id").limit(n_patients)


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the survival labels and drop rows without a valid time or status."""
    cleaned_df = outcomes.clean_outcomes(DataFolder(spark, data_dir).outcomes())
    return cleaned_df.select("id", *outcomes.LABEL_COLUMNS)


def labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training patients to their cleaned outcome and mutation burden."""
    return Study(spark, data_dir).labelled_cohort()


def cohort_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that training would drop, zero-fill, double-count or leak."""
    data = DataFolder(spark, data_dir)
    kwargs_by_cohort = {
        "train": {"outcomes": data.outcomes()},
        "test": {"training_patients": data.clinical("train")},
    }
    return union_cohorts(
        lambda cohort: profiles.find_integrity_issues(
            data.clinical(cohort), data.mutations(cohort), **kwargs_by_cohort[cohort]
        )
    )


def center_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both cohorts by clinical center, to find centers that report differently."""
    data = DataFolder(spark, data_dir)
    outcomes_by_cohort = {"train": data.outcomes(), "test": None}
    return union_cohorts(
        lambda cohort: profiles.profile_centers(
            data.clinical(cohort), data.mutations(cohort), outcomes_by_cohort[cohort]
        )
    )


def cohort_sanity_report(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report row counts, vocabulary sizes, feature count and missing rate without training.

    Builds the features of both cohorts and raises ValueError if any feature position falls outside
    the training layout.
    """
    study = Study(spark, data_dir, thresholds)
    data, n_features = study.data, study.layout.width

    def compute_vector_stats(cohort: str) -> DataFrame:
        return study.features(cohort).selectExpr(
            "size(features) - size(array_compact(map_values(features))) AS n_missing",
            "array_max(map_keys(features)) AS last_position",
        )

    tables = {
        f"clinical_{cohort}_rows": compute_vector_stats(cohort) for cohort in COHORTS
    }
    tables |= {
        f"molecular_{cohort}_rows": data.mutations(cohort).select()
        for cohort in COHORTS
    }
    tables["outcome_rows"] = outcomes.clean_outcomes(data.outcomes()).select()
    combined_df = union_all(
        df.withColumn("source", F.lit(name)) for name, df in tables.items()
    )
    n_missing, max_position, *row_counts = combined_df.selectExpr(
        "sum(if(source = 'clinical_train_rows', n_missing, 0))",
        "max(last_position)",
        *(f"count_if(source = '{name}')" for name in tables),
    ).collect()[0]
    if (max_position or 0) > n_features:
        raise ValueError(
            f"feature {max_position} lies outside the layout of {n_features} features"
        )

    report = dict(zip(tables, row_counts))
    report |= {f"n_{kind}s": study.vocabulary.sizes[kind] for kind in KINDS} | {
        "n_features": n_features
    }
    n_values = report["clinical_train_rows"] * n_features
    schema = (
        "".join(f"{name} bigint, " for name in report) + "train_missing_share double"
    )
    missing_rate = n_missing / n_values if n_values else None
    return create_small_df(spark, [(*report.values(), missing_rate)], schema)
