"""Survival analysis jobs that test genes, abnormalities and lab values for prognostic effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, union_all
from hemarisk.functions.karyotype import karyotype_group
from hemarisk.functions.labs import LABS, finite_labs
from hemarisk.models.carriers import carrier_hazard_ratios
from hemarisk.operators import curves
from hemarisk.operators.logrank import MIN_SIDE, best_cutpoints, logrank_tests
from hemarisk.operators.outcomes import LABEL_COLUMNS
from hemarisk.operators.splits import assign_holdout_split
from hemarisk.operators.vocabulary import Thresholds
from hemarisk.plans.study import Study


def censoring_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of remaining uncensored at each time point."""
    return curves.estimate_censoring_curve(Study(spark, data_dir).labelled())


def ipcw_weights(
    spark: SparkSession, data_dir: str, horizon: float = curves.HORIZON_YEARS
) -> DataFrame:
    """Compute IPCW weights for the fit and holdout sets, estimating censoring on the fit set."""
    split_df = materialize(assign_holdout_split(Study(spark, data_dir).labelled()))
    weighted = curves.with_censoring_weights(
        split_df, split_df.where("side = 'fit'"), horizon=horizon
    )
    return weighted.select("id", "side", *LABEL_COLUMNS, "uncensored_prob", "weight")


def gene_survival_curves(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Estimate the survival curve and cumulative hazard of each vocabulary gene's carriers."""
    study = Study(spark, data_dir, thresholds)
    gene_terms = study.vocabulary_of_kind("gene").locate(study.terms_of_kind("gene"))
    carriers = gene_terms.selectExpr("id", "term AS gene").join(study.labelled(), "id")
    return curves.estimate_survival_curves(carriers, ["gene"])


def gene_hazard_ratios(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 1.0,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Estimate each vocabulary gene's hazard ratio with a univariate proportional hazards model."""
    study = Study(spark, data_dir, thresholds)
    gene_vocab = study.vocabulary_of_kind("gene")
    carriers = gene_vocab.locate(study.terms_of_kind("gene"))
    entries = carriers.groupBy("id").agg(
        F.expr("collect_list((position, 1D)) AS entries")
    )
    features_expr = "map_from_entries(coalesce(entries, array())) AS features"
    patients = (
        study.labelled()
        .join(entries, "id", "left")
        .selectExpr("id", *LABEL_COLUMNS, features_expr)
    )
    hazard_ratios = carrier_hazard_ratios(
        materialize(patients), gene_vocab.sizes["gene"], penalty
    )
    gene_names = gene_vocab.terms.selectExpr("position", "term AS gene")
    return gene_names.join(hazard_ratios, "position").drop("position")


def karyotype_group_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival between missing, complex, normal and other karyotypes."""
    group_col = karyotype_group(F.col("cytogenetics")).alias("karyotype_group")
    patients = Study(spark, data_dir).labelled(group_col)
    summary = curves.summarize_survival(patients, ["karyotype_group"], [7])
    return summary.selectExpr("* EXCEPT (survival)", "survival[0] AS survival_7y")


def term_logrank_screen(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run a log-rank test for every vocabulary gene, gene pair and karyotype token."""
    study = Study(spark, data_dir, thresholds)
    vocab = study.vocabulary
    join_keys = ["kind", "position"]
    genes = study.terms_of_kind("gene")
    tokens = study.terms_of_kind("token")
    is_tested_kind = F.col("kind").isin("gene", "pair", "token")
    carriers = union_all(
        [vocab.locate(union_all([genes, tokens])), vocab.locate_pairs(genes)]
    )
    results = logrank_tests(
        study.labelled(), carriers.select("id", *join_keys), join_keys
    )
    return (
        vocab.terms.where(is_tested_kind)
        .drop("support")
        .join(results, join_keys, "left")
        .fillna(0, ["n_carriers", "observed", "expected", "variance"])
    )


def lab_logrank_cutpoints(
    spark: SparkSession, data_dir: str, min_side: int = MIN_SIDE
) -> DataFrame:
    """Find the cutpoint that maximizes the log-rank statistic for each lab."""
    labs = Study(spark, data_dir).labelled(*finite_labs())
    measurements = labs.unpivot(
        ["id", *LABEL_COLUMNS], list(LABS), "marker", "value"
    ).dropna()
    return best_cutpoints(measurements, min_side).withColumnRenamed("marker", "lab")
