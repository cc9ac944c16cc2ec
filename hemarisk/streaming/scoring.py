"""Streaming feature generation and patient risk scoring.

The vocabulary or model is fitted and saved before the first micro-batch. Later runs load it, so
all rows in a stream are processed consistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemarisk.cluster import broadcast_if_small, materialize, ensure_min_partitions
from hemarisk.models.training import predict
from hemarisk.operators.features import (
    FeatureLayout,
    with_feature_names,
    densify_features,
    explode_dense_nonzero_values,
)
from hemarisk.operators.terms import aggregate_mutation_terms, union_token_terms
from hemarisk.operators.vocabulary import Vocabulary
from hemarisk.plans.cox import saved_scorer
from hemarisk.plans.study import Study
from hemarisk.sources.schemas import CLINICAL_FIELDS, to_ddl_schema
from hemarisk.sources.store import Store
from hemarisk.streaming.histories import stream_history_updates, build_history_features
from hemarisk.streaming.runner import (
    read_mutation_stream,
    run_batches,
    read_table_stream,
)


def _build_patient_features(
    patients: DataFrame, all_terms: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Filter the mutation terms to the given patients and build their features."""
    patient_terms = all_terms.join(patients.select("id"), "id", "left_semi")
    return layout.build_from_terms(patients, union_token_terms(patient_terms, patients))


def stream_patient_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append features for test patients as they are registered, using their stored mutations.

    The result contains only missing or nonzero feature values.
    """
    study = Study(spark, data_dir)
    store = Store(spark, output_dir).child("feature_stream")
    if not store.document("vocabulary").exists():
        study.layout.save(store)
    layout = FeatureLayout(Vocabulary.load(store))
    terms = materialize(aggregate_mutation_terms(study.data.mutations("test")))
    table = store.table("features")

    def append_features(patients: DataFrame, batch_label: str) -> None:
        table.append(
            densify_features(
                _build_patient_features(ensure_min_partitions(patients), terms, layout),
                layout.width,
            ),
            batch_label,
        )

    stream = read_table_stream(
        spark, data_dir, "clinical_test", to_ddl_schema(CLINICAL_FIELDS)
    )
    run_batches(stream, store, "features", append_features)
    stored_features = table.read_or_empty("id string, features array<double>")
    return with_feature_names(explode_dense_nonzero_values(stored_features), layout)


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore test patients whenever new mutations arrive for them.

    The first run copies the model saved in `model_dir` to the output. Without that argument, it
    fits a proportional hazards model on the training cohort. Later runs reuse that model because
    the history state is keyed by its vocabulary; switching models requires a new output directory.
    """
    study = Study(spark, data_dir)
    store = Store(spark, output_dir).child("risk_stream")
    if model_dir and not store.child("cox").document("model").exists():
        saved_scorer(study, store, model_dir).save(store.child("cox"))
    scorer = saved_scorer(study, store, None)
    patients = study.data.clinical("test")
    scores_table = store.keyed_table("scores")

    def score_patients(features: DataFrame) -> DataFrame:
        mutation_count_expr = (
            f"bigint(features[{scorer.layout.offsets['summary'] + 1}]) AS n_mutations"
        )
        return predict(
            scorer.model, features.selectExpr("id", mutation_count_expr, "features")
        )

    def rescore_batch(histories: DataFrame, batch_label: str) -> None:
        updated_ids = broadcast_if_small(histories.select("id"), histories.count())
        updated_patients = materialize(
            patients.join(updated_ids, "id", "left_semi").join(histories, "id")
        )
        scores_table.upsert(
            score_patients(build_history_features(updated_patients, scorer.layout)),
            batch_label,
        )

    if not scores_table.exists():
        scores_table.replace(score_patients(scorer.layout.build(patients, None)))
    stream = stream_history_updates(
        read_mutation_stream(spark, data_dir, "test"), scorer.layout
    )
    run_batches(stream, store, "scores", rescore_batch)
    return scores_table.read()
