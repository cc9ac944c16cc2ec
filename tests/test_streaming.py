"""Streaming jobs reach the same final state regardless of batching, restarts and failures."""

import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hemarisk.catalog import JOBS
from hemarisk.cluster import create_small_df
from hemarisk.models.persistence import Scorer
from hemarisk.operators.features import FeatureLayout, explode_nonzero_values
from hemarisk.operators.mutations import with_mutation_burden
from hemarisk.sources.folder import DataFolder
from hemarisk.sources.store import VersionedOutput, Store
from hemarisk.streaming.histories import stream_history_updates, build_history_features
from hemarisk.streaming.runner import run_batches, read_table_stream
from tests.support.compare import assert_same_rows, expected

STREAMING_JOB_INPUTS = {
    "stream_delivery_ingest": ["clinical_files", "molecular_files"],
    "stream_outcome_upsert": ["outcome_updates"],
    "stream_mutation_summary": ["molecular_train"],
    "stream_vocabulary": ["molecular_train"],
    "stream_patient_features": ["clinical_test"],
    "stream_risk_scoring": ["molecular_test"],
}


def batch_scores(spark, data_dir, output_dir):
    data = DataFolder(spark, data_dir)
    scorer = Scorer.load(Store(spark, output_dir / "risk_stream/cox"))
    scores = scorer.score(data.clinical("test"), data.mutations("test"))
    scores = with_mutation_burden(scores, data.mutations("test"))
    return scores.select("id", "n_mutations", "risk").toArrow()


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_stream_recovers_from_failure_before_commit(spark, awkward_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    input_tables = [f"{table}.parquet" for table in STREAMING_JOB_INPUTS[name]]
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns(*input_tables))

    def write_input_half(half):
        for table in input_tables:
            rows = pq.read_table(Path(awkward_dir, table))
            order = np.random.default_rng(0).permutation(len(rows))
            (data_dir / table).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(order[half::2]), data_dir / table / f"{half}.parquet"
            )

    def fail_after_publish(*args):
        original_publish(*args)
        raise RuntimeError("stopped before the batch was committed")

    write_input_half(0)
    JOBS[name](spark, data_dir, output_dir)
    write_input_half(1)
    original_publish = VersionedOutput._publish
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedOutput, "_publish", fail_after_publish)
        JOBS[name](spark, data_dir, output_dir)
    result = JOBS[name](spark, data_dir, output_dir).toArrow()

    if name == "stream_risk_scoring":
        assert_same_rows(result, batch_scores(spark, awkward_dir, output_dir))
    else:
        assert_same_rows(result, expected(name, awkward_dir))
    if name == "stream_delivery_ingest":
        lines = (
            Store(spark, output_dir)
            .table("delivery_stream/clinical_lines")
            .read()
            .drop("sent_at")
        )
        assert_same_rows(lines.toArrow(), expected("clinical_csv_ingest", awkward_dir))


def test_streams_match_batch_jobs_without_chromosome_column(
    spark, awkward_dir, tmp_path
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    for path in data_dir.glob("molecular_t*.parquet"):
        pq.write_table(pq.read_table(path).drop_columns("chr"), path)
    stream_df = JOBS["stream_vocabulary"](spark, data_dir).where("kept")
    batch_df = JOBS["fit_vocabulary"](spark, data_dir).where(
        "kind NOT IN ('token', 'pair')"
    )
    columns = ["kind", "term", "support"]
    assert_same_rows(
        stream_df.select(columns).toArrow(), batch_df.select(columns).toArrow()
    )
    scores = JOBS["stream_risk_scoring"](spark, data_dir, tmp_path / "output").toArrow()
    assert_same_rows(scores, batch_scores(spark, data_dir, tmp_path / "output"))
    model_dir = str(tmp_path / "output/risk_stream/cox")
    assert_same_rows(
        JOBS["stream_risk_scoring"](spark, data_dir, model_dir=model_dir).toArrow(),
        scores,
    )


def test_micro_batch_emits_full_history_for_updated_patients_only(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    schema = "id string, gene string, vaf double"
    layout = FeatureLayout.fit(data.clinical(), data.mutations())
    clinical = data.clinical("test")
    gene = layout.vocabulary.of_kind("gene").first().term
    vaf_pairs = [(0.3, 0.5), (0.1, 0.1), (None, math.nan), (None, -1.0), (0.2, None)]
    vaf_pairs += [(math.inf, 0.2), (math.inf, -math.inf), (-math.inf, -math.inf)]
    unchanged_id, hot_id, *ids = (
        row.id for row in clinical.orderBy("id").head(len(vaf_pairs) + 2)
    )
    deliveries = [
        [(key, gene, vaf) for key, vaf in zip(ids, vafs)] for vafs in zip(*vaf_pairs)
    ]
    deliveries[0] += [
        (unchanged_id, gene, 0.4),
        *((hot_id, f"new{i}", i / 900) for i in range(600)),
    ]
    deliveries[1] += [(hot_id, f"new{i}", i / 900) for i in range(300, 900)]

    path = str(tmp_path / "arrived.parquet")
    batches = []
    for rows in deliveries:
        create_small_df(spark, rows, schema).write.parquet(path, mode="append")
        stream = stream_history_updates(
            read_table_stream(spark, tmp_path, "arrived", schema), layout
        )
        run_batches(
            stream, Store(spark, tmp_path), "test", lambda df, _: batches.append(df)
        )
    sizes = dict(batches[-1].selectExpr("id", "size(tallies)").collect())
    assert sizes == dict.fromkeys(ids, 3) | {hot_id: 2}
    updated_df = clinical.join(batches[-1], "id")
    expected_df = layout.build(updated_df.drop("tallies"), spark.read.parquet(path))
    actual_df = build_history_features(updated_df, layout)
    assert_same_rows(
        explode_nonzero_values(actual_df).toArrow(),
        explode_nonzero_values(expected_df).toArrow(),
    )
