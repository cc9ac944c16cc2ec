"""Tests for cluster readiness: query plans, load balancing and failure recovery."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from hemarisk.cluster import get_shared_dir
from hemarisk.plans.study import Study
from tests.support.cohorts import training_set
from tests.support.compare import expected


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_plan_runs_in_jvm_and_prunes_columns(spark, small_dir, capsys):
    plan = get_query_plan(Study(spark, small_dir).features("test"), capsys)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search("allele|protein_change|center", plan)


def test_training_features_do_not_rescan_molecular_source(spark, small_dir):
    assert not any(
        "molecular" in path for path in Study(spark, small_dir).features().inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
