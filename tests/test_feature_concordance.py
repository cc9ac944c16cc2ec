import numpy as np
import pytest

from hemarisk.cluster import materialize
from hemarisk.operators.feature_concordance import compute_sparse_concordance
from hemarisk.plans.study import assemble_feature_vector
from tests.support import brute_force
from tests.support.cohorts import simulate_cohort, to_spark
from tests.support.costs import measure_shuffle_records


def materialize_features(spark, patients, columns):
    weighted_patients = patients.assign(
        weight=brute_force.censoring_weights(patients, patients)
    )
    return materialize(
        assemble_feature_vector(to_spark(spark, weighted_patients), columns)
    )


def test_does_not_shuffle_one_record_per_feature_value(spark):
    values = np.random.default_rng(0).normal(size=(30, 2000))
    features = {f"x{i}": feature_values for i, feature_values in enumerate(values)}
    features_df = materialize_features(
        spark, simulate_cohort(2000).assign(**features), list(features)
    )
    fill_values = dict.fromkeys(range(1, 31), 0.0)
    scores, n_shuffled = measure_shuffle_records(
        spark, lambda: compute_sparse_concordance(features_df, fill_values).collect()
    )
    assert len(scores) == 30 and n_shuffled < values.size / 5
