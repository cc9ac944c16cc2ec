import math

from hemarisk.cluster import create_small_df
from hemarisk.operators.features import densify_features


def test_densify_fills_zeros_in_batches_and_preserves_nulls_and_nans(
    spark, monkeypatch
):
    monkeypatch.setattr("hemarisk.operators.features.SPELLED_ROWS", 2)
    vectors = [{3: 1.0}, {}, {2: None, 1: math.nan}, None, {1: None, 3: -2.0}]
    sparse_df = create_small_df(
        spark, enumerate(vectors), "id int, features map<int, double>"
    )
    dense_df = densify_features(sparse_df.coalesce(1), 3)
    expected = [
        [0.0, 0.0, 1.0],
        [0.0] * 3,
        [math.nan, None, 0.0],
        None,
        [None, 0.0, -2.0],
    ]
    assert repr([row.features for row in dense_df.collect()]) == repr(expected)
    assert "lambda" not in dense_df._jdf.queryExecution().executedPlan().toString()
