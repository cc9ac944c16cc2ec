import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemarisk.cluster import create_small_df
from hemarisk.functions.draws import bootstrap_counts, subsample_mask
from hemarisk.functions.karyotype import karyotype_features, karyotype_tokens
from hemarisk.functions.labs import LABS, lab_features
from hemarisk.functions.numbers import parse_decimal, parse_integer
from hemarisk.functions.text import chromosome_key
from hemarisk.functions.vectors import to_matrix
from hemarisk.operators.features import (
    explode_nonzero_values,
    densify_features,
    explode_dense_nonzero_values,
)

# Karyotype string -> (tokens, missing, clones, abnormalities, normal, complex), computed by hand.
KARYOTYPES = {
    None: ("", 1, 0, 0, 0, 0),
    "": ("", 0, 1, 0, 0, 0),
    "46,XX": ("", 0, 1, 0, 1, 0),
    "\t46,xy[20]\xa0": ("", 0, 1, 0, 1, 0),
    "46,xy,del(5)(q13q33)[15]/46,xy[5]": ("del_5", 0, 2, 1, 0, 0),
    "46,xx,t(8;21)(q22;q22)": ("t_21_8", 0, 1, 1, 0, 0),
    "45,X,-Y[20]": ("loss_y", 0, 1, 0, 0, 0),
    "46,xx[10]/47,xx,+8[10]": ("tri_8", 0, 2, 1, 1, 0),
    "45,xy,-7,inv(3)(q21q26),add(12)(p13),dup(1)": (
        "add_12 dup_1 inv_3 mono_7",
        0,
        1,
        4,
        0,
        1,
    ),
    "46,xx,der(7)t(1;7)(q10;p10)": ("der_7 t_1_7", 0, 1, 2, 0, 0),
    "46,xy,+1,der(1;7)(q10;p10)": ("tri_1", 0, 1, 2, 0, 0),
    "46,x,idic(x)(q13),i(17)(q10)": ("iso_17 iso_x", 0, 1, 0, 0, 0),
    "45,xx,-7[5]/45,xx,-7[6]/45,xx,-7[9]": ("mono_7", 0, 3, 3, 0, 1),
    "43-45,x,-x,del(5q),ins(3;3)(q26;q21q26),+2mar": (
        "del_5q loss_x tri_2",
        0,
        1,
        3,
        0,
        1,
    ),
    "46,xx," + "idem," * 50_000 + "t(3;3)": ("t_3_3", 0, 1, 1, 0, 0),
}


def apply(spark, texts, column_fn):
    df = create_small_df(spark, zip(texts), "text string").select(
        "text", column_fn(F.col("text"))
    )
    return dict(df.collect())


def test_parses_karyotype_tokens_and_features(spark):
    def parse_karyotype(text_col):
        tokens = F.concat_ws(" ", F.sort_array(karyotype_tokens(text_col)))
        return F.struct(tokens, *karyotype_features(text_col))

    assert apply(spark, KARYOTYPES, parse_karyotype) == KARYOTYPES


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cases = {" 2.5 ": 2.5, "1.2e-01": 0.12, "-.5": -0.5, "+3.": 3.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "1e999",
        "1,5",
        "30d",
        "0x1p3",
        "\t1",
        "1\n",
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert apply(spark, cases, parse_decimal) == cases


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e3": None,
    }
    assert apply(spark, cases, parse_integer) == cases


def test_chromosome_key_trims_only_surrounding_whitespace(spark):
    cases = {None: "nan", "\t7\xa0 ": "7", "x": "x", "chr 5": "chr 5", " ": ""}
    assert apply(spark, cases, chromosome_key) == cases


def test_lab_features_handle_null_negative_and_non_finite_values(spark):
    rows = [(1.0, -0.01, math.inf, math.nan, None, -3.0)]
    schema = ", ".join(f"{lab} double" for lab in LABS)
    row = create_small_df(spark, rows, schema).select(*lab_features()).first()
    assert len(row) == 42
    assert row.ratio_bm_blast_wbc is None
    assert (row.ratio_bm_blast_anc, row.prod_bm_blast_anc) == (0, None)
    assert (row.anc, row.monocytes_log, row.hb_log, row.plt_log) == (
        None,
        None,
        None,
        0,
    )
    assert row.bm_blast_log == pytest.approx(math.log(2))


def test_densify_features_preserves_values(spark):
    vectors = [("a", {4: 2.0, 1: None, 2: 0.0}), ("b", {}), ("c", {5: -1.0})]
    sparse_df = create_small_df(spark, vectors, "id string, features map<int, double>")
    dense_df = densify_features(sparse_df, 5)
    assert dict(dense_df.collect()) == {
        "a": [None, 0, 0, 2, 0],
        "b": [0] * 5,
        "c": [0, 0, 0, 0, -1],
    }
    assert set(explode_dense_nonzero_values(dense_df).collect()) == set(
        explode_nonzero_values(sparse_df).collect()
    )


def test_to_matrix_handles_sliced_batch():
    vectors = pa.array(
        [{1: 9.0}, {3: None, 7: 1.0}, {1: 2.0}], pa.map_(pa.int32(), pa.float64())
    )
    matrix = to_matrix(vectors[1:], np.array([1, 3]))
    np.testing.assert_array_equal(matrix, [[0, np.nan], [2, 0]])


def test_random_samples_have_expected_rates_and_are_uncorrelated():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    counts = bootstrap_counts(hashes, (42,), 4)
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(counts), np.eye(4), atol=0.03)
    first_mask, second_mask = (
        subsample_mask(hashes, (42, tree_index), 0.8) for tree_index in range(2)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.8, 0.64), abs=0.01
    )
