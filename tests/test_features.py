import numpy as np
import pytest

from hemarisk.cluster import create_small_df
from hemarisk.functions.labs import LAB_FEATURES
from hemarisk.operators.features import (
    FeatureLayout,
    explode_nonzero_values,
    with_feature_names,
    explode_dense_nonzero_values,
)
from hemarisk.operators.mutations import summarize_mutations
from hemarisk.operators.vocabulary import Thresholds, Vocabulary
from hemarisk.plans.features import (
    delivered_cohort_features,
    named_feature_table,
    train_test_features,
)
from hemarisk.sources.schemas import CLINICAL_FIELDS, to_ddl_schema
from hemarisk.sources.store import Store
from tests.support.compare import assert_same_rows, expected_frame, to_pandas

# Synthetic mutations; ID "z" has no matching clinical record.
MUTATIONS = [
    ("a", "G1", "stop", "4", 0.5),
    ("a", "G1", "shift", "4", 0.3),
    ("a", "G2", "stop", "X", 0.1),
    ("a", None, None, None, None),
    ("b", "G9", "stop", "4", 0.4),
    ("z", "G1", "stop", "4", 0.9),
    ("z", "G2", "stop", None, 0.9),
]
THRESHOLDS = Thresholds(2, 2, 2, 20, 2)
MISSING_DATA_FEATURES = dict.fromkeys(LAB_FEATURES) | {"cyto_missing": 1}
PATIENT_A_FEATURES = MISSING_DATA_FEATURES | {
    "n_mutations": 4,
    "n_unique_genes": 2,
    "has_G1": 1,
    "has_G2": 1,
    "cnt_G1": 2,
    "cnt_G2": 1,
    "comut_G1_G2": 1,
}
FEATURES_BY_OPTIONAL_COLUMN = {
    "chr": {"chr_4_muts": 2, "chr_nan_muts": 1},
    "effect": {"n_distinct_effects": 2, "eff_stop": 2},
    "vaf": {"mean_vaf": 0.3, "max_vaf": 0.5, "std_vaf": 0.2, "min_vaf": 0.1}
    | {
        "n_clonal": 1,
        "n_subclonal": 2,
        "clonal_ratio": 0.2,
        "vaf_G1": 0.5,
        "vaf_G2": 0.1,
    },
}


@pytest.fixture(scope="module")
def cohort(spark):
    clinical_df = create_small_df(
        spark,
        [(patient_id, *[None] * 8) for patient_id in "abc"],
        to_ddl_schema(CLINICAL_FIELDS),
    )
    schema = "id string, gene string, effect string, chr string, vaf double"
    return clinical_df, create_small_df(spark, MUTATIONS, schema)


@pytest.fixture(scope="module")
def layout(cohort):
    return FeatureLayout.fit(*cohort, THRESHOLDS)


def features(layout, clinical_df, mutations_df):
    features_by_patient = {}
    for row in with_feature_names(
        explode_nonzero_values(layout.build(clinical_df, mutations_df)), layout
    ).collect():
        features_by_patient.setdefault(row.id, {})[row.feature] = row.value
    return features_by_patient


@pytest.mark.parametrize("absent", ["nothing", *FEATURES_BY_OPTIONAL_COLUMN])
def test_features_match_hand_computed_values(cohort, layout, absent):
    clinical_df, mutations_df = cohort
    expected = dict(PATIENT_A_FEATURES)
    for column, values in FEATURES_BY_OPTIONAL_COLUMN.items():
        expected |= {} if column == absent else values
    actual = features(layout, clinical_df, mutations_df.drop(absent))
    assert actual.keys() == {"a", "b", "c"}
    assert actual["a"] == pytest.approx(expected)
    assert actual["c"] == MISSING_DATA_FEATURES


def test_mutation_table_is_optional(cohort, layout):
    assert features(layout, cohort[0], None) == dict.fromkeys(
        "abc", MISSING_DATA_FEATURES
    )


def test_mutation_summary_is_independent_of_row_order(spark):
    rng = np.random.default_rng(0)
    vafs = rng.random(9).round(4)
    rows = [
        (str(patient_id), "G1", vaf)
        for patient_id in range(200)
        for vaf in rng.permutation(vafs)
    ]
    mutations_df = create_small_df(
        spark, rows, "id string, gene string, vaf double"
    ).repartition(5)
    summary_df = summarize_mutations(mutations_df.select("id").distinct(), mutations_df)
    assert summary_df.drop("id").distinct().count() == 1


def test_missing_columns_produce_no_vocabulary_terms(cohort):
    clinical_df, mutations_df = cohort
    sizes = FeatureLayout.fit(
        clinical_df, mutations_df.select("id", "gene"), THRESHOLDS
    ).vocabulary.sizes
    assert sizes == {"gene": 2, "effect": 0, "token": 0, "pair": 1, "chromosome": 0}


def test_saved_vocabulary_preserves_thresholds(spark, cohort, layout, tmp_path):
    layout.save(Store(spark, tmp_path))
    loaded_layout = FeatureLayout(Vocabulary.load(Store(spark, tmp_path)))
    assert loaded_layout.vocabulary.thresholds == THRESHOLDS
    assert loaded_layout.width == 57 + 3 * 2 + 1 + 1 + 2
    assert features(loaded_layout, *cohort)["a"] == pytest.approx(
        features(layout, *cohort)["a"]
    )


def test_features_require_fitted_vocabulary(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no vocabulary"):
        delivered_cohort_features(spark, awkward_dir, vocabulary_dir=str(tmp_path))


def test_stored_feature_tables_are_complete(spark, awkward_dir, tmp_path):
    feature_values_df = train_test_features(spark, awkward_dir, tmp_path)
    store = Store(spark, tmp_path)
    n_features = store.table("feature_names").read().count()
    for cohort in ("train", "test"):
        stored_df = store.table(f"features_{cohort}").read()
        assert {len(row.features) for row in stored_df.collect()} == {n_features}
        expected_df = feature_values_df.where(f"cohort = '{cohort}'").select(
            "id", "position", "value"
        )
        assert_same_rows(
            explode_dense_nonzero_values(stored_df).toArrow(), expected_df.toArrow()
        )


def test_named_feature_table_has_expected_values_and_unique_columns(spark, awkward_dir):
    actual = to_pandas(named_feature_table(spark, awkward_dir), "cohort", "id")
    values = expected_frame("feature_values", awkward_dir)
    expected = values.pivot(
        index=["cohort", "id"], columns=["position", "feature"], values="value"
    )
    expected = expected.sort_index(axis=1)
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert actual.columns.str.lower().is_unique
    assert [name.split("#")[0] for name in actual] == [name for _, name in expected]
