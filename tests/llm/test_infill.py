import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemarisk.llm import jobs
from hemarisk.llm.infill import FillInMiddle, RankIndex
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    get_physical_plan,
    prose,
    read_table_rows,
)


def reference_infill_example(doc_id, text):
    """Return the expected (text, form, token count, prefix length, middle length) tuple."""
    text = text or ""
    key = "" if doc_id is None else doc_id
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    hash_values = [
        int(chunk, 16) for chunk in re.findall(".{8}", sha256_hex(f"1:{key}"))
    ]
    start, stop = sorted(value % (len(tokens) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:stop], tokens[stop:])
    )
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return text, "plain", len(tokens), None, None
    lengths = len(tokens), len(prefix), len(middle)
    if hash_values[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", *lengths
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", *lengths


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@given(
    st.lists(st.sampled_from([1, 2, 9, 300, 10**6]), max_size=300),
    st.sampled_from([0, 5, 127]),
)
@settings(deadline=None)
def test_rank_index_bounds_prediction_error_and_returns_exact_offsets(gaps, max_error):
    offsets = np.cumsum([0, *gaps])
    index = RankIndex.fit(offsets, max_error=max_error)
    ranks = np.arange(len(offsets))
    assert np.abs(index.predict(ranks) - offsets).max() <= max_error
    np.testing.assert_array_equal(index.offsets(ranks), offsets)


def test_rank_index_uses_few_segments_for_typical_text():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 9, 100_000))
    assert 2 < len(RankIndex.fit(offsets).knots) < 200


def test_job_matches_reference_implementation(spark, corpus_dir):
    actual = collect_by_doc_id(jobs.infill_round_trip(spark, corpus_dir))
    seen_forms = set()
    for row in read_table_rows(corpus_dir):
        text, form, n_tokens, *lengths = reference_infill_example(
            row["doc_id"], row["text"]
        )
        expected = (
            row["doc_id"],
            n_tokens,
            form,
            *lengths,
            sha256_hex(text),
            sha256_hex(row["text"] or ""),
        )
        assert tuple(actual.pop(row["doc_id"])) == expected
        seen_forms.add(form)
    assert not actual and seen_forms == {"plain", "psm", "spm"}


def assert_matches_reference_and_round_trips(docs):
    infill = FillInMiddle()
    restored = infill.restore(F.col("infill.text"), F.col("infill.form")).alias(
        "restored"
    )
    rows = infill.transform(docs).select("*", restored).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row.infill) == reference_infill_example(row.doc_id, row.text)
        assert row.restored == (row.text or "")


def test_marker_fragments_and_long_texts_round_trip(spark):
    fragments = [
        "<<P<S<M>"[:-1],
        ">P>S>M><",
        "<",
        "é",
        "x",
        "a<M>b",
        "<p>\U0001f600</p>\n",
    ] * 30
    long_texts = [
        prose(250_000, 1),
        "a" * 100_000 + "é " * 50_000 + "b" * 70_000,
        "漢" * 400_000,
    ]
    assert_matches_reference_and_round_trips(
        create_documents_df(spark, fragments + long_texts * 2).coalesce(1)
    )


def test_transform_handles_edge_cases_and_preserves_columns_without_shuffle(spark):
    docs = create_edge_case_documents(spark)
    assert_matches_reference_and_round_trips(docs)
    assert_matches_reference_and_round_trips(create_documents_df(spark, []))
    transformed = FillInMiddle().transform(docs)
    assert transformed.columns == [*docs.columns, "infill"]
    plan = get_physical_plan(transformed)
    assert "Exchange" not in plan and plan.count("_locate_cuts") == 1


@pytest.mark.parametrize("marker", ["", "<S>", "S", "@@", ">x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="markers"):
        FillInMiddle(prefix_marker=marker)
