from collections import Counter

import pytest

from hemarisk.llm import jobs, sql
from hemarisk.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
)
from tests.support.compare import assert_same_rows, run_sql

TEXTS = [
    "Menu\nfirst\n\nOurs",
    " Menu\r\nsecond\n\nMenu",
    "Menu",
    "Ours\nOurs\n\nPair",
    "Pair\nMenu",
]
SITES = ["a", "b", "c", "a", None]


@pytest.mark.parametrize("keep_first", [False, True])
def test_detects_boilerplate_by_distinct_sites_not_frequency(spark, keep_first):
    rows = collect_by_doc_id(
        remove_boilerplate(
            create_documents_df(spark, TEXTS, SITES), "source", 2, keep_first
        )
    )
    expected_first = TEXTS[0] if keep_first else "first\n\nOurs"
    assert [rows[i].text for i in range(5)] == [
        expected_first,
        "second\n",
        "",
        TEXTS[3],
        "Pair",
    ]
    assert [rows[i].n_removed_lines for i in range(5)] == [1 - keep_first, 2, 1, 0, 1]


def test_removes_all_shared_lines_from_long_text(spark):
    long_text = "\n".join(f"own {i}\nshared {i % 3}" for i in range(40_000))
    docs = create_documents_df(
        spark, [long_text, "shared 0\nshared 1\nshared 2"], ["a", "b"]
    )
    row = collect_by_doc_id(remove_boilerplate(docs, min_sites=2))[0]
    assert row.text == "\n".join(f"own {i}" for i in range(40_000))


def test_preserves_columns_and_row_count_for_edge_cases(spark):
    docs = create_edge_case_documents(spark)
    unchanged_docs = remove_boilerplate(docs, count_as="removed")
    assert Counter(unchanged_docs.drop("removed").collect()) == Counter(docs.collect())
    stripped_docs = remove_boilerplate(docs, min_sites=1)
    assert stripped_docs.columns == docs.columns
    texts = [
        row.text
        for row in stripped_docs.where("source IS NOT NULL AND n_chars > 100").collect()
    ]
    assert texts == [""] * 4
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(sql.build_query("boilerplate_removal"), corpus_dir)
    assert sum(expected["n_removed_lines"].to_pylist()) > 100
    assert_same_rows(jobs.boilerplate_removal(spark, corpus_dir).toArrow(), expected)
