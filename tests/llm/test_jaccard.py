import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hemarisk.llm import crowds, jobs, shingles, sql, tiles
from hemarisk.llm.jaccard import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, run_sql


def shingle_set(text, n_words):
    tokens = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    n_shingles = max(len(tokens) - n_words + 1, bool(tokens))
    return {tuple(tokens[i : i + n_words]) for i in range(n_shingles)}


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while any(labels[i] != labels[j] for i, j in edges):
        for i, j in edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def build_near_duplicate_corpus():
    """Build texts with exact and near duplicates, an edit chain, truncations and a shared passage."""
    rng = Random(3)
    base_text = prose(120, 0)
    passage = prose(40, 9)
    near_duplicates = [
        replace_words(base_text, rng.sample(range(120), i % 5), f"v{i % 40}_")
        for i in range(110)
    ]
    edit_chain = [
        " ".join(split_on_whitespace(prose(400, 1))[start : start + 100])
        for start in range(0, 200, 9)
    ]
    truncated = [
        " ".join(split_on_whitespace(prose(104, 2))[:n]) for n in (104, 84, 83, 68, 67)
    ]
    shared_passage_texts = [
        f"{prose(10 * (i % 8), 100 + i)} {passage}" for i in range(30)
    ]
    short_texts = [
        "a b",
        "A  B",
        "a b c",
        "été",
        "ÉTÉ",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *edit_chain,
        *truncated,
        *shared_passage_texts,
        *short_texts,
        *[prose(50, 4)] * 40,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tile_rows(monkeypatch):
    """Treat a few dozen sets as a large group, and record how many rows each step assigns to tiles."""
    monkeypatch.setattr(crowds, "PART_SETS", 8)
    monkeypatch.setattr(shingles, "POPULAR_DOCUMENTS", 30)
    row_counts, assign_tiles = [], tiles.deal

    def assign_tiles_spy(shingle_sets):
        row_counts.append(assign_tiles(shingle_sets).count())
        return assign_tiles(shingle_sets)

    monkeypatch.setattr(tiles, "deal", assign_tiles_spy)
    return row_counts


def test_tile_rows_scale_linearly_with_near_duplicate_group_size(spark, tile_rows):
    totals = []
    for n in (300, 600):
        texts = [replace_words(prose(200, 0), [i % 200], f"v{i}_") for i in range(n)]
        rows = (
            JaccardJoin(create_documents_df(spark, texts))
            .components(count_links=False)
            .collect()
        )
        assert [row.component_id for row in rows] == [0] * n
        totals.append(sum(tile_rows))
        tile_rows.clear()
    assert totals[1] < 2.6 * totals[0] and totals[1] < 4 * 600


def test_compares_long_texts_without_truncation(spark):
    shared_prefix = prose(60_000, 0)
    texts = [
        f"{shared_prefix} {prose(n, seed)}"
        for n, seed in ((5000, 1), (5000, 2), (20_000, 3))
    ]
    rows = collect_by_doc_id(
        JaccardJoin(create_documents_df(spark, texts)).components()
    )
    assert [rows[i].component_id for i in range(3)] == [0, 0, 2]


def test_handles_null_and_duplicate_ids(spark):
    docs = create_edge_case_documents(spark)
    null_id_duplicate = docs.where("doc_id = 3").selectExpr(
        "bigint(NULL)", "* EXCEPT (doc_id)"
    )
    join = JaccardJoin(docs.union(null_id_duplicate))
    row_counts = Counter(
        join.components().select("doc_id", "component_id", "n_links").collect()
    )
    expected_counts = {
        (20, 20, 1): 2,
        (20, 20, 0): 1,
        (None, None, 0): 2,
        (None, 3, 1): 1,
    }
    assert expected_counts.items() <= row_counts.items()
    assert Counter(join.deduplicated().collect()) == Counter(set(docs.collect()))


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().count() == join.deduplicated().count() == 0


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_components, jobs.near_duplicate_links]
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    expected = run_sql(sql.build_query(job.__name__), corpus_dir)
    assert_same_rows(job(spark, corpus_dir).toArrow(), expected)
