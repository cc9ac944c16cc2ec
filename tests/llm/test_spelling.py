from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemarisk.cluster import create_small_df
from hemarisk.llm import jobs, spelling
from hemarisk.llm.automata import Acceptor, OneEditComposition
from tests.llm.support import (
    create_edge_case_documents,
    create_documents_df,
    tokenize_lowercase,
    is_one_deletion_apart,
    reference_spelling_variants,
    read_table_rows,
    with_clashing_columns,
)

VOCABULARY_SCHEMA = "word string, n bigint"
WORD_SETS = st.sets(st.text("abé", max_size=5), max_size=40)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@given(WORD_SETS)
@settings(deadline=None)
def test_acceptor_has_one_state_per_suffix_set(words):
    acceptor = Acceptor()
    acceptor.add(words)
    prefixes = {""} | {word[:size] for word in words for size in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert len(acceptor.arcs) == len(suffix_sets)


@given(WORD_SETS)
@settings(deadline=None)
def test_composition_accepts_each_one_edit_pair_once(words):
    acceptor = Acceptor()
    initial_state = acceptor.add(words)
    pairs = combinations(sorted(words, key=lambda word: (len(word), word)), 2)
    expected = sorted(pair for pair in pairs if is_one_deletion_apart(*pair))
    assert (
        sorted(OneEditComposition(acceptor, initial_state, initial_state).pairs())
        == expected
    )


def test_job_matches_reference_implementation(spark, corpus_dir):
    counts = Counter(
        token
        for row in read_table_rows(corpus_dir)
        for token in tokenize_lowercase(row["text"])
    )
    expected = reference_spelling_variants(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert collect_sorted_rows(jobs.spelling_variants(spark, corpus_dir)) == expected


def test_group_variants_handles_chains_ties_long_words_and_invalid_rows(spark):
    long_word = "ab" * 20_000
    rows = [("colour", 600), ("colour", 400), ("color", 100), ("colo", 10), ("col", 1)]
    rows += [
        ("bat", 20),
        ("cat", 20),
        ("at", 2),
        ("hat", 3),
        (long_word, 30),
        (long_word[1:], 3),
    ]
    rows += [(None, 5), ("", 5), ("colours", None), ("rat", 0)]
    vocabulary = create_small_df(spark, rows, VOCABULARY_SCHEMA).selectExpr(
        "*", "1 AS form", "2 AS root"
    )
    assert collect_sorted_rows(spelling.group_variants(vocabulary)) == [
        (long_word, None, long_word, 30, 1, None),
        ("at", "bat", "bat", 2, 3, 20),
        (long_word[1:], long_word, long_word, 3, 1, 30),
        ("bat", None, "bat", 20, 3, None),
        ("cat", None, "cat", 20, 3, None),
        ("col", "colo", "colour", 1, 1, 10),
        ("colo", "color", "colour", 10, 2, 100),
        ("color", "colour", "colour", 100, 2, 1000),
        ("colour", None, "colour", 1000, 1, None),
        ("hat", None, "hat", 3, 3, None),
    ]
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(vocabulary, min_ratio=1)


def test_handles_edge_case_documents(spark):
    extra_docs = with_clashing_columns(
        create_documents_df(spark, ["ÉTÉRNEL Étérnel-ÉtÉrnel " * 30_000])
    )
    docs = create_edge_case_documents(spark).union(extra_docs)
    counts = Counter(
        token for row in docs.collect() for token in tokenize_lowercase(row.text)
    )
    variants_df = spelling.spelling_variants(docs, min_length=1, min_count=1)
    assert (
        collect_sorted_rows(variants_df) == reference_spelling_variants(counts)
        and counts["ÉtÉrnel"] == 60_000
    )


def test_handles_empty_input(spark):
    assert spelling.spelling_variants(create_documents_df(spark, [])).isEmpty()
