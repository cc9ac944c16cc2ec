import re
from collections import Counter
from random import Random
from statistics import mean

import pytest

from hemarisk.llm import jobs
from hemarisk.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    get_physical_plan,
    prose,
    read_table_rows,
    split_on_whitespace,
)


def reference_quality_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({start + k for start in repeat_starts for k in range(5)}),
    }


def compute_quality_results(spark, texts, *args):
    rows = collect_by_doc_id(
        create_documents_df(spark, texts).withColumn(
            "found", assess_quality("text", *args)
        )
    )
    return [rows[i].found for i in range(len(texts))]


def test_counts_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = Random(0)
    repetitive_texts = ["".join(rng.choices("ab#  \n", k=n)) for n in range(0, 400, 7)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 5,
        "x " * 6,
        prose(100_000, 0) + " again" * 50_000,
    ]
    for text, result in zip(texts, compute_quality_results(spark, texts), strict=True):
        assert reference_quality_counts(text).items() <= result.counts.asDict().items()


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = prose(80, 1)
    lines = [prose(8, seed) for seed in range(10)]
    invalid_text_by_rule = {
        "too_short": prose(9, 1),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "word_length": " ".join(
            word * 4 if len(word) > 3 else word
            for word in split_on_whitespace(valid_text)
        ),
        "symbols": valid_text.replace("a ", "a### "),
        "few_letter_words": valid_text + "".join(f" {n}" for n in range(1000, 1060)),
        "capitals": re.sub(r"\w{4,}", lambda match: match[0].upper(), valid_text),
        "few_stop_words": re.sub(r"\b(the|of|and|to)\b", "zork", valid_text),
        "repeated_lines": "\n".join(
            [valid_text, *["Home", "More"] * 2, "More", "Home"]
        ),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    results = compute_quality_results(
        spark, [valid_text, *invalid_text_by_rule.values()]
    )
    assert [row.broken_rules for row in results] == [
        [],
        *([name] for name in invalid_text_by_rule),
    ]


def test_custom_rules_apply_with_inclusive_bounds(spark):
    rules = [
        QualityRule("dense", "n_symbols", "n_words", at_most=0.2),
        QualityRule("long", "n_words", at_most=5),
    ]
    results = compute_quality_results(
        spark, ["a b c d #", "a b c #", "a b c d e f", None], rules
    )
    assert [row.broken_rules for row in results] == [[], ["dense"], ["long"], []]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = create_edge_case_documents(spark)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {20: 3, None: 2}
    assert filter_by_quality(docs.limit(0)).count() == 0


def test_report_matches_reference_counts_and_agrees_with_labels(spark, corpus_dir):
    report = jobs.quality_report(spark, corpus_dir)
    assert not re.search("Python|Arrow|Generate|Aggregate", get_physical_plan(report))
    rows = collect_by_doc_id(report)
    for doc in read_table_rows(corpus_dir):
        row = rows[doc["doc_id"]]
        counts = reference_quality_counts(doc["text"])
        assert counts.items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    labels = read_table_rows(corpus_dir, "labels")
    agreement = mean(rows[label["doc_id"]].kept == label["quality"] for label in labels)
    assert agreement == pytest.approx(1, abs=0.05)
