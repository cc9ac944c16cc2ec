import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hemarisk.llm import jobs
from hemarisk.llm.batches import IS_TERM_SEPARATOR, word_hashes
from hemarisk.llm.fingerprints import LEXICON_FRACTIONS, Lexicon, fingerprint_similarity
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    read_table_rows,
)

TEXTS = [prose(150, seed) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(
        create_documents_df(spark, TEXTS), min_idf=1.5, max_idf=math.log(101)
    )


def compute_fingerprints(spark, lexicon, texts):
    rows = collect_by_doc_id(
        lexicon.with_fingerprints(create_documents_df(spark, texts))
    )
    return [rows[i].fingerprint for i in range(len(texts))]


def get_terms_in_frequency_band():
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    return {term: n for term, n in doc_freqs.items() if 2 <= n <= 200 / math.exp(1.5)}


def test_lexicon_contains_terms_in_document_frequency_band(lexicon):
    assert Counter(row.n_uses for row in lexicon.terms.collect()) == Counter(
        get_terms_in_frequency_band().values()
    )


def reference_fingerprint(text, lexicon_terms):
    terms = sorted(set(text.split()))
    hashes = dict(
        zip(
            terms,
            word_hashes(pa.array(terms), IS_TERM_SEPARATOR)[0].view("i8").tolist(),
        )
    )
    multipliers = (
        np.random.SeedSequence(0)
        .generate_state(len(LEXICON_FRACTIONS), np.uint64)
        .tolist()
    )
    subsets = [
        [
            h
            for term, h in hashes.items()
            if term in lexicon_terms and h * (m | 1) % 2**64 <= fraction * 2**64
        ]
        for m, fraction in zip(multipliers, LEXICON_FRACTIONS)
    ]
    sorted_subsets = [np.sort(subset) for subset in [*subsets, list(hashes.values())]]
    digests = [
        xxhash.xxh3_64_intdigest(subset) if len(subset) else 0
        for subset in sorted_subsets
    ]
    return np.array(digests, "u8").view("i8").tolist()


def test_short_and_long_texts_use_same_lexicon_subsets(spark, lexicon):
    lexicon_terms = get_terms_in_frequency_band()
    texts = [
        *TEXTS[:5],
        *(f"{word} {min(lexicon_terms)}" for word in ("the", "of")),
        "the of",
        "unheardof",
    ]
    actual = compute_fingerprints(spark, lexicon, texts)
    assert actual == [reference_fingerprint(text, lexicon_terms) for text in texts]
    assert actual[5][:-1] == actual[6][:-1] and len(set(map(tuple, actual))) == len(
        texts
    )
    n_signatures = np.count_nonzero(actual[5])
    similarity = fingerprint_similarity(
        *(F.lit(actual[i]).cast("array<bigint>") for i in (5, 6))
    )
    assert spark.range(1).select(similarity).first()[0] == pytest.approx(
        1 - 1 / n_signatures
    )


def test_lexicon_signatures_ignore_order_case_duplicates_and_out_of_vocabulary_terms(
    spark, lexicon
):
    text = TEXTS[0]
    extra_term = min(get_terms_in_frequency_band().keys() - set(TEXTS[0].split()))
    variants = [
        ", ".join(sorted(text.upper().split())),
        f"the unheardof {text} " * 1000,
    ]
    original, *others, changed = compute_fingerprints(
        spark, lexicon, [text, *variants, f"{variants[1]} {extra_term}"]
    )
    assert (
        others[0] == original
        and others[1][:-1] == original[:-1]
        and others[1][-1] != original[-1]
    )
    assert (
        changed[0] != original[0]
        and sum(map(int.__eq__, original, changed)) > len(original) / 2
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    def compute_mean_similarity(n_replaced):
        replacement_words = F.split(
            F.element_at(F.lit(TEXTS[::-1]), F.expr("int(doc_id) + 1")), " "
        )
        remaining_words = F.slice(F.split("text", " "), n_replaced + 1, 150)
        mixed_words = F.concat(
            F.slice(replacement_words, 1, n_replaced), remaining_words
        )
        docs = create_documents_df(spark, TEXTS[:50]).withColumn(
            "mixed", F.array_join(mixed_words, " ")
        )
        docs = lexicon.with_fingerprints(
            lexicon.with_fingerprints(docs), "mixed", "changed"
        )
        return docs.agg(
            F.avg(fingerprint_similarity("fingerprint", "changed"))
        ).first()[0]

    none_replaced, few_replaced, half_replaced, all_replaced = map(
        compute_mean_similarity, (0, 3, 75, 150)
    )
    assert none_replaced == 1 > few_replaced > 0.5 > half_replaced > 3 * all_replaced


def test_lexicon_from_empty_corpus_still_distinguishes_texts(spark):
    empty_lexicon = Lexicon.fit(create_documents_df(spark, []))
    assert compute_fingerprints(spark, empty_lexicon, []) == []
    assert (
        len(
            set(
                map(
                    tuple,
                    compute_fingerprints(spark, empty_lexicon, ["a b", "b a", "c"]),
                )
            )
        )
        == 2
    )


def test_job_gives_duplicates_equal_fingerprints_with_few_collisions(spark, corpus_dir):
    rows = collect_by_doc_id(jobs.document_fingerprints(spark, corpus_dir))
    docs = read_table_rows(corpus_dir)
    pairs = {(doc["text"], tuple(rows[doc["doc_id"]].fingerprint)) for doc in docs}
    texts, fingerprints = map(set, zip(*pairs))
    assert len(pairs) == len(texts) >= len(fingerprints) > 0.98 * len(texts)
