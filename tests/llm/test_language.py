import math
from zlib import crc32

import numpy as np
import pytest

from hemarisk.llm import jobs, language
from hemarisk.llm.language import LanguageModel, presence
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    prose,
    read_table_rows,
)

# Three synthetic languages; the first two use the same letters in a different order.
SYLLABLES = {"aa": "ka lo mi ne pu", "bb": "ko li me nu pa", "cc": "ща жу ри до фе"}


def predicted(model, docs):
    return [row[0] for row in docs.select(model.predict("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    langs = list(SYLLABLES) * 40
    texts = [prose(40, seed, SYLLABLES[lang]) for seed, lang in enumerate(langs)]
    docs = create_documents_df(
        spark, [*texts, None, "", "x"], langs=[*langs, "aa", "aa", None]
    )
    return LanguageModel.fit(docs)


def test_kernel_is_cosine_similarity_of_ngram_sets():
    texts = ["the cat sat", "a cat", "", "漢字 the"]
    ngrams = [
        {f" {text} "[i : i + n] for n in range(1, 5) for i in range(len(text) + 3 - n)}
        for text in texts
    ]
    _, vectors = presence(texts)
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngrams] for a in ngrams
    ]
    np.testing.assert_allclose(vectors @ vectors.T, expected, atol=1e-6)


def test_scores_match_kernel_ridge_regression_on_landmarks(spark, monkeypatch):
    langs = list(SYLLABLES) * 5
    texts = [prose(12, seed, SYLLABLES[lang]) for seed, lang in enumerate(langs * 2)]
    train_texts = texts[:15]
    test_texts = texts[15:]
    landmarks = texts[:7]
    monkeypatch.setattr(language, "_choose_landmarks", lambda *_: landmarks)
    fitted = LanguageModel.fit(
        create_documents_df(spark, train_texts, langs=langs), ridge=0.5
    )

    def kernel(passages):
        vectors = presence([*passages, *landmarks])[1].astype(float)
        return vectors[: len(passages)] @ vectors[len(passages) :].T

    pairs = [
        (p, lang)
        for t, lang in zip(train_texts, langs)
        for p in language._training_passages(t)
    ]
    inputs = kernel([passage for passage, _ in pairs])
    targets = [[lang == name for name in SYLLABLES] for _, lang in pairs]
    penalty = 0.5 * (kernel(landmarks) + 1e-3 * np.eye(7))
    scores = kernel(test_texts) @ np.linalg.solve(
        inputs.T @ inputs + penalty, inputs.T @ targets
    )
    predictions = predicted(fitted, create_documents_df(spark, test_texts))
    assert [row.lang for row in predictions] == [
        langs[best] for best in scores.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        [row.score for row in predictions], scores.max(axis=1), atol=1e-5
    )
    tied_model = LanguageModel(["aa", "bb"], np.ones((len(fitted.weights), 2)))
    assert {
        row.lang
        for row in predicted(tied_model, create_documents_df(spark, test_texts))
    } == {"aa"}


def test_predicts_language_of_unseen_texts_across_their_full_length(spark, model):
    sizes = (5, 50, 5000)
    texts = [
        prose(n, 1000 + n, SYLLABLES[lang]).upper() for lang in SYLLABLES for n in sizes
    ]
    mixed_text = (
        f"{prose(3000, 0, SYLLABLES['aa'])} {prose(60_000, 0, SYLLABLES['bb'])}"
    )
    predictions = predicted(model, create_documents_df(spark, [*texts, mixed_text]))
    assert [row.lang for row in predictions] == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 3 + [
        "bb"
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predicted(
        model, create_edge_case_documents(spark).replace("one", "12 - 3!", "text")
    )
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[7] == predictions[8]
    assert all(row.lang in SYLLABLES and 0 <= row.score <= 1 for row in predictions[4:])
    assert predicted(model, create_documents_df(spark, [])) == []


def test_fit_handles_empty_and_single_language_input(spark):
    docs = create_documents_df(spark, ["some text"])
    assert predicted(LanguageModel.fit(docs.limit(0)), docs) == [("und", 0.0)]
    assert (
        predicted(LanguageModel.fit(create_edge_case_documents(spark)), docs)[0].lang
        == "en"
    )


def test_job_is_accurate_and_ignores_held_out_labels(spark, corpus_dir, tmp_path):
    docs = read_table_rows(corpus_dir)
    held_out = [crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    langs = [
        "leak" if is_held_out else doc["lang"]
        for doc, is_held_out in zip(docs, held_out)
    ]
    relabeled_df = create_documents_df(
        spark, [doc["text"] for doc in docs], langs=langs
    )
    relabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_doc_id(jobs.language_predictions(spark, str(tmp_path)))
    assert [rows[doc["doc_id"]].held_out for doc in docs] == held_out
    is_correct = [rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in docs]
    assert np.mean(is_correct, where=held_out) > 0.98
