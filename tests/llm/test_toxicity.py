from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from hemarisk.cluster import create_small_df
from hemarisk.llm import jobs, toxicity
from hemarisk.llm.toxicity import Dictionaries, ToxicityModel
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    prose,
    read_table_rows,
)

# Synthetic insults.
INSULTS = ["grobnak", "snarfle", "dunderclod"]


def insulting(n_words, seed):
    rng = Random(seed)
    tokens = prose(n_words, seed).split()
    for index in rng.sample(range(n_words), 2 + n_words // 50):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def scores(model, docs):
    return [row[0] for row in docs.select(model.score("text")).collect()]


TOXIC_LABELS = [int(i % 5 == 0) for i in range(300)]
TEXTS = [
    (insulting if is_toxic else prose)(20 + i, i)
    for i, is_toxic in enumerate(TOXIC_LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    conflicting_labels = [(i, 0) for i in range(0, 300, 5)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 1),
        (300, 0),
        (999, 1),
        *conflicting_labels,
    ]
    docs = create_documents_df(spark, [*TEXTS, None])
    return ToxicityModel.fit(
        docs, create_labels_df(spark, [*enumerate(TOXIC_LABELS), *edge_case_labels])
    )


def test_each_dictionary_contains_only_segments_from_its_class(model):
    for label, segments in (
        (1, model.dictionaries.toxic),
        (0, model.dictionaries.ordinary),
    ):
        class_corpus = "".join(
            f" {text} "
            for text, is_toxic in zip(TEXTS, TOXIC_LABELS)
            if is_toxic == label
        ).encode()
        assert all(segment in class_corpus for segment in segments)
    assert {f" {word} ".encode() for word in INSULTS} <= set(model.dictionaries.toxic)


def test_only_toxic_words_compress_better_with_toxic_dictionary():
    dictionaries = Dictionaries([b" grobnak "], [b" grob"])
    suffixes = ["", "grob", "halfgrobnak", "GROBNAK!"]
    texts = [f"{prose(n, n)} {suffix}" for n in range(30, 50) for suffix in suffixes]
    savings, text_offsets = dictionaries.savings(pa.array(texts))
    max_savings = np.maximum.reduceat(savings, text_offsets[:-1]).reshape(
        -1, len(suffixes)
    )
    assert (max_savings[:, :2] == 0).all() and (max_savings[:, 2:] > 0).all()


def test_scores_match_sliding_window_compression_of_normalized_text(spark, model):
    texts = [insulting(300, 7).title(), prose(200, 8) + "!", "", "Ünë"]
    expected = []
    toxic_compressor, benign_compressor = map(
        toxicity.compressor, model.dictionaries.contents()
    )
    for text in texts:
        data = f" {text.lower().replace('!', ' ')} ".encode()
        windows = [
            data[i : i + 60] + toxicity.TAIL_PADDING
            for i in range(0, max(len(data) - 24, 1), 36)
        ]
        savings = [
            len(benign_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ]
        counts = [
            len(savings),
            *(
                sum(n >= threshold for n in savings)
                for threshold in toxicity.THRESHOLDS
            ),
        ]
        expected.append(1 / (1 + np.exp(-model.weights @ [1, *np.log1p(counts)])))
    assert scores(model, create_documents_df(spark, texts)) == pytest.approx(expected)


@pytest.mark.parametrize("space", [" ", ""], ids=["spaced", "unspaced"])
def test_detects_toxic_phrases_made_of_benign_words(spark, space):
    # Synthetic toxic phrases whose words are all common in the benign texts too.
    common_words = "you go away we nobody wants here home your face shut door like see the today".split()
    spelling_by_word = dict(
        zip(
            common_words,
            common_words if space else "你去走我谁要这家的脸闭门像看那今",
            strict=True,
        )
    )
    toxic_phrases = ["nobody wants you here", "shut your face today"]

    def generate_text(seed):
        tokens = Random(seed).choices(common_words, k=40)
        if seed % 4 == 0:
            tokens[seed % 40 : seed % 40] = toxic_phrases[seed // 4 % 2].split()
        return space.join(map(spelling_by_word.get, tokens))

    docs = create_documents_df(spark, list(map(generate_text, range(600))))
    fitted = ToxicityModel.fit(
        docs, create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    )
    flagged = np.array(scores(fitted, docs))[400:].reshape(-1, 4) >= 0.5
    assert flagged[:, 0].sum() >= 40 and flagged[:, 1:].sum() <= 9


def test_classifies_unseen_texts_across_their_full_length(spark, model):
    sizes = (10, 100, 1000)
    benign_texts = [prose(n, 1000 + n) for n in (*sizes, 50_000)]
    toxic_texts = [
        *(insulting(n, 1000 + n) for n in sizes),
        f"{benign_texts[-1]} {insulting(100, 0)}",
    ]
    actual = scores(model, create_documents_df(spark, benign_texts + toxic_texts))
    assert [score >= 0.5 for score in actual] == [False] * 4 + [True] * 4


def test_edge_case_rows_score_low(spark, model):
    actual = scores(model, create_edge_case_documents(spark))
    assert all(0 <= score < 0.5 for score in actual)
    assert actual[0] == actual[1] and actual[7] == actual[8]
    assert scores(model, create_documents_df(spark, [])) == []


@pytest.mark.parametrize(
    "rows", [[], [(20, 0)], [(20, 0), (3, 1), (4, 0)], [(98, 0), (99, 1), (97, 0)]]
)
def test_too_few_labels_still_give_low_scores(spark, rows):
    docs = create_edge_case_documents(spark)
    model = ToxicityModel.fit(docs, create_labels_df(spark, rows))
    assert all(0 <= score < 0.5 for score in scores(model, docs))


def test_job_detects_held_out_toxic_documents(spark, corpus_dir, tmp_path):
    rows = collect_by_doc_id(jobs.toxicity_scores(spark, corpus_dir))
    assert all(
        row.held_out == (crc32(str(i).encode()) % 5 == 0) for i, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_table_rows(corpus_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(is_toxic, row.predicted) for is_toxic, row in labeled_rows if row.held_out]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) > 0.75

    flipped_labels = [
        (row.doc_id, is_toxic ^ row.held_out) for is_toxic, row in labeled_rows
    ]
    create_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert collect_by_doc_id(jobs.toxicity_scores(spark, str(tmp_path))) == rows
