from collections import Counter

import pytest

import corpus_pipeline
from hemarisk.llm import jobs, quality
from hemarisk.sources.store import Store
from tests.llm.support import (
    create_edge_case_documents,
    create_documents_df,
    replace_words,
    prose,
)

COOKIE_BANNER = "Accept the cookies to go on"


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [prose(100 + i, i) for i in range(60)]
    mirrored_text = prose(80, 99)
    texts = [f"{COOKIE_BANNER}\n{text}" for text in clean_texts]
    texts += [
        clean_texts[0],
        replace_words(clean_texts[1], [50]),
        "spam " * 100,
        None,
        *[mirrored_text] * 6,
    ]
    docs = create_documents_df(
        spark, texts, [f"site{i % 6}" for i in range(len(texts))]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    store = Store(spark, tmp_path / "out")
    outputs = [store.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, cleaned, deduplicated, mixed = (output.collect() for output in outputs)
    assert {row.doc_id for row in filtered} == set(range(70)) - {62, 63}
    assert {row.doc_id for row in cleaned} == {*range(62), 64}
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert [row.text for row in sorted(deduplicated)] == [
        texts[0],
        *clean_texts[1:],
        mirrored_text,
    ]
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    n_words = [
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.03)
    text = jobs.load_tokenizer(spark).decode("token_ids").cast("string")
    decoded_df = encoded_df.select("doc_id", text)
    assert Counter(decoded_df.collect()) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    docs = create_edge_case_documents(spark)
    result = stage(spark, docs, "unused")
    assert result.collect()
    assert result.columns == docs.columns or stage is corpus_pipeline.encode_tokens
    assert stage(spark, docs.limit(0), "unused").collect() == []


def test_drops_docs_too_short_after_boilerplate_removal_and_preserves_long_text(spark):
    boilerplate = prose(60, 0)
    short_text = prose(30, 3)
    long_text = prose(150_000, 1)
    texts = [
        f"{boilerplate}\n{body}"
        for body in [prose(30, 2), short_text, "Read more", "", "OK", long_text]
    ]
    docs = create_documents_df(spark, texts, [f"site{i}" for i in range(len(texts))])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "unused")
    assert sorted(row[:2] for row in docs.collect()) == [
        (0, texts[0]),
        (1, short_text),
        (5, long_text),
    ]
    assert quality.filter_by_quality(docs).count() == 3
