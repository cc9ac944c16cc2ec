import base64
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hemarisk.cluster import create_small_df
from hemarisk.llm import jobs
from hemarisk.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from hemarisk.llm.merges import MIN_VECTORIZED_BATCH, NO_RANK, BytePairMerger
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    get_physical_plan,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


def reference_bpe_encode(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while ranks.keys() & (pairs := [a + b for a, b in pairwise(parts)]):
        _, i = min((ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=32),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, piece):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    padded_row = [ranks[char.encode()] for char in piece] + [NO_RANK] * (
        32 - len(piece)
    )
    for n_rows in (1, MIN_VECTORIZED_BATCH):
        for merged in BytePairMerger(ranks).merge(np.array([padded_row] * n_rows)):
            assert merged[merged != NO_RANK].tolist() == reference_bpe_encode(
                piece.encode(), ranks
            )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, library
):
    rng = Random(0)
    alphabet = "ab 's 12\n\t\r\xa0\x1c\x85é漢́²_!\U0001f600"
    random_texts = ["".join(rng.choices(alphabet, k=n)) for n in range(200)]
    code_point_text = " ".join(map(chr, range(0x800)))
    long_texts = [
        "a" * 100_000,
        " " * 30_000 + "x",
        "".join(rng.choices("etaoin", k=50_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        code_point_text,
        "<|endoftext|>",
    ]
    encoded = create_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    for row in encoded.withColumn("decoded", tokenizer.decode("ids")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_tokenization_matches_tiktoken_for_all_code_points(spark, tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(f"{chr(cp)}'s{chr(cp)}1" for cp in code_points[i::64])
        for i in range(64)
    ]
    encoded = (
        create_documents_df(spark, texts).select(tokenizer.encode("text")).toArrow()[0]
    )
    for text, ids in zip(texts, encoded, strict=True):
        assert np.array_equal(ids.values, library.encode_ordinary(text))


def test_encode_preserves_edge_case_rows_and_handles_empty_input(spark, tokenizer):
    docs = create_edge_case_documents(spark)
    for df in (docs, docs.where("text IS NULL"), docs.limit(0)):
        encoded = df.withColumn("ids", tokenizer.encode("text")).collect()
        assert [row[:-1] for row in encoded] == df.collect()


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [-1], [10**6], [None], [0, 1]]
    df = create_small_df(spark, zip(id_lists), "ids array<int>")
    decoded = [row[0] for row in df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [None, b"", None, None, None, b'!"']


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer(spark, {b"a": 0})


def test_job_encodes_once_and_matches_tiktoken(spark, corpus_dir, library):
    result = jobs.token_round_trip(spark, corpus_dir)
    assert get_physical_plan(result).count("bpe_encode") == 1
    rows = collect_by_doc_id(result)
    for doc in read_table_rows(corpus_dir):
        ids = library.encode_ordinary(doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert rows[doc["doc_id"]] == (doc["doc_id"], len(ids), *digests)
