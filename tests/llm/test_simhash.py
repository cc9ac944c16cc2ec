import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, create_small_df
from hemarisk.llm import jobs, simhash
from hemarisk.llm.simhash import SimHashJoin, grid_embedding, find_hamming_pairs
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    read_table_rows,
    split_on_whitespace,
)


def reference_fingerprint(text):
    tokens = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    majority = ("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
    return int("0" + "".join(majority), 2)


def brute_force_clusters(texts):
    """Map doc ID to (hex fingerprint, min ID in component, min ID with that fingerprint, degree)."""
    ids = np.array(list(texts))
    fingerprints = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    distances = np.bitwise_count(fingerprints ^ fingerprints[:, None])
    component_ids = ids
    while (
        (min_ids := np.where(distances <= 2, component_ids, ids.max()).min(1))
        != component_ids
    ).any():
        component_ids = min_ids
    class_ids = np.where(distances == 0, ids, ids.max()).min(axis=1)
    hex_fingerprints = [f"{value:016x}" for value in fingerprints]
    n_links = (distances <= 2).sum(axis=1) - 1
    return dict(zip(ids, zip(hex_fingerprints, component_ids, class_ids, n_links)))


def result(components_df):
    return {
        doc_id: tuple(row[1:])
        for doc_id, row in collect_by_doc_id(components_df).items()
    }


def test_job_matches_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir)}
    )
    assert result(jobs.simhash_components(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "max_distance, visitors", [(0, 64), (1, 64), (2, 64), (2, 3), (3, 64)]
)
def test_finds_all_hamming_pairs_at_every_grid_level(
    spark, monkeypatch, max_distance, visitors
):
    monkeypatch.setattr(simhash, "CELL_VISITORS", visitors)
    rng, fingerprints = Random(0), set()
    for center in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        bit_flips = (
            [*rng.sample([0, 1, 2, 3, 31, 32, 60, 61, 62, 63], 3)] for _ in range(40)
        )
        fingerprints |= {
            center ^ sum(1 << bit for bit in bits[: rng.randint(0, 3)])
            for bits in bit_flips
        }
    # These fingerprints all map to the same cell of the coarsest grid.
    fingerprints |= {
        sum(1 << (4 * i + rng.randrange(4)) for i in range(4)) for _ in range(150)
    }
    signed_fingerprints = sorted(
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = materialize(
        create_small_df(spark, zip(signed_fingerprints), "fingerprint bigint")
    )
    expected = [
        (high, low)
        for low, high in combinations(signed_fingerprints, 2)
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(
        map(tuple, find_hamming_pairs(fingerprints_df, max_distance).collect())
    ) == sorted(expected)


def test_grid_embedding_encodes_bit_count_per_segment(spark):
    fingerprint = F.lit(0xF731_0000_8421_5AFF - 2**64)
    embeddings = (
        simhash.as_hex(grid_embedding(fingerprint, bits))
        for bits in simhash.SEGMENT_BITS
    )
    expected = ("4321000011112244", "a6210000441155aa", "f731000084215aff")
    assert tuple(spark.range(1).select(*embeddings).first()) == expected


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    join = SimHashJoin(docs)
    rows = join.components().collect()
    assert len(rows) == docs.count()
    assert sorted(tuple(row) for row in rows if not row.fingerprint) == [
        (doc_id, 0, 0, 0, 2) for doc_id in range(3)
    ]
    assert sorted(row.n_links for row in rows if row.doc_id == 20) == [0, 1, 1]
    assert [row.component_id for row in rows if row.doc_id is None] == [None, None]
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == sorted(
        map(str, [0, 3, 4, 5, 6, 20, 20, None, None])
    )


def test_handles_empty_input(spark):
    join = SimHashJoin(create_documents_df(spark, []))
    assert join.components().isEmpty() and join.deduplicated().isEmpty()
