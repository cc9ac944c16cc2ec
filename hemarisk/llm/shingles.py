"""Word shingle sets, and a global shingle ordering by ascending document frequency."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from hemarisk.llm.batches import (
    HASH_MULTIPLIER,
    IS_WHITESPACE,
    prepare_workers,
    expand_ranges,
    mix64,
    sorted_distinct,
    iter_text_slices,
    word_hashes,
)

# Shingles are counted in a fixed-size hash table, which is shuffled in stripes.
COUNTER_BITS = 22
N_STRIPES = 256

# The level given to counters that exceed the median by `POPULAR_DOCUMENTS` plus a noise margin.
MAX_COUNT = np.iinfo(np.uint16).max
POPULAR_DOCUMENTS = 1000


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, with A-Z lowercased.

    A shingle has `n_words` words. A shorter text is one shingle, and a text without words has none.
    """
    hashes, bounds = word_hashes(pc.ascii_lower(texts), IS_WHITESPACE)
    counts = np.diff(bounds)
    # Zero-pad after each text so that a short text still forms a complete shingle.
    starts = bounds[:-1] + n_words * np.arange(len(texts))
    padded = np.zeros(len(hashes) + n_words * (len(texts) + 1), np.uint64)
    padded[expand_ranges(starts, counts)] = hashes
    shingles = np.zeros(len(padded) - n_words, np.uint64)
    for offset in range(n_words):
        shingles = (shingles ^ (shingles >> np.uint64(32))) * HASH_MULTIPLIER + padded[
            offset : offset + len(shingles)
        ]
    shingles = mix64(shingles)
    stops = starts + np.maximum(counts - n_words + 1, np.minimum(counts, 1))
    return [
        sorted_distinct(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def _compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [
        zstandard.compress(counts.tobytes(), 1) for counts in stripes.values()
    ]
    return pa.record_batch(
        {
            "stripe": pa.array(stripes.keys(), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["stripe"]] += _decompress_counts(row["counts"])
    yield _compress_stripes(totals)


def compute_frequency_levels(docs: DataFrame, n_words: int) -> np.ndarray:
    """Return a level per counter that increases with the document frequency of its shingles.

    All documents are counted. Shingles that hash to the same counter share a level, so the order
    of rare shingles is approximate; a prefix filter stays exact under any order.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                np.add.at(
                    counts,
                    counter_index(np.concatenate(shingle_sets(texts, n_words))),
                    1,
                )
        yield _compress_stripes(
            {
                i: part
                for i, part in enumerate(np.split(counts, N_STRIPES))
                if part.any()
            }
        )

    prepare_workers(docs.sparkSession)
    schema = "stripe int, counts binary"
    partial_counts = docs.select("text").mapInArrow(count_shingles, schema)
    counts = np.zeros((N_STRIPES, (1 << COUNTER_BITS) // N_STRIPES), np.int64)
    for stripe, compressed in (
        partial_counts.repartition("stripe").mapInArrow(_sum_stripes, schema).collect()
    ):
        counts[stripe] = _decompress_counts(compressed)
    counts, median = counts.ravel(), np.median(counts)
    levels = np.searchsorted(sorted_distinct(counts)[:MAX_COUNT], counts).astype(
        np.uint16
    )
    levels[counts > median + 6 * np.sqrt(median) + POPULAR_DOCUMENTS] = MAX_COUNT
    return levels
