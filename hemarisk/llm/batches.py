"""Helpers for processing Arrow text batches within a task, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hemarisk.cluster import ship_package

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
IS_TERM_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and set the Arrow batch byte limit if it is unset."""
    ship_package(spark)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, n_bytes: int | None = None
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about `n_bytes` each.

    Texts are never split across chunks, and nulls become empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // (n_bytes or SLICE_BYTES)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield slice(start, stop), texts[start:stop].fill_null("")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def pack_hash_lists(lists: Sequence[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit hashes as a column of type `array<bigint>`."""
    values = np.concatenate(lists).view(np.int64) if lists else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, lists))).astype(np.int32), values
    )


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow column of numeric lists to NumPy arrays; null lists become empty arrays."""
    values = pc.list_flatten(lists).to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def word_hashes(
    texts: pa.Array, separator_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and the offsets that delimit each text's hashes.

    `separator_mask` flags the byte values that separate words.
    """
    data, offsets = flatten_to_bytes(texts)
    in_word = np.pad(~separator_mask[data], 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    sizes = np.flatnonzero(in_word[:-1] & ~continues_word) - starts

    # Hash a word by summing its 8-byte blocks, each mixed with its distance from the word's end.
    n_blocks = (sizes + 7) // 8
    block_offsets = 8 * expand_ranges(np.zeros_like(starts), n_blocks)
    remaining = np.repeat(sizes, n_blocks) - block_offsets
    block_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    blocks = (
        block_view[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    blocks = mix64(mix64(blocks) + remaining.view(np.uint64) * HASH_MULTIPLIER)
    return np.add.reduceat(blocks, sizes_to_offsets(n_blocks)[:-1]), np.searchsorted(
        starts, offsets
    )


def sliding_windows(
    offsets: np.ndarray, width: int, overlap: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, sizes and per-text offsets of overlapping windows covering each text.

    Every text gets at least one window, even if it is empty.
    """
    stride = width - overlap
    counts = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
    starts = np.repeat(offsets[:-1], counts) + stride * expand_ranges(
        np.zeros_like(counts), counts
    )
    return (
        starts,
        np.minimum(width, np.repeat(offsets[1:], counts) - starts),
        sizes_to_offsets(counts),
    )
