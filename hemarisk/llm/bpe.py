"""Byte-level BPE encoding and decoding of text columns, using a token rank file."""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hemarisk.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    prepare_workers,
    expand_ranges,
    iter_text_slices,
)
from hemarisk.llm.merges import NO_RANK, BytePairMerger
from hemarisk.llm.pieces import PreTokenizer
from hemarisk.sources import files

# Pre-tokenization pattern: contractions and runs of letters, digits, symbols or whitespace.
# Merges never cross the boundaries of the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within each slice of this many bytes, so each is merged once per slice.
SLICE_BYTES = 5 << 20

MAX_TOKENS = 1 << 21


class _Codec:
    """Executor-side encoder and decoder for Arrow batches of texts and token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self.splitter = PreTokenizer(pattern)
        self.merger = BytePairMerger(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        text_pieces = [
            pa.array(pieces, pa.binary()) for pieces in self.splitter.split(texts)
        ]
        pieces = (
            pa.chunked_array(text_pieces, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids, bounds = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        sizes = np.diff(bounds)[piece_indices]
        offsets = sizes_to_offsets(sizes)[sizes_to_offsets(list(map(len, text_pieces)))]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[expand_ranges(bounds[piece_indices], sizes)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each piece's offsets into it."""
        data, bounds = flatten_to_bytes(pieces)
        starts, sizes = bounds[:-1], np.diff(bounds)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        token_ids = np.full(len(data), NO_RANK, np.int32)
        token_ids[starts[sizes > 0]] = vocab_ids[sizes > 0]
        depths = np.where(
            (vocab_ids == NO_RANK) & (sizes > 1), np.frexp(sizes - 1)[1], 0
        )
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            positions = expand_ranges(starts[piece_indices], sizes[piece_indices])
            valid_mask = np.arange(1 << depth) < sizes[piece_indices, None]
            padded_ids = np.full(valid_mask.shape, NO_RANK)
            padded_ids[valid_mask] = self.byte_ids[data[positions]]
            token_ids[positions] = self.merger.merge(padded_ids)[valid_mask]
        has_token = token_ids != NO_RANK
        return token_ids[has_token], sizes_to_offsets(has_token)[bounds]

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


class BytePairTokenizer:
    """BPE column functions for a token-to-rank vocabulary, without special tokens.

    Encoding and decoding run row by row without a shuffle. Other columns and duplicate rows are
    unaffected, and empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )
        prepare_workers(spark)
        self._codec = spark.sparkContext.broadcast(_Codec(ranks, pattern))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, files.read_bytes(spark, path).splitlines())
        )
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, returning an empty array for null or empty text.

        A piece found in the vocabulary becomes a single token. Otherwise the lowest-ranked pair
        merges first, with ties broken left to right. Even a single n-byte piece takes O(n log n).
        """
        codec = self._codec

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            chunks = iter_text_slices(texts, SLICE_BYTES)
            return pa.concat_arrays([codec.value.encode(chunk) for _, chunk in chunks])

        # Mark as nondeterministic so Spark does not inline it into every UDF that reads the ids.
        return bpe_encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if the array is null or has an unknown id."""
        codec = self._codec

        @F.arrow_udf("binary")
        def bpe_decode(ids: pa.Array) -> pa.Array:
            return codec.value.decode(ids)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of `ids` and `decoded`."""
        codec = self._codec

        @F.arrow_udf("ids array<int>, decoded binary")
        def bpe_encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = (
                codec.value.encode(chunk)
                for _, chunk in iter_text_slices(texts, SLICE_BYTES)
            )
            results = (
                {"ids": ids, "decoded": codec.value.decode(ids)} for ids in encoded
            )
            return pa.concat_arrays(
                [pa.record_batch(chunk).to_struct_array() for chunk in results]
            )

        return bpe_encode_and_decode(text)
