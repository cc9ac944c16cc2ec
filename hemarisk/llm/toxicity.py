"""Toxicity classifier based on compression distance, using two Zstandard dictionaries.

One dictionary holds segments of toxic texts and the other segments of non-toxic texts; see
`segments` for how they are selected. Each sliding window of a text is compressed with both. A
logistic regression model, calibrated on texts held out from dictionary training, converts the
number of windows that meet each byte-savings threshold into a score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize
from hemarisk.llm.batches import prepare_workers, iter_text_slices, sliding_windows
from hemarisk.llm.samples import sample_by_label, sample_task_count
from hemarisk.llm.segments import (
    FILLER,
    MIN_BYTES,
    N_FOLDS,
    choose_segments,
    normalize_bytes,
)

# Keep windows short so that random differences between the dictionaries do not mask a toxic word.
WINDOW_BYTES = 60
OVERLAP_BYTES = 24

# A window counts toward a threshold if the toxic dictionary saves at least that many bytes.
THRESHOLDS = (1, 2, 3, 5)

# Calibration data is augmented by padding each text with this many non-toxic texts, keeping its
# label, so that a long surrounding text does not dilute the score of a toxic passage.
PADDING_TEXTS = 5

_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": MIN_BYTES,
    "search_log": 6,
}

# Zstandard only compresses a block if that saves several bytes, which this padding guarantees.
TAIL_PADDING = bytes(32)


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    table_log = max(len(content).bit_length(), 14)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            **_ZSTD_PARAMETERS,
            window_log=14,
            hash_log=table_log + 1,
            chain_log=table_log,
        ),
    )


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionary segments for the toxic and non-toxic (`ordinary`) classes."""

    toxic: Sequence[bytes]
    ordinary: Sequence[bytes]

    def contents(self) -> list[bytes]:
        """Return both dictionaries, padded so that offsets take the same number of bits in each."""
        joined = [FILLER.join(segments) for segments in (self.toxic, self.ordinary)]
        size = max(WINDOW_BYTES, *map(len, joined))
        return [
            text.rjust(size, FILLER) + FILLER * (2 << size.bit_length())
            for text in joined
        ]

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and each text's window offsets."""
        data, byte_offsets = normalize_bytes(texts)
        starts, sizes, window_offsets = sliding_windows(
            byte_offsets, WINDOW_BYTES, OVERLAP_BYTES
        )
        data, spans = data.tobytes(), zip(
            starts.tolist(), (starts + sizes).tolist(), strict=True
        )
        windows = [data[start:stop] + TAIL_PADDING for start, stop in spans]
        toxic_sizes, non_toxic_sizes = (
            np.fromiter(
                map(len, map(compressor(content).compress, windows)),
                np.int64,
                len(windows),
            )
            for content in self.contents()
        )
        return non_toxic_sizes - toxic_sizes, window_offsets

    def window_counts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total window count, followed by the count that meets each threshold."""
        counts = []
        for _, batch in iter_text_slices(texts):
            savings, offsets = self.savings(batch)
            n_hits = np.add.reduceat(
                savings[:, None] >= THRESHOLDS, offsets[:-1], dtype=np.int64
            )
            counts.append(np.c_[np.diff(offsets), n_hits])
        return np.concatenate(counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _design_matrix(counts: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(counts)), np.log1p(counts)]


def _calibrate(
    counts: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit ridge logistic regression weights on window counts, adjusted for the class prior."""
    if not 0 < is_toxic.sum() < len(is_toxic):
        return np.r_[3.0 if is_toxic.any() else -3.0, np.zeros(counts.shape[1])]
    order = np.lexsort([is_toxic, *counts.T])
    counts, is_toxic = counts[order], is_toxic[order]
    padding = np.random.default_rng(0).choice(
        counts[~is_toxic], (PADDING_TEXTS, len(counts))
    )
    inputs = _design_matrix(np.r_[counts, counts + padding.sum(axis=0)])
    is_toxic = np.tile(is_toxic, 2)

    weights = np.zeros(inputs.shape[1])
    ridge = np.r_[0.01, np.ones(counts.shape[1])]
    # A fixed upper bound on the Hessian prevents overshooting, even if the classes are separable.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.diag(ridge))
    for _ in range(1000):
        weights += inv_hessian @ (
            inputs.T @ (is_toxic - _sigmoid(inputs @ weights)) - ridge * weights
        )
    weights[0] += math.log(
        toxic_prior / (1 - toxic_prior) * (~is_toxic).sum() / is_toxic.sum()
    )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic weights that map window counts to a probability."""

    dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        per_label: int = 3000,
        dictionary_bytes: int = 128 << 10,
    ) -> ToxicityModel:
        """Train on at most `per_label` documents per class, joined to `labels` on `doc_id`.

        Labels are sampled before the full texts are joined, to avoid shuffling the corpus. An id
        is toxic if any of its labels is nonzero. Null ids, labels and texts are dropped, and texts
        are deduplicated. If a class is missing, as with empty tables, every text scores low
        unless all labels are toxic.
        """
        prepare_workers(docs.sparkSession)
        doc_labels_df = labels.groupBy("doc_id").agg(
            F.max(F.col(label).cast("int") != 0).alias("toxic")
        )
        sampled_labels_df, class_counts = sample_by_label(
            doc_labels_df, F.col("toxic"), "doc_id", per_label
        )
        texts_df = docs.select("doc_id", "text").dropna()
        sample_df = materialize(
            texts_df.join(
                broadcast_if_small(sampled_labels_df, 2 * per_label), "doc_id"
            )
            .select(
                "label",
                "text",
                F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)).alias("fold"),
            )
            .distinct()
            .repartition(sample_task_count(docs.sparkSession))
        )
        train_folds = [
            [k for k in range(N_FOLDS) if k != held_out]
            for held_out in range(N_FOLDS + 1)
        ]
        segments_by_split = choose_segments(sample_df, train_folds, dictionary_bytes)
        *fold_dicts, final_dicts = (
            Dictionaries(*segments) for segments in segments_by_split
        )

        @F.arrow_udf("array<bigint>")
        def count_held_out_windows(texts: pa.Array, fold: pa.Array) -> pa.Array:
            counts = np.empty((len(texts), 1 + len(THRESHOLDS)), np.int64)
            for held_out in fold.unique().to_pylist():
                in_fold = fold.to_numpy() == held_out
                counts[in_fold] = fold_dicts[held_out].window_counts(
                    texts.filter(in_fold)
                )
            return pa.array(counts.tolist(), pa.list_(pa.int64()))

        held_out_rows = sample_df.select(
            count_held_out_windows("text", "fold").alias("counts"), "label"
        ).collect()
        weights = _calibrate(
            np.array([row.counts for row in held_out_rows]).reshape(
                -1, 1 + len(THRESHOLDS)
            ),
            np.array([row.label for row in held_out_rows], bool),
            class_counts.get(True, 0) / max(1, sum(class_counts.values())),
        )
        return cls(final_dicts, weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, computed over all of its windows.

        Null texts are scored as empty. Identical texts get the same score, regardless of other
        columns.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            inputs = _design_matrix(self.dictionaries.window_counts(texts))
            return pa.array(_sigmoid((inputs * self.weights).sum(axis=1)))

        return toxicity(text)
