"""Language identification with string kernels (Ionescu, Popescu and Cahill 2014).

The blended presence kernel counts the character 1- to 4-grams that two passages share, normalized
so that a passage's self-similarity is 1. One-versus-rest kernel ridge regression is restricted to
a few hundred landmark passages (Nyström), so tasks only sum a landmark-sized system.

The kernel is an inner product of presence vectors, so the landmark vectors and their coefficients
can be premultiplied into one weight matrix. Scoring a batch of passages is then one matrix product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.llm.batches import sizes_to_offsets, prepare_workers, iter_text_slices
from hemarisk.llm.samples import sample_by_label

UNDETERMINED = "und"

MAX_NGRAM = 4
FEATURE_BITS = 16

# Texts are scored in passages of at most this length, which keeps presence vectors sparse.
PASSAGE_CHARS = 4096

# Also train on excerpts of these lengths from every text, so the model handles short texts.
EXCERPT_CHARS = (10, 40)

PASSAGES_PER_PRODUCT = 64

_LETTER = regex.compile(r"\p{L}")


def _split_passages(text: str) -> list[str]:
    """Lowercase the text, normalize its whitespace and split it into equal-length passages."""
    text = " ".join(text.lower().split())
    n_passages = max(1, -(-len(text) // PASSAGE_CHARS))
    offsets = [len(text) * i // n_passages for i in range(n_passages + 1)]
    return [text[offsets[i] : offsets[i + 1]] for i in range(n_passages)]


def _training_passages(text: str) -> list[str]:
    passages = _split_passages(text)
    first = passages[0]
    start = first.rfind(" ", 0, zlib.crc32(first.encode()) % (len(first) + 1)) + 1
    return passages + [
        first[start : start + n].rsplit(" ", 1)[0] for n in EXCERPT_CHARS
    ]


def presence(passages: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the active hashed n-gram features and a unit-norm presence vector per passage."""
    padded = [f" {passage} " + "\0" * (MAX_NGRAM - 1) for passage in passages]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    n_starts = len(codes) - MAX_NGRAM + 1
    hashes = np.zeros(n_starts, np.uint32)
    features = np.empty((MAX_NGRAM, n_starts), np.intp)
    for n in range(MAX_NGRAM):
        hashes = ((hashes ^ (hashes >> 15)) + codes[n : n + n_starts]) * np.uint32(
            0x9E3779B1
        )
        features[n] = hashes >> (32 - FEATURE_BITS)
        # Map n-grams that overlap the padding to feature 0, which is zeroed out below.
        features[n] *= (codes[:n_starts] != 0) & (codes[n : n + n_starts] != 0)

    active = np.zeros(1 << FEATURE_BITS, bool)
    active[features] = active[0] = True
    matrix = np.zeros((len(passages), active.sum()), np.float32)
    row_starts = np.repeat(
        np.arange(len(passages)) * matrix.shape[1], list(map(len, padded))
    )
    matrix.ravel()[(np.cumsum(active) - 1)[features] + row_starts[:n_starts]] = 1
    matrix[:, 0] = 0
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return np.flatnonzero(active), matrix


class _Landmarks:
    """Landmark presence vectors, with one column per landmark, limited to the active features."""

    def __init__(self, passages: Sequence[str]):
        features, matrix = presence(passages)
        self.vectors = np.vstack([matrix.T, np.zeros(len(passages), np.float32)])
        self.row_of = np.full(1 << FEATURE_BITS, len(features))
        self.row_of[features] = np.arange(len(features))

    def kernel(self, passages: Sequence[str]) -> np.ndarray:
        features, matrix = presence(passages)
        return (matrix @ self.vectors[self.row_of[features]]).astype(float)


def _choose_landmarks(sample: DataFrame, n_landmarks: int) -> list[str]:
    """Collect one passage or excerpt from each of `n_landmarks` random texts, cut on executors."""

    @F.arrow_udf("string")
    def sample_passage(texts: pa.Array, draws: pa.Array) -> pa.Array:
        choices = map(_training_passages, texts.to_pylist())
        return pa.array(
            [c[draw % len(c)] for c, draw in zip(choices, draws.to_pylist())]
        )

    selected = sample.orderBy(F.xxhash64("draw"), "label").limit(n_landmarks)
    return sorted(
        {row[0] for row in selected.select(sample_passage("text", "draw")).collect()}
    )


def _normal_equations(
    sample: DataFrame, landmarks: list[str], languages: list[str]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the kernel matrix between training passages and landmarks."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _Landmarks(landmarks)
        sums = np.zeros(shape)
        rows = (row for batch in batches for row in batch.to_pylist())
        examples = (
            (p, row["label"]) for row in rows for p in _training_passages(row["text"])
        )
        for minibatch in batched(examples, 4 * PASSAGES_PER_PRODUCT):
            passages, labels = zip(*minibatch, strict=True)
            kernel = basis.kernel(passages)
            sums += (
                kernel.T
                @ np.c_[kernel, np.equal.outer(np.array(labels, object), languages)]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.select("label", "text")
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose `weights` have a row per hashed n-gram, a column per language."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str = "lang",
        per_language: int = 2000,
        n_landmarks: int = 512,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Train on a sample of at most `per_language` texts of each language.

        Null labels and texts are skipped, and duplicate texts count once.
        """
        prepare_workers(examples.sparkSession)
        sample, totals = sample_by_label(
            examples, F.col(label_col), "text", per_language
        )
        landmarks = _choose_landmarks(sample, n_landmarks)
        languages = list(totals)
        if not landmarks:
            return cls([UNDETERMINED], np.zeros((1 << FEATURE_BITS, 1)))
        basis = _Landmarks(landmarks)
        gram, moments = np.hsplit(
            _normal_equations(sample, landmarks, languages), [len(landmarks)]
        )
        penalty = ridge * (basis.kernel(landmarks) + 1e-3 * np.eye(len(landmarks)))
        coefficients = np.linalg.solve(gram + penalty, moments)
        return cls(languages, (basis.vectors @ coefficients)[basis.row_of])

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, from 0 to 1.

        Scores are averaged over all passages of a long text, and ties go to the first language in
        code point order. Returns `und` with score 0 if the text is null or has no letters, or if
        the model had no training examples. Only the text column is read.
        """
        model = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = (chunk.to_pylist() for _, chunk in iter_text_slices(texts))
            return pa.concat_arrays(list(map(model.value._classify, chunks)))

        return identify_language(text)

    def _classify(self, texts: list[str]) -> pa.Array:
        split_texts = list(map(_split_passages, texts))
        batches = batched(
            (p for passages in split_texts for p in passages), PASSAGES_PER_PRODUCT
        )
        scores = np.vstack(
            [matrix @ self.weights[ids] for ids, matrix in map(presence, batches)]
        )
        offsets = sizes_to_offsets(list(map(len, split_texts)))
        # Round away floating-point noise: summation order depends on the other texts in the batch.
        scores = (
            np.add.reduceat(scores, offsets[:-1]) / np.diff(offsets)[:, None]
        ).round(9)
        has_letter = np.array([bool(_LETTER.search(text)) for text in texts])
        lang = np.where(
            has_letter, np.array(self.languages, object)[scores.argmax(1)], UNDETERMINED
        )
        score = np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), score], ["lang", "score"]
        )
