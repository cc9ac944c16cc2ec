"""Selects the text segments for each class's compression dictionary.

Toxic text is mostly ordinary words, so both classes have nearly the same most frequent segments.
Selection is therefore contrastive. The toxic dictionary holds the words, word prefixes and phrases
that are typical of toxic text. The non-toxic dictionary holds hard negatives: substrings of
non-toxic text that the toxic dictionary would compress well, so superficial similarity does not
raise the score. Adding more non-toxic text would let a window's harmless words outweigh an insult.

Segments are counted as in a suffix array: the context at every word start is range-partitioned and
sorted, which makes equal prefixes adjacent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize_as_parquet
from hemarisk.llm.batches import IS_TERM_SEPARATOR, flatten_to_bytes, iter_text_slices
from hemarisk.llm.samples import sample_task_count

N_FOLDS = 3

# Zstandard's minimum match length, and the maximum segment length. A longer phrase is covered
# by several segments.
MIN_BYTES = 4
MAX_BYTES = 32

# A segment is typical if it is `MIN_LIFT` times more frequent in toxic text, with a log-likelihood
# ratio of at least `MIN_EVIDENCE` and `MIN_OCCURRENCES` occurrences across two or more folds.
MIN_LIFT = 20
MIN_EVIDENCE = 7.0
MIN_OCCURRENCES = 3

# A byte that never occurs in valid UTF-8.
FILLER = b"\xff"

_SPACE_BYTE = ord(" ")
_NORMALIZATION_TABLE = np.where(IS_TERM_SEPARATOR, _SPACE_BYTE, np.arange(256)).astype(
    np.uint8
)
# Every character of three or more bytes starts a word, which covers scripts without spaces.
_MIN_THREE_BYTE_LEAD = 0xE0


def normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, space-pad and `flatten_to_bytes` the texts; ASCII punctuation becomes spaces."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    data, bounds = flatten_to_bytes(padded)
    return _NORMALIZATION_TABLE[data], bounds


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bytes at each word start, with the leading space, zero-padded past the text end."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            data, bounds = normalize_bytes(texts)
            precedes_word = (data == _SPACE_BYTE) & (np.roll(data, -1) != _SPACE_BYTE)
            starts = np.flatnonzero(precedes_word | (data >= _MIN_THREE_BYTE_LEAD))
            text_idx = np.searchsorted(bounds, starts, side="right") - 1
            windows = np.lib.stride_tricks.sliding_window_view(
                np.pad(data, MAX_BYTES), MAX_BYTES
            )
            in_bounds = np.arange(MAX_BYTES) < (bounds[text_idx + 1] - starts)[:, None]
            contexts = (
                (windows[starts + MAX_BYTES] * in_bounds).view(f"S{MAX_BYTES}").ravel()
            )
            source_rows = batch[rows].select(["label", "fold"]).take(text_idx)
            yield source_rows.append_column("context", pa.array(contexts, pa.binary()))


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count prefix occurrences by label and fold; the empty segment holds the totals.

    Rare segments are dropped unless their run may continue in an adjacent batch.
    """

    def build_batch(segments: Sequence[bytes], counts: np.ndarray) -> pa.RecordBatch:
        count_cols = {f"n{group}": n for group, n in enumerate(counts.T)}
        return pa.record_batch(
            {"segment": pa.array(segments, pa.binary())} | count_cols
        )

    for batch in filter(len, batches):
        contexts = np.array(batch["context"].to_pylist(), f"S{MAX_BYTES}")
        matrix = contexts.view(np.uint8).reshape(-1, MAX_BYTES)
        common_prefix_len = np.logical_and.accumulate(
            matrix[1:] == matrix[:-1], axis=1
        ).sum(axis=1)
        group = (
            N_FOLDS * batch["label"].to_numpy(zero_copy_only=False)
            + batch["fold"].to_numpy()
        )
        one_hot = group[:, None] == np.arange(2 * N_FOLDS)
        cum_counts = np.cumulative_sum(one_hot, axis=0, include_initial=True)
        yield build_batch([b""], cum_counts[-1:])
        for size in range(MIN_BYTES + 1, MAX_BYTES + 1):
            bounds = np.r_[0, np.flatnonzero(common_prefix_len < size) + 1, len(matrix)]
            keep_mask = np.diff(bounds) >= MIN_OCCURRENCES
            keep_mask[[0, -1]] = True
            runs = np.flatnonzero(keep_mask & (matrix[bounds[:-1], size - 1] > 0))
            starts, stops = bounds[runs], bounds[runs + 1]
            yield build_batch(
                contexts[starts].astype(f"S{size}"),
                cum_counts[stops] - cum_counts[starts],
            )


def _typical(
    counts: DataFrame, totals: Sequence[int], folds: Sequence[int]
) -> DataFrame:
    """Return the segments typical of toxic text in `folds` with their counts, best score first."""
    groups = [[N_FOLDS * label + fold for fold in folds] for label in (True, False)]
    pos_cols, neg_cols = (
        [F.col(f"n{group}") for group in class_groups] for class_groups in groups
    )
    n_pos, n_neg = sum(pos_cols), sum(neg_cols)
    pos_total, neg_total = (
        max(1, sum(totals[group] for group in class_groups)) for class_groups in groups
    )

    def compute_llr_term(observed: Column, total: int) -> Column:
        expected = (n_pos + n_neg) * (total / (pos_total + neg_total))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    llr = compute_llr_term(n_pos, pos_total) + compute_llr_term(n_neg, neg_total)
    has_support = (n_pos >= MIN_OCCURRENCES) & (n_pos > F.greatest(*pos_cols))
    is_typical = (n_pos / pos_total >= MIN_LIFT * n_neg / neg_total) & (
        llr >= MIN_EVIDENCE
    )
    ranked = counts.where(has_support & is_typical).orderBy(llr.desc(), "segment")
    return ranked.select("segment", n_pos.alias("uses"))


def _drop_spurious_extensions(counts: dict[bytes, int]) -> list[bytes]:
    """Drop phrases that extend a typical segment by a word it usually occurs without."""

    @cache
    def is_cohesive(segment: bytes) -> bool:
        first = segment.find(b" ", 1, -1)
        last = segment.rfind(b" ", 1, -1)
        subphrases = counts.keys() & {
            b" " + segment[first:].lstrip(),
            segment[: last + 1],
        }
        return first < 0 or all(
            2 * counts[segment] >= counts[s] and is_cohesive(s) for s in subphrases
        )

    return list(filter(is_cohesive, counts))


def _keep_maximal_segments(segments: set[bytes]) -> list[bytes]:
    return sorted(
        segments
        - {part for segment in segments for part in (segment[1:], segment[:-1])}
    )


def _limit_to_byte_budget(segments: list[bytes], max_bytes: int) -> list[bytes]:
    ends = accumulate(len(segment) + 1 for segment in segments)
    return [segment for segment, end in zip(segments, ends) if end <= max_bytes]


def _build_automaton(patterns: Iterable[bytes]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    # The automaton needs at least one pattern, so add a sentinel that never matches.
    for pattern in (*patterns, FILLER + b"!"):
        automaton.add_word(pattern.decode("latin-1"), pattern)
    automaton.make_automaton()
    return automaton


class _HardNegativeMatcher:
    """Finds substrings of toxic segments in a text, after masking full segment matches."""

    def __init__(self, toxic_segments: set[bytes]):
        self._typical = _build_automaton(toxic_segments)
        self._parts = _build_automaton(
            segment[start:stop]
            for segment in _keep_maximal_segments(toxic_segments)
            for start in range(len(segment))
            for stop in range(start + MIN_BYTES, len(segment) + 1)
        )

    def within(self, data: np.ndarray) -> set[bytes]:
        text = bytearray(data)
        for end, segment in self._typical.iter(text.decode("latin-1")):
            text[end + 1 - len(segment) : end + 1] = FILLER * len(segment)
        return {part for _, part in self._parts.iter(text.decode("latin-1"))}


def _find_hard_negatives(
    searches: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield hard negatives for each (folds to scan, toxic segments) pair in `searches`."""
    matchers = [
        (pa.array(folds), _HardNegativeMatcher(segments))
        for folds, segments in searches
    ]
    for batch in batches:
        for search_id, (folds, matcher) in enumerate(matchers):
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.is_in(batch["fold"], folds))
            ):
                parts = pa.array(matcher.within(normalize_bytes(texts)[0]), pa.binary())
                yield pa.record_batch(
                    {"search": np.full(len(parts), search_id), "part": parts}
                )


def choose_segments(
    sample: DataFrame, train_splits: Sequence[Sequence[int]], max_bytes: int
) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Yield toxic and non-toxic segments, up to `max_bytes` each, per set of training folds.

    `sample` must be materialized, with `text`, `fold` and `label` (true if toxic). Occurrences are
    counted by distinct context, so duplicate texts and repeated phrases count once.
    """
    contexts = (
        sample.mapInArrow(
            _extract_contexts, "label boolean, fold bigint, context binary"
        )
        .groupBy("context", "label")
        .agg(F.min("fold").alias("fold"))
        .repartitionByRange(sample_task_count(sample.sparkSession), "context")
        .sortWithinPartitions("context")
    )
    count_cols = [f"n{group}" for group in range(2 * N_FOLDS)]
    counts = materialize_as_parquet(
        contexts.mapInArrow(
            _count_prefixes, f"segment binary, {' long, '.join(count_cols)} long"
        )
        .groupBy("segment")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = counts.where("length(segment) = 0").select(count_cols).first() or [
        0
    ] * len(count_cols)

    def select_toxic_segments(folds: Sequence[int]) -> set[bytes]:
        rows = _typical(counts, totals, folds).limit(max_bytes // MIN_BYTES).collect()
        occurrences = {bytes(row.segment): row.uses for row in rows}
        return set(
            _limit_to_byte_budget(_drop_spurious_extensions(occurrences), max_bytes)
        )

    toxic_by_split = list(map(select_toxic_segments, train_splits))
    search = partial(
        _find_hard_negatives, list(zip(train_splits, toxic_by_split, strict=True))
    )
    matches_df = sample.where("NOT label").mapInArrow(
        search, "search long, part binary"
    )
    matches = matches_df.distinct().collect()
    for search_id, segments in enumerate(toxic_by_split):
        hard_negatives = _keep_maximal_segments(
            {bytes(row.part) for row in matches if row.search == search_id}
        )
        yield _keep_maximal_segments(segments), _limit_to_byte_budget(
            hard_negatives, max_bytes
        )
