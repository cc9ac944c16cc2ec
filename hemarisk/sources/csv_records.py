"""Splittable record reader for CSV files with multiline quoted fields.

Spark reads a file's lines in splits (byte ranges). Whether a line ends inside quotes depends only
on its content and its initial quote state, and the same holds for a whole split. The first pass
computes each split's final state for both initial states. A prefix scan over these summaries
resolves each split's actual initial state, and the second pass assembles lines into records. Only
records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, ship_package

# Match a line whose last field has an unclosed quote. A quote can only open at a field's start.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*'
_UNCLOSED_LINE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}")?(?:[^",][^,]*)?,)*{_OPEN_QUOTE_PATTERN}\z'
)

_BLANK_LINES = pa.array([b"", b"\r"])

# A split is identified by its file path hash and starting byte offset.
FileSplit = tuple[int, int]


class _SplitStart(NamedTuple):
    """Parser state at the start of a split.

    `begun_at` is the offset of the earlier split where the unfinished record began, if any.
    `before_header` is true if the file's header has not been reached yet.
    """

    begun_at: int | None = None
    before_header: bool = False


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[FileSplit, pa.Array]]:
        for batch in filter(len, batches):
            split_ids = np.c_[batch["file"].to_numpy(), batch["start"].to_numpy()]
            boundaries = (
                np.flatnonzero((split_ids[1:] != split_ids[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(split_ids[start].tolist()), batch["line"][start:stop].cast(
                    pa.binary()
                )

    for split_id, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split_id, (lines for _, lines in chunks)


def _ends_inside_quotes(
    lines: pa.Array, starts_in_quotes: np.ndarray | bool
) -> np.ndarray:
    """Return a mask of the lines that end inside quotes, with one row per initial quote state."""
    from_unquoted, from_quoted = (
        pc.match_substring_regex(texts, _UNCLOSED_LINE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for texts in (lines, pc.binary_join_element_wise(b'"', lines, b""))
    )
    # Each line either resets the quote state to a fixed value, preserves it or toggles it.
    last_reset = np.maximum.accumulate(
        np.where(from_unquoted == from_quoted, range(len(lines)), -1)
    )
    toggles = np.cumulative_sum(from_unquoted, include_initial=True)
    inherited_state = np.multiply.outer(starts_in_quotes, last_reset < 0)
    return (toggles[1:] - toggles[np.maximum(last_reset, 0)] + inherited_state) % 2 == 1


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_id, offset), chunks in _group_lines_by_split(batches):
        in_quotes = np.array([False, True])
        closes_record = False
        has_text = False
        for lines in chunks:
            states = _ends_inside_quotes(lines, in_quotes)
            in_quotes = states[:, -1]
            closes_record = closes_record or not states[1].all()
            has_text = has_text or not pc.all(pc.is_in(lines, _BLANK_LINES)).as_py()
        row = dict(
            file=file_id,
            start=offset,
            inside=in_quotes.tolist(),
            closes=closes_record,
            has_text=has_text,
        )
        yield pa.RecordBatch.from_pylist([row])


def _resolve_split_starts(lines: DataFrame) -> dict[FileSplit, _SplitStart]:
    """Return the initial state of each split that starts mid-record or before the header.

    Collects five values per split to the driver.
    """
    schema = (
        "file long, start long, inside array<boolean>, closes boolean, has_text boolean"
    )
    summaries = sorted(lines.mapInArrow(_summarize_splits, schema).collect())
    starts = {}
    for _, splits in groupby(summaries, lambda summary: summary.file):
        state = _SplitStart(before_header=True)
        for file_id, offset, ends_in_quotes, closes_record, has_text in splits:
            if state != _SplitStart():
                starts[file_id, offset] = state
            in_quotes = state.begun_at is not None
            begun_at = state.begun_at if in_quotes and not closes_record else offset
            before_header = state.before_header and not has_text
            state = _SplitStart(
                begun_at if ends_in_quotes[in_quotes] else None, before_header
            )
    return starts


def _concat_record_lines(
    lines: pa.Array, record_ends: np.ndarray | list[int]
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.r_[0, record_ends].astype(np.int32), lines), b"\n"
    )


def _assemble(
    starts: dict[FileSplit, _SplitStart], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield complete records and fragments of records that cross split boundaries.

    Fragments are tagged with `begun_at`, the offset of the split where their record began.
    """
    for (file_id, offset), chunks in _group_lines_by_split(batches):
        (begun_at, before_header), buffer = (
            starts.get((file_id, offset), _SplitStart()),
            _BLANK_LINES[:0],
        )
        for lines in chunks:
            in_quotes = _ends_inside_quotes(
                lines, begun_at is not None or len(buffer) > 0
            )
            record_ends = np.flatnonzero(~in_quotes) + len(buffer) + 1
            lines = pa.concat_arrays([buffer, lines])
            records = _concat_record_lines(lines, record_ends)
            buffer = lines[record_ends.max(initial=0) :]
            if begun_at is not None and len(records):
                yield _rows(records[:1], file_id, begun_at, offset)
                records, begun_at = records[1:], None
            records = records.filter(pc.invert(pc.is_in(records, _BLANK_LINES)))
            yield _rows(records[int(before_header) :], file_id, None, offset)
            before_header = before_header and not len(records)
        if len(buffer):
            fragment = _concat_record_lines(buffer, [len(buffer)])
            yield _rows(
                fragment, file_id, offset if begun_at is None else begun_at, offset
            )


def _rows(texts: pa.Array, *metadata: int | None) -> pa.RecordBatch:
    columns = [
        texts,
        *(pa.repeat(pa.scalar(value, pa.int64()), len(texts)) for value in metadata),
    ]
    return pa.record_batch(columns, ["text", "file", "begun_at", "start"])


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read non-blank CSV records into a `record` column, without their line terminators.

    Each file's header is skipped and must be a single line.
    """
    ship_package(spark)
    split_cols = (
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
    )
    lines = spark.read.text(paths, lineSep="\n").selectExpr(
        *split_cols, "binary(value) AS line"
    )
    # Split sizes depend on the current executors, so materialize to keep them fixed across passes.
    lines = materialize(lines)
    starts = _resolve_split_starts(lines)
    schema = "text binary, file long, begun_at long, start long"
    assembled = lines.mapInArrow(partial(_assemble, starts), schema)
    records = assembled.where("begun_at IS NULL").selectExpr("string(text) AS text")
    if any(state.begun_at is not None for state in starts.values()):
        sorted_texts = "sort_array(collect_list((start, string(text) AS text))).text"
        fragments = assembled.where("begun_at IS NOT NULL").groupBy("file", "begun_at")
        cross_split_records = fragments.agg(
            F.array_join(F.expr(sorted_texts), "\n").alias("text")
        )
        records = records.union(cross_split_records.select("text"))
    return records.selectExpr(
        "if(endswith(text, '\r'), left(text, len(text) - 1), text) AS record"
    )
