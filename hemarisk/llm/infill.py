"""Fill-in-the-middle examples (Bavarian et al. 2022), split at token boundaries by a learned index.

A token is a run of ASCII letters or any other single code point. Split points are sampled as token
ranks, and a piecewise-linear index maps each rank to its offset: a segment predicts it to within
`MAX_ERROR`, and a stored one-byte residual makes it exact (Ferragina and Vinciguerra 2020).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    prepare_workers,
    expand_ranges,
    iter_text_slices,
)
from hemarisk.llm.columns import or_empty

MAX_ERROR = np.iinfo(np.int8).max

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class RankIndex:
    """Maps ranks to ascending offsets by interpolating between `knots` and adding a residual."""

    knots: np.ndarray
    knot_offsets: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(
        cls, offsets: np.ndarray, knots=(), max_error: int = MAX_ERROR
    ) -> RankIndex:
        """Fit segments between the initial `knots`, bisecting any that exceed `max_error`."""
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"a residual holds an error of 0 to {MAX_ERROR}")
        knots = np.unique(np.array([0, *knots, len(offsets) - 1], np.int64))
        residuals = np.zeros(len(offsets), np.int8)
        starts, sizes = knots[:-1], np.diff(knots)
        while len(starts):
            ranks = expand_ranges(starts, sizes)
            errors = offsets[ranks] - cls(knots, offsets[knots], residuals).predict(
                ranks
            )
            residuals[ranks] = errors.clip(-max_error, max_error)
            needs_split = (
                np.maximum.reduceat(np.abs(errors), sizes_to_offsets(sizes)[:-1])
                > max_error
            )
            starts = starts[needs_split]
            sizes = sizes[needs_split]
            midpoints = starts + sizes // 2
            knots = np.union1d(knots, midpoints)
            starts = np.c_[starts, midpoints].ravel()
            sizes = (np.c_[sizes, sizes + 1] // 2).ravel()
        return cls(knots, offsets[knots], residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        return np.rint(np.interp(ranks, self.knots, self.knot_offsets)).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def build_token_index(texts: pa.Array) -> tuple[RankIndex, np.ndarray]:
    """Index the code point offset of every token in the concatenated texts.

    Return the index and the token ranks at which the texts begin and end.
    """
    data, byte_bounds = flatten_to_bytes(texts)
    is_lead_byte = (data & 0xC0) != 0x80
    bounds = byte_bounds - np.searchsorted(np.flatnonzero(~is_lead_byte), byte_bounds)
    is_letter = np.pad(_IS_LETTER[data[is_lead_byte]], 1)
    is_boundary = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    first_ranks = np.searchsorted(offsets, bounds)
    return RankIndex.fit(offsets, first_ranks), first_ranks


def _locate_cuts(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
) -> pa.Array:
    draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
    cuts = np.zeros((3, len(texts)), np.int64)
    for row_slice, chunk in iter_text_slices(texts):
        index, first_ranks = build_token_index(chunk)
        starts = first_ranks[:-1]
        n_tokens = np.diff(first_ranks)
        ranks = starts + np.sort(draws[:, row_slice] % (n_tokens + 1), axis=0)
        cuts[:, row_slice] = [n_tokens, *(index.offsets(ranks) - index.offsets(starts))]
    return pa.StructArray.from_arrays(list(cuts), ["n", "start", "stop"])


def _can_overlap(first: str, second: str) -> bool:
    return any(second.startswith(first[start:]) for start in range(1, len(first)))


@dataclass(frozen=True)
class FillInMiddle:
    """Moves a random middle span to the end in `percent` % of texts, marking each segment.

    The `psm` form puts the prefix first. The `spm` form, used for `suffix_first_percent` % of the
    transformed texts, puts the suffix first. All other texts stay `plain`, including any that are
    empty or contain a marker. Sampling depends only on the seed and document id, so results are
    deterministic across reruns and task retries.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        is_nested = any(
            first in second for first, second in permutations(self.markers, 2)
        )
        if is_nested or any(
            _can_overlap(a, b) for a in self.markers for b in self.markers
        ):
            raise ValueError(
                "markers that contain or overlap each other cannot be found again"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker

    def _draws(self) -> list[Column]:
        key = F.concat(F.lit(f"{self.seed}:"), or_empty(F.col("doc_id").cast("string")))
        hex_chunks = (
            F.substring(F.sha2(key, 256), start, 8) for start in (1, 9, 17, 25)
        )
        return [F.conv(chunk, 16, 10).cast("bigint") for chunk in hex_chunks]

    def transform(self, docs: DataFrame, output: str = "infill") -> DataFrame:
        """Add a struct with the transformed `text`, its `form` and the original token count `n`.

        The struct also has the lengths `prefix_chars` and `middle_chars`, which are null for plain
        examples. Equal split points give an empty middle. Null texts and ids are treated as empty
        strings, and text is never truncated. Rows are processed independently, so duplicates yield
        identical examples and empty input produces empty output. An existing `output` column is
        replaced; all other columns are preserved.
        """
        prepare_workers(docs.sparkSession)
        text, (first_draw, second_draw, apply_draw, form_draw) = (
            or_empty("text"),
            self._draws(),
        )
        locate_cuts = F.arrow_udf(_locate_cuts, "n bigint, start bigint, stop bigint")
        cuts = locate_cuts(text, first_draw, second_draw)
        start = cuts["start"].cast("int")
        stop = cuts["stop"].cast("int")
        prefix = F.concat(F.lit(self.prefix_marker), F.substring(text, 1, start))
        suffix = F.concat(F.lit(self.suffix_marker), F.substr(text, stop + 1))
        middle = F.concat(
            F.lit(self.middle_marker), F.substring(text, start + 1, stop - start)
        )

        should_split = (text != "") & (apply_draw % 100 < self.percent)
        for marker in self.markers:
            should_split &= ~text.contains(marker)

        def build_example(
            form: str, new_text: Column, sizes: tuple[Column, Column]
        ) -> Column:
            names = ("text", "form", "n", "prefix_chars", "middle_chars")
            values = (
                new_text,
                F.lit(form),
                cuts["n"],
                *(size.cast("bigint") for size in sizes),
            )
            return F.struct(
                *(value.alias(name) for name, value in zip(names, values, strict=True))
            )

        sizes = (start, stop - start)
        suffix_first = form_draw % 100 < self.suffix_first_percent
        return docs.withColumn(
            output,
            F.when(
                ~should_split, build_example("plain", text, (F.lit(None), F.lit(None)))
            )
            .when(
                suffix_first,
                build_example("spm", F.concat(suffix, prefix, middle), sizes),
            )
            .otherwise(build_example("psm", F.concat(prefix, suffix, middle), sizes)),
        )

    def restore(self, text: Column, form: Column) -> Column:
        """Reconstruct the original text from only the transformed text and its form."""

        def extract_between(opening: str, closing: str) -> Column:
            return F.substring_index(F.substring_index(text, closing, 1), opening, -1)

        prefix, suffix, middle = self.markers
        middle_text = F.substring_index(text, middle, -1)
        return (
            F.when(
                form == "psm",
                F.concat(
                    extract_between(prefix, suffix),
                    middle_text,
                    extract_between(suffix, middle),
                ),
            )
            .when(
                form == "spm",
                F.concat(
                    extract_between(prefix, middle),
                    middle_text,
                    extract_between(suffix, prefix),
                ),
            )
            .otherwise(text)
        )
