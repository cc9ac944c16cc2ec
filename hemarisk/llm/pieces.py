"""Regex pre-tokenization with the letter and number categories pinned to one Unicode version.

Token ids must not depend on the version of `regex` installed on a worker, so the categories are
pinned to Unicode 16.0, as in tiktoken. Characters that the installed version classifies differently
are replaced with placeholders from the pinned category during matching.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers added in Unicode 15.1 and 16.0, which Python only fully covers from 3.14 on.
RECENT_UNICODE_RANGES = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389"
    " 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C"
    " 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}

# A letter, a number and a character that is neither. No split pattern treats these specially.
_CATEGORY_PLACEHOLDERS = {"L": "一", "N": "①"}
_OTHER_PLACEHOLDER = ""


def _all_characters() -> str:
    return (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _pinned_classes() -> dict[str, str]:
    members = {category: [] for category in RECENT_UNICODE_RANGES}
    for character in _all_characters():
        members.get(unicodedata.category(character)[0], []).append(character)
    for category, ranges in RECENT_UNICODE_RANGES.items():
        for bounds in (span.split("-") for span in ranges.split()):
            members[category] += map(
                chr, range(int(bounds[0], 16), int(bounds[-1], 16) + 1)
            )
    return {category: "".join(characters) for category, characters in members.items()}


class PreTokenizer:
    """Splits texts into pattern matches, compensating for each worker's `regex` version."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._classes = _pinned_classes()

    @cached_property
    def _stand_ins(self) -> dict[int, str]:
        all_chars, table = _all_characters(), {}
        for category, members in self._classes.items():
            pinned = _code_points(members)
            installed = _code_points(
                "".join(regex.findall(rf"\p{{{category}}}+", all_chars))
            )
            table = (
                dict.fromkeys(
                    np.setdiff1d(installed, pinned).tolist(), _OTHER_PLACEHOLDER
                )
                | table
            )
            table |= dict.fromkeys(
                np.setdiff1d(pinned, installed).tolist(),
                _CATEGORY_PLACEHOLDERS[category],
            )
        return table

    @cached_property
    def _disputed(self) -> str:
        """A regex character class matching the characters that need placeholders."""
        points = {ord(_OTHER_PLACEHOLDER), *self._stand_ins}
        starts, ends = (
            sorted(p for p in points if p + step not in points) for step in (-1, 1)
        )
        return (
            "["
            + "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(starts, ends))
            + "]"
        )

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        placeholder_mask = pc.match_substring_regex(texts, self._disputed).to_pylist()
        for text, needs_placeholders in zip(
            texts.to_pylist(), placeholder_mask, strict=True
        ):
            if needs_placeholders:
                matches = self._pattern.finditer(text.translate(self._stand_ins))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)
