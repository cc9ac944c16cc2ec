"""String key normalization, null markers and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode character classes for Java regexes, where \s, \w and \d match ASCII only.
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"

# Strings that represent a missing value in CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

UNKNOWN_CHROMOSOME = "nan"


def strip_space(text: Column) -> Column:
    """Strip all surrounding whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def chromosome_key(chromosome: Column) -> Column:
    """Normalize a chromosome to its grouping key, mapping null to `UNKNOWN_CHROMOSOME`."""
    return F.coalesce(strip_space(chromosome.cast("string")), F.lit(UNKNOWN_CHROMOSOME))


def shuffle_key(key: Column, seed: int | str) -> Column:
    """Return a pseudo-random sort key that is reproducible across engines and row orders."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def uniform_draw(key: Column, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) per key, independent of its `shuffle_key`."""
    hex_digits = F.substring(shuffle_key(key, f"draw:{seed}"), 1, 13)
    return F.conv(hex_digits, 16, 10).cast("double") / float(16**13)
