"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[A-Za-z0-9\P{ASCII}]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and apply `body` to the result.

    Spark re-evaluates an expression inside a lambda for every element, which makes indexing into
    a derived array quadratic. A value bound here is safe to use in such lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return `range(0, stop, step)` as an array, which is empty unless `stop` is positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        empty_array
    )


def ngrams(tokens: Column, n: int, encode: Callable[..., Column]) -> Column:
    """Apply `encode` to each n-gram of `tokens`, which should be an array bound with `let`."""
    # Inside a lambda, `slice` would copy the whole array for every n-gram.
    starts = index_range(F.size(tokens) - n + 1)
    return F.transform(starts, lambda i: encode(*(tokens[i + k] for k in range(n))))


def row_key(*content_cols: str) -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content"))
