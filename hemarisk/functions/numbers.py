"""Strict numeric parsing and NaN/infinity handling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Spark's cast is more permissive: it also accepts "30d" and "inf".
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def zero_if_undefined(statistic: Column) -> Column:
    """Convert a statistic to a feature: null and NaN become 0, and infinite values become null."""
    zero = F.lit(0.0)
    return finite_or_null(F.nanvl(F.coalesce(statistic, zero), zero))


def reduce_precision(value: Column) -> Column:
    """Round to about 11 significant digits (Veltkamp splitting) to mask summation-order noise."""
    scaled = value * float(2**16 + 1)
    return F.nanvl(scaled - (scaled - value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; return null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces; return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
