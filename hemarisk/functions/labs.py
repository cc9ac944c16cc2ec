"""Features derived from the six blood and marrow measurements."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemarisk.functions.numbers import finite_or_null

LABS = ("bm_blast", "wbc", "anc", "monocytes", "hb", "plt")

# Added to every denominator so that the ratio is defined when a count is zero.
RATIO_OFFSET = 0.01


def _build_feature_formulas() -> dict[str, str]:
    formulas = {lab: f"double({lab})" for lab in LABS}
    formulas |= {f"{lab}_log": f"log1p(if({lab} < 0, 0D, {lab}))" for lab in LABS}
    for first, second in combinations(LABS, 2):
        formulas[f"ratio_{first}_{second}"] = (
            f"try_divide({first}, {second} + {RATIO_OFFSET}D)"
        )
        formulas[f"prod_{first}_{second}"] = f"double({first}) * {second}"
    return formulas


LAB_FEATURES = tuple(_build_feature_formulas())


@cache
def lab_features() -> tuple[Column, ...]:
    """Return lab values, log transforms and pairwise ratios and products; null if not finite."""
    return tuple(
        finite_or_null(F.expr(formula)).alias(name)
        for name, formula in _build_feature_formulas().items()
    )


def finite_labs(labs: Sequence[str] = LABS) -> list[Column]:
    """Return the raw lab columns with NaN and infinite values replaced by null."""
    return [lab_features()[LABS.index(lab)] for lab in labs]
