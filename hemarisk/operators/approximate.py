"""Approximate operators that shuffle fixed-size summaries instead of patient rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize, ship_package
from hemarisk.operators.blending import weighted_sum
from hemarisk.operators.concordance import (
    concordance,
    break_censoring_ties,
    build_pair_queries,
)
from hemarisk.operators.dominance import Points, sum_dominance_pairs
from hemarisk.operators.terms import explode_term_mentions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
RANK_STEPS = 2000

RISK_BINS = 1024
TIME_BINS = 2048
MAX_BOUND_WIDTH = 0.005


def estimate_term_support(mutations: DataFrame) -> DataFrame:
    """Return the exact row count and a HyperLogLog estimate of distinct ids per kind and term."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("id"), REGISTER_BITS))
    n_rows = F.count("*")
    return (
        explode_term_mentions(mutations)
        .groupBy("kind", "term")
        .agg(
            n_rows.alias("n_rows"), F.least(estimate, n_rows).alias("support_estimate")
        )
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `n_values` and a `median_estimate` for each group and `feature` in `columns`."""
    estimates = ", ".join(
        f"('{name}' AS feature, count({name}) AS n_values,"
        f" percentile_approx({name}, 0.5, {QUANTILE_ACCURACY}) AS median_estimate)"
        for name in columns
    )
    wide = df.groupBy(*by).agg(F.expr(f"array({estimates}) AS estimates"))
    return wide.select(*by, F.inline_outer("estimates"))


def blend_approx_ranks(risks: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Blend `(model, id, risk)` rows by rank, estimated from per-model quantiles to avoid a sort."""
    included = materialize(
        risks.select("model", "id", "risk").where(F.col("model").isin(*weights))
    )
    probabilities = ", ".join(
        f"{(step + 0.5) / RANK_STEPS}D" for step in range(RANK_STEPS)
    )
    sketch = F.expr(
        f"percentile_approx(risk, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    summaries = included.groupBy("model").agg(F.count("risk"), sketch).collect()

    @F.pandas_udf("double")
    def estimate_rank(model: pd.Series, risk: pd.Series) -> pd.Series:
        rank = pd.Series(np.nan, index=risk.index)
        for name, n, quantiles in summaries:
            model_mask = (model == name) & risk.notna()
            if model_mask.any():
                n_below = np.searchsorted(quantiles, risk[model_mask], "left")
                n_at_or_below = np.searchsorted(quantiles, risk[model_mask], "right")
                rank[model_mask] = np.clip(
                    0.5 + n * (n_below + n_at_or_below) / (2 * RANK_STEPS), 1, n
                )
        return rank

    ranks = included.withColumn("rank", estimate_rank("model", "risk"))
    return weighted_sum(ranks, F.col("rank"), weights)


def _compute_feature_bounds(cells: pa.Table) -> pa.Table:
    """Bound one feature's concordance using the worst- and best-case values of each grid cell."""
    cells = cells.sort_by([("time_low", "descending")])
    columns = {
        name: cells[name].to_numpy() for name in cells.column_names if name != "feature"
    }
    censored = ~columns["os_status"]
    n = columns["n"].astype(float)
    weight = n if columns["n_unweighted"].any() else columns["weight"]

    def sum_pairs(death: str, survivor: str) -> tuple[float, float]:
        """Return the score and pair weight at the given time bounds and opposite risk bounds."""
        survivor_times = break_censoring_ties(columns[f"time_{survivor}"], censored)
        masses = Points(survivor_times, columns[f"risk_{death}"], n[:, None])
        deaths = Points(
            columns[f"time_{death}"], columns[f"risk_{survivor}"], weight[:, None]
        )
        queries = build_pair_queries(deaths.where(~censored))
        [lower], [lower_or_tied], [pairs] = sum_dominance_pairs(masses, queries)
        return (lower + lower_or_tied) / 2, pairs

    min_score, min_pairs = sum_pairs(death="high", survivor="low")
    max_score, max_pairs = sum_pairs(death="low", survivor="high")
    has_comparable_pairs = min_pairs > 0
    return pa.table(
        {
            "feature": cells["feature"][:1],
            "n_patients": [columns["n"].sum()],
            "cindex_low": [min_score / max_pairs if has_comparable_pairs else 0.0],
            "cindex_high": [
                min(max_score / min_pairs, 1.0) if has_comparable_pairs else 1.0
            ],
        }
    )


def _bin_expr(value_col: str, quartiles_col: str, n_bins: int) -> str:
    """Build SQL for roughly equal-frequency bins; `atan` bounds the bin count despite outliers."""
    iqr = f"coalesce(nullif({quartiles_col}[2] - {quartiles_col}[0], 0), 1)"
    return f"floor(atan(({value_col} - {quartiles_col}[1]) / {iqr}) / pi() * {n_bins})"


def compute_concordance_bounds(
    scored: DataFrame,
    max_width: float = MAX_BOUND_WIDTH,
    time_partitioned: DataFrame | None = None,
) -> DataFrame:
    """Compute guaranteed bounds on the primary concordance index of `risk` for each `feature`.

    Patients are pre-aggregated into a grid of time and risk cells before the shuffle. The grid has
    a fixed size, so one task can process a whole feature. Features whose bounds are wider than
    `max_width` fall back to the exact computation. `scored` is read up to three times.

    Map-side aggregation does little when a partition spans all times, since each cell occurs only
    about once. If `time_partitioned` supplies the same rows partitioned by time, each task covers
    a few time bins and the shuffle is barely larger than the grid.
    """
    ship_package(scored.sparkSession)
    scored = scored.where("risk IS NOT NULL")
    quartiles = materialize(
        scored.groupBy("feature").agg(
            F.expr("percentile_approx(risk, array(0.25, 0.5, 0.75), 100) AS risks"),
            F.expr("percentile_approx(os_years, array(0.25, 0.5, 0.75), 100) AS times"),
        )
    )
    n_features = quartiles.count()
    bins = (
        _bin_expr("os_years", "times", TIME_BINS),
        _bin_expr("risk", "risks", RISK_BINS),
    )
    aggregations = {
        "n": "count(*)",
        "n_unweighted": "count_if(weight IS NULL)",
        "weight": "sum(weight)",
        "time_low": "min(os_years)",
        "time_high": "max(os_years)",
        "risk_low": "min(risk)",
        "risk_high": "max(risk)",
    }
    bounds = materialize(
        (
            scored
            if time_partitioned is None
            else time_partitioned.where("risk IS NOT NULL")
        )
        .join(broadcast_if_small(quartiles, n_features), "feature")
        .groupBy("feature", "os_status", *map(F.expr, bins))
        .agg(*(F.expr(expr).alias(name) for name, expr in aggregations.items()))
        .select("feature", "os_status", *aggregations)
        .repartition(n_features // 2 + 1, "feature")
        .groupBy("feature")
        .applyInArrow(
            _compute_feature_bounds,
            "feature string, n_patients bigint, cindex_low double, cindex_high double",
        )
    )
    too_wide = F.col("cindex_high") - F.col("cindex_low") > max_width
    fallback_features = [row.feature for row in bounds.where(too_wide).collect()]
    if fallback_features:
        exact = concordance(
            scored.where(F.col("feature").isin(fallback_features)), ["feature"]
        )
        exact = exact.select("feature", "n_patients", "cindex", "cindex")
        bounds = bounds.where(~too_wide).union(exact)
    estimate = "(cindex_low + cindex_high) / 2 AS cindex_estimate"
    return bounds.selectExpr(
        "feature", "n_patients", estimate, "cindex_low", "cindex_high"
    )
