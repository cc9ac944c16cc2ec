"""Concordance index (C-index): how often the patient who died first had the higher risk.

A pair is comparable if one patient died and the other has a later time, or is censored at the same
time. It scores 1 if the patient who died first had the higher risk, 0.5 for a tie and 0 otherwise.
Harrell's index (1982) is the mean score. The primary index weights each pair by the death's inverse
probability of censoring weight (IPCW; Uno et al. 2011), and falls back to Harrell's if any weight
is undefined or all are 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize, union_all
from hemarisk.functions.draws import bootstrap_counts
from hemarisk.operators.curves import HORIZON_YEARS, with_censoring_weights
from hemarisk.operators.dominance import Points, aggregate_pair_sums
from hemarisk.operators.splits import SEED

# Risks that differ by at most this amount are treated as tied.
TIE_TOLERANCE = 1e-8

RESAMPLES = 200
# Number of bootstrap resamples whose counts a task holds in memory at a time.
RESAMPLES_PER_BAND = 25

# Pairs in which the survivor's risk is lower, pairs in which it is lower or tied, and all pairs.
_SUM_COLUMNS = ("lower", "lower_or_tied", "comparable")
_SORT_COLUMNS = ("os_years", "censored", "risk", "hash")
_CINDEX_EXPR = "try_divide(lower + lower_or_tied, 2 * comparable)"


def build_pair_queries(deaths: Points) -> list[Points]:
    """Build each death's dominance queries for survivors with lower, lower or tied, and any risk.

    The limits are adjusted by one floating-point step to match a test on the risk difference.
    """
    risk = deaths.y
    low = risk - TIE_TOLERANCE
    high = risk + TIE_TOLERANCE
    limits = (
        np.where(risk - low > TIE_TOLERANCE, np.nextafter(low, np.inf), low),
        np.where(high - risk > TIE_TOLERANCE, high, np.nextafter(high, np.inf)),
        np.full_like(risk, np.inf),
    )
    return [deaths._replace(y=limit) for limit in limits]


def break_censoring_ties(time: np.ndarray, censored: np.ndarray) -> np.ndarray:
    """Shift censored times so that they sort just after deaths at the same time."""
    return np.where(censored, np.nextafter(time, np.inf), time)


def _build_points(
    rows: pa.Table, risk: np.ndarray, mass: np.ndarray, weight: np.ndarray
) -> list[Points]:
    """Build a point mass for every patient and three queries, one per sum, for every death."""
    time = rows["os_years"].to_numpy()
    censored = rows["censored"].to_numpy()
    # Sort queries by time so the point masses are read sequentially, which is much faster.
    death_indexes = np.flatnonzero(~censored)
    deaths = Points(time, risk, weight).where(
        death_indexes[np.argsort(-time[death_indexes])]
    )
    return [
        Points(break_censoring_ties(time, censored), risk, mass),
        *build_pair_queries(deaths),
    ]


def _build_plain_and_weighted_points(rows: pa.Table) -> list[Points]:
    unit_weights = np.ones((len(rows), 1))
    weights = np.column_stack([unit_weights, rows["weight"].fill_null(0).to_numpy()])
    return _build_points(rows, rows["risk"].to_numpy(), unit_weights, weights)


def _build_bootstrap_points(
    seed: int, first: int, resamples: int, rows: pa.Table
) -> list[Points]:
    counts = bootstrap_counts(rows["hash"].to_numpy(), (seed,), resamples, first)
    draw_counts = counts.T.astype(np.int32, order="C")
    return _build_points(
        rows,
        rows["risk"].to_numpy(),
        draw_counts,
        draw_counts * rows["weight"].to_numpy()[:, None],
    )


def _select_pair_columns(scored: DataFrame, *extra_columns: str) -> DataFrame:
    columns = (
        "os_years",
        "NOT os_status AS censored",
        "weight",
        "xxhash64(id) AS hash",
    )
    risk_expr = "if(abs(risk) < double('inf'), double(risk), NULL) AS risk"
    return scored.selectExpr(*extra_columns, *columns, risk_expr)


def concordance(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute C-indexes per group from patients with a label, a censoring `weight` and a `risk`.

    `cindex` is the primary metric and `method` identifies the index used; `harrell` and the pair
    counts are unweighted. Patients without a finite risk count only in `n_unscored`. Pair counts
    are exact; reading one beyond 2**63 fails, but the indexes remain available.
    """
    rows = materialize(_select_pair_columns(scored, *by))
    pair_sums = aggregate_pair_sums(
        rows.where("risk IS NOT NULL"),
        by,
        _SORT_COLUMNS,
        _build_plain_and_weighted_points,
        _SUM_COLUMNS,
    )

    def build_channel_expr(channel: int, expr: str, alias: str) -> str:
        return f"max(if(channel = {channel}, {expr}, NULL)) AS {alias}"

    aggregations = (
        "count(risk) AS n_patients",
        "count(os_years) - count(risk) AS n_unscored",
        "count_if(risk IS NOT NULL AND NOT censored) AS n_deaths",
        "count_if(risk IS NOT NULL AND weight IS NULL) AS n_unweighted",
        build_channel_expr(0, "whole_comparable", "n_comparable"),
        build_channel_expr(0, "whole_lower", "n_concordant"),
        build_channel_expr(0, "whole_lower_or_tied - whole_lower", "n_tied"),
        build_channel_expr(0, _CINDEX_EXPR, "harrell"),
        build_channel_expr(1, _CINDEX_EXPR, "ipcw"),
    )
    use_ipcw = "n_unweighted = 0 AND ipcw IS NOT NULL"
    return (
        union_all([rows, pair_sums])
        .groupBy(*by)
        .agg(*map(F.expr, aggregations))
        .selectExpr(
            *by,
            "n_patients",
            "n_unscored",
            "n_deaths",
            *(
                f"cast(coalesce({name}, 0) AS bigint) AS {name}"
                for name in ("n_comparable", "n_concordant", "n_tied")
            ),
            "harrell",
            f"if({use_ipcw}, 'ipcw', 'harrell') AS method",
            f"if({use_ipcw}, ipcw, harrell) AS cindex",
        )
    )


def evaluate_risk(
    scored: DataFrame,
    training: DataFrame,
    by: Sequence[str] = (),
    horizon: float = HORIZON_YEARS,
) -> DataFrame:
    """Compute each group's `concordance`, with censoring weights from its training patients."""
    return concordance(with_censoring_weights(scored, training, by, horizon), by)


def bootstrap_concordance(
    scored: DataFrame, by: Sequence[str], resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute `concordance` along with the bootstrap `std_error` of `cindex`.

    Each resample is a channel of the same pair aggregation, so patient rows are not duplicated.
    """
    scored = materialize(scored).withColumn("_group", F.struct(*by))
    point_estimates = materialize(
        concordance(scored, by).withColumn("_group", F.struct(*by))
    )
    weighted = scored.join(
        broadcast_if_small(
            point_estimates.select("_group", "method"), point_estimates.count()
        ),
        "_group",
    ).withColumn("weight", F.expr("if(method = 'ipcw', weight, 1D)"))
    rows = _select_pair_columns(weighted, *by).where("risk IS NOT NULL")
    point_builders = {
        first: partial(
            _build_bootstrap_points,
            seed,
            first,
            min(RESAMPLES_PER_BAND, resamples - first),
        )
        for first in range(0, resamples, RESAMPLES_PER_BAND)
    }
    std_errors = (
        aggregate_pair_sums(
            rows,
            by,
            _SORT_COLUMNS,
            point_builders,
            _SUM_COLUMNS,
            row_cost=1 + RESAMPLES_PER_BAND // 8,
        )
        .groupBy(F.struct(*by).alias("_group"))
        .agg(F.expr(f"stddev_samp({_CINDEX_EXPR}) AS std_error"))
    )
    return (
        point_estimates.join(std_errors, "_group", "left")
        .withColumn(
            "std_error", F.expr("if(cindex IS NULL, NULL, coalesce(std_error, 0D))")
        )
        .drop("_group")
    )
