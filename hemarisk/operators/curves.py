"""Survival, hazard and censoring curves (Kaplan and Meier 1958; Nelson 1972; Aalen 1978).

All curves are cumulative sums over a life table, which has one row per distinct time with
`n_at_risk`, `n_deaths` and `n_censored`. Products are computed in log space, with -inf for log(0).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.operators.lookup import join_skewed_lookup
from hemarisk.operators.ordered import RangePartitionedRows

# Time horizon of the primary evaluation metric.
HORIZON_YEARS = 7.0

HAZARD = "try_divide(n_deaths, n_at_risk)"


def _log_survival_expr(events_expr: str, at_risk_expr: str) -> str:
    return f"if({events_expr} > 0, coalesce(log1p(-{events_expr} / ({at_risk_expr})), double('-inf')), 0D)"


LOG_SURVIVAL = _log_survival_expr("n_deaths", "n_at_risk")
# At tied times, deaths are removed from the risk set before censored patients.
LOG_UNCENSORED = _log_survival_expr("n_censored", "n_at_risk - n_deaths")

_COUNT_COLUMNS = ("os_status", "n_patients")
_LIFE_TABLE_COLUMNS = ("os_years", "n_at_risk", "n_deaths", "n_censored")


def _count_exits_by_time(
    patients: DataFrame, group_cols: Sequence[str]
) -> RangePartitionedRows:
    """Count deaths and censorings by group and time. Null-status rows are lookups (`n_uses`)."""
    count_expr = "n_patients" if "n_patients" in patients.columns else "1"
    counts = patients.groupBy(*group_cols, "os_years").agg(
        F.expr(f"sum(if(os_status, {count_expr}, 0)) AS n_deaths"),
        F.expr(f"sum(if(NOT os_status, {count_expr}, 0)) AS n_censored"),
        F.expr("count_if(os_status IS NULL) AS n_uses"),
    )
    return RangePartitionedRows.by(counts, *group_cols, "os_years")


def _accumulate_life_table(
    exit_counts: RangePartitionedRows,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    at_risk = exit_counts.running_sums(
        {"n_at_risk": "n_deaths + n_censored"}, group_cols, reverse=True
    )
    return (at_risk.running_sums(sum_exprs, group_cols) if sum_exprs else at_risk).rows


def build_life_table(
    patients: DataFrame, sum_exprs: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a life table per group, with cumulative sums of the given expressions."""
    return _accumulate_life_table(
        _count_exits_by_time(patients, group_cols), group_cols, sum_exprs
    )


def join_life_table_asof(
    patients: DataFrame,
    population: DataFrame,
    sum_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the population's `n_at_risk` and cumulative sums as of each patient's time.

    Patient times are inserted into the life table as zero-count rows, which turns the as-of join
    into an equi-join. Population rows are weighted by `n_patients` if that column is present.
    """
    join_keys = [*group_cols, "os_years"]
    outcomes = population.select(
        *join_keys, *(c for c in population.columns if c in _COUNT_COLUMNS)
    )
    exit_counts = _count_exits_by_time(
        union_all([outcomes, patients.select(join_keys)]), group_cols
    )
    life_table = _accumulate_life_table(exit_counts, group_cols, sum_exprs).select(
        *join_keys, "n_uses", "n_at_risk", *sum_exprs
    )
    return join_skewed_lookup(patients, life_table, join_keys, usage=exit_counts.rows)


def estimate_survival_curves(
    patients: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's life table with `survival` and `cumulative_hazard` estimates."""
    life_table = build_life_table(
        patients,
        {"log_survival": LOG_SURVIVAL, "cumulative_hazard": HAZARD},
        group_cols,
    )
    return life_table.selectExpr(
        *group_cols,
        *_LIFE_TABLE_COLUMNS,
        "exp(log_survival) AS survival",
        "cumulative_hazard",
    )


def summarize_survival(
    patients: DataFrame, group_cols: Sequence[str], years: Sequence[float]
) -> DataFrame:
    """Return patient and death counts, `median_years` and `survival` at `years` for each group."""
    survival_sql = ", ".join(
        f"min(if(os_years <= {year}D, survival, 1D))" for year in years
    )
    return (
        estimate_survival_curves(patients, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(n_at_risk) AS n_patients"),
            F.expr("sum(n_deaths) AS n_deaths"),
            F.expr("min(if(survival <= 0.5D + 1e-9, os_years, NULL)) AS median_years"),
            F.expr(f"array({survival_sql}) AS survival"),
        )
    )


def estimate_censoring_curve(
    patients: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's life table with `uncensored_prob`, the probability of ongoing follow-up."""
    life_table = build_life_table(
        patients, {"log_uncensored": LOG_UNCENSORED}, group_cols
    )
    return life_table.selectExpr(
        *group_cols, *_LIFE_TABLE_COLUMNS, "exp(log_uncensored) AS uncensored_prob"
    )


def with_censoring_weights(
    patients: DataFrame,
    population: DataFrame,
    group_cols: Sequence[str] = (),
    horizon: float = HORIZON_YEARS,
) -> DataFrame:
    """Add `uncensored_prob` from the population's censoring curve, and the IPCW `weight`.

    Deaths before the horizon are weighted by the inverse square of that probability (Uno et al.
    2011), or get a null weight if the curve is 0 or has ended. All other patients get weight 0.
    """
    weight_expr = f"""
        CASE
            WHEN NOT os_status OR os_years >= double('{horizon}') THEN 0D
            WHEN uncensored_prob > 0 AND n_at_risk > 0 THEN pow(uncensored_prob, -2)
        END
    """
    return (
        join_life_table_asof(
            patients, population, {"log_uncensored": LOG_UNCENSORED}, group_cols
        )
        .withColumn("uncensored_prob", F.exp("log_uncensored"))
        .select(
            *patients.columns, "uncensored_prob", F.expr(weight_expr).alias("weight")
        )
    )
