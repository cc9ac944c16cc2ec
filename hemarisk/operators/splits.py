"""Reproducible splits of labelled patients, independent of row order and partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.functions.text import shuffle_key
from hemarisk.operators.ordered import RangePartitionedRows

SEED = 42
N_FOLDS = 5
HOLDOUT_SHARE = 0.3


def stratified_folds(
    labelled: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign `fold` round-robin to censored patients and then deaths, each in seeded random order."""
    keyed_df = labelled.withColumn("_key", shuffle_key(F.col("id"), seed))
    numbered_df = RangePartitionedRows.by(keyed_df, "os_status", "_key", "id").numbered(
        "_place"
    )
    return numbered_df.withColumn(
        "fold", F.expr(f"int((_place - 1) % {n_folds})")
    ).drop("_key", "_place")


def assign_holdout_split(
    labelled: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Set `side` to `holdout` for a random `fraction` of patients (rounded up), otherwise `fit`."""
    shuffled = RangePartitionedRows.by(
        labelled.withColumn("_key", shuffle_key(F.col("id"), seed)), "_key", "id"
    )
    n_held_out = math.ceil(Fraction(str(fraction)) * shuffled.rows.count())
    split_label = F.expr(f"if(_place <= {n_held_out}, 'holdout', 'fit')")
    return (
        shuffled.numbered("_place")
        .withColumn("side", split_label)
        .drop("_key", "_place")
    )


def explode_training_folds(patients: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Explode each patient into one row per `fold` whose model trains on them (all but their own)."""
    training_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    return patients.withColumn("fold", training_folds)


def assign_risk_groups(scored: DataFrame, n_groups: int) -> DataFrame:
    """Bucket patients into near-equal `risk_group` quantiles, where 1 is the lowest risk."""
    ordered = RangePartitionedRows.by(scored, "risk", "id")
    risk_group = F.expr(
        f"int(({n_groups} * _place - 1) div {max(ordered.rows.count(), 1)} + 1)"
    )
    return (
        ordered.numbered("_place").withColumn("risk_group", risk_group).drop("_place")
    )
