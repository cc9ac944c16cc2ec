"""Size-capped stratified sampling of labelled rows, for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemarisk.cluster import get_default_parallelism, materialize

MAX_LABELS = 1000

# Each label's quota is split across this many hash shards, so tasks can fill it in parallel.
_N_SHARDS = 50


def sample_task_count(spark: SparkSession) -> int:
    """Return the number of tasks used to process a sample."""
    return min(get_default_parallelism(spark), _N_SHARDS)


def sample_by_label(
    examples: DataFrame, label: Column, item_col: str, max_per_label: int
) -> tuple[DataFrame, dict]:
    """Return up to `max_per_label` distinct `item_col` values per label, and row counts by label.

    The sample contains `label`, the item and its hash `draw`. Selection depends only on these, so
    it is deterministic. Rows with a null label or item are dropped.
    """
    labelled_df = examples.select(label.alias("label"), item_col).dropna()
    totals = dict(labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(totals) > MAX_LABELS:
        raise ValueError(f"{label} has over {MAX_LABELS} values")
    labelled_df = labelled_df.withColumn("draw", F.xxhash64(item_col))
    if not totals:
        return labelled_df, totals

    n_rows = F.map_from_arrays(F.lit(list(totals)), F.lit(list(totals.values())))[
        F.col("label")
    ]
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    shard = F.pmod("draw", F.lit(_N_SHARDS))
    offset = (
        F.row_number().over(Window.partitionBy("label", shard).orderBy("draw")) - 1
    ) * _N_SHARDS
    sampled_df = (
        labelled_df.where(uniform * n_rows < max_per_label)
        .distinct()
        .withColumn(
            "fits", (offset + shard < max_per_label) | (n_rows <= max_per_label)
        )
        .where("fits")
    )
    repartitioned_df = sampled_df.drop("fits").repartition(
        sample_task_count(examples.sparkSession)
    )
    return materialize(repartitioned_df), dict(sorted(totals.items()))
