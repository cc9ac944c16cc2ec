"""Lookup joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk import cluster

# Keys with more rows than this are salted into buckets of about this size. The bucket size grows
# as needed to keep the list of hot keys small enough to broadcast.
ROWS_PER_KEY = 100_000
MAX_HOT_KEYS = 100_000


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    usage: DataFrame | None = None,
    salt_by: str = "id",
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table on potentially skewed keys, using null-safe equality.

    `lookup_df` must have one row per key, with `n_uses` counting the matching rows in `df`. If it
    is expensive to compute, pass a cheaper DataFrame with the same keys and counts as `usage`.
    A small lookup table is broadcast. Otherwise, hot keys are salted by the `salt_by` column to
    spread their rows across tasks. With `how="left"`, unmatched rows are kept.
    """
    usage = (
        (lookup_df if usage is None else usage)
        .where("n_uses > 0")
        .select(*join_keys, "n_uses")
    )
    n_keys, n_rows = usage.agg(F.count("*"), F.sum("n_uses")).collect()[0]
    lookup_df = lookup_df.where("n_uses > 0")
    if n_keys <= cluster.MAX_BROADCAST_ROWS:
        return _null_safe_join(
            df, F.broadcast(lookup_df.drop("n_uses")), join_keys, how
        )

    bucket_size = max(ROWS_PER_KEY, n_rows // MAX_HOT_KEYS)
    n_buckets = F.expr(f"ceil(n_uses / {bucket_size})")
    hot_keys_df = usage.where(n_buckets > 1).select(
        *join_keys, n_buckets.alias("_parts")
    )
    salted_df = _null_safe_join(df, F.broadcast(hot_keys_df), join_keys, "left")
    salted_df = salted_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.coalesce("_parts", F.lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("n_uses")
    return _null_safe_join(
        salted_df.drop("_parts"), replicated_df, [*join_keys, "_salt"], how
    ).drop("_salt")
