"""Candidate partitioning and hot-key pruning for the Jaccard join.

Candidate sets are bucketed by `host`. An active (`open`) candidate is compared with every other
candidate in its bucket, and an inactive one only with the active ones. This finds a hot bucket's
connected components in two passes. The first activates a few pivots, whose links connect most of a
cluster of near-duplicates. The second activates everything outside the bucket's largest component.
The only skipped pairs are within that component, where another link would not change the result.

The cost grows with the bucket size times the number of candidates outside that component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize
from hemarisk.operators.lookup import join_skewed_lookup

# Each side of a tile holds about this many sets or shingles, whichever limit is reached first.
PART_SETS = 256
PART_SHINGLES = 250_000

# Up to this many parts, comparing all of a bucket's tiles costs no more than the two passes.
HOT_KEY_PARTS = 4


def _n_parts(condition: Column) -> Column:
    """Compute the number of parts needed for a group's candidates that match `condition`."""
    load = F.greatest(F.col("size") / PART_SHINGLES, F.lit(1 / PART_SETS))
    return F.least(F.ceil(F.sum(F.when(condition, load))), F.count_if(condition))


def assign_parts(candidates: DataFrame) -> DataFrame:
    """Add each candidate's `part` and `n_partners`, the number of parts it is compared with.

    Candidates with nothing to compare against are dropped. Active parts are numbered first, so a
    part is always compared with the first `n_partners` parts of its bucket.
    """
    bucket_stats = candidates.groupBy("host").agg(
        _n_parts(F.col("open")).alias("n_open"),
        _n_parts(~F.col("open")).alias("n_closed"),
        F.count("*").alias("n_uses"),
    )
    bucket_stats = materialize(bucket_stats.where("n_uses > 1 AND n_open > 0"))
    return join_skewed_lookup(
        candidates, bucket_stats, ["host"], salt_by="digest"
    ).selectExpr(
        "*",
        "if(open, 0, n_open) + pmod(xxhash64(digest), if(open, n_open, n_closed)) AS part",
        "n_open + if(open, n_closed, 0) AS n_partners",
    )


def find_hot_keys(candidates: DataFrame) -> DataFrame:
    """Return the buckets with more than `HOT_KEY_PARTS` parts.

    `resident` is the smallest digest hash among the candidates whose `home` is that bucket.
    """
    bucket_stats = candidates.groupBy("host").agg(
        _n_parts(F.lit(True)).alias("n_parts"),
        F.expr("min(if(host = home, xxhash64(digest), NULL)) AS resident"),
        F.count("*").alias("n_uses"),
    )
    return materialize(bucket_stats.where(F.col("n_parts") > HOT_KEY_PARTS))


def activate_pivots(candidates: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the candidates in hot buckets, with a sample of pivots marked `open`.

    Each bucket's sample fills about half a part and includes its `resident`.
    """
    is_pivot = F.expr(
        "pmod(xxhash64(digest), 2 * n_parts) = pmod(resident, 2 * n_parts)"
    )
    hot_candidates = join_skewed_lookup(
        candidates, hot_keys, ["host"], salt_by="digest"
    )
    return hot_candidates.select(*candidates.columns, is_pivot.alias("open"))


def activate_unconnected(
    candidates: DataFrame, hot_keys: DataFrame, known_roots: DataFrame
) -> DataFrame:
    """Mark all candidates `open` except those in each hot bucket's largest known component."""
    with_roots = candidates.join(known_roots.select("digest", "root"), "digest", "left")
    largest_components = (
        join_skewed_lookup(with_roots, hot_keys, ["host"], salt_by="digest")
        .groupBy("host", "root")
        .count()
        .groupBy("host")
        .agg(
            F.expr("max((root IS NOT NULL, count, root)).root AS core"),
            F.sum("count").alias("n_uses"),
        )
    )
    with_roots = join_skewed_lookup(
        with_roots,
        materialize(largest_components),
        ["host"],
        salt_by="digest",
        how="left",
    )
    return with_roots.select(
        *candidates.columns, F.expr("coalesce(root != core, true) AS open")
    )
