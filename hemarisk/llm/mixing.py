"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source with a target of 1.4 times its word count first contributes one copy of every document. The
remaining 0.4 comes from samples whose sizes are fixed before any random draw. Documents are ranked
by odds(u) / odds(p), for a uniform u and inclusion probability p, and the lowest ranks are sampled.
Sampling is stratified by length, so fixing the sample sizes nearly fixes their word counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, materialize_as_parquet, ship_package
from hemarisk.llm.columns import let, row_key, split_words
from hemarisk.operators.lookup import join_skewed_lookup
from hemarisk.operators.ordered import RangePartitionedRows

# Lengths within a length class differ by less than 20%, and a source has at most 125 classes.
CLASSES_PER_DOUBLING = 4

_STRATUM_COLUMNS = ("source", "length_class")


def compute_document_sizes(
    docs: DataFrame, priority: Column | None = None
) -> DataFrame:
    """Compute each row's `key`, `source`, `size` in words and sampling `priority`.

    Among documents of similar length, the probability of an extra copy is proportional to
    `priority`. It defaults to the fraction of distinct words, which penalizes repetitive texts.
    Rows with a null, NaN or non-positive priority are sampled last. A null text has size 0.
    """

    def compute_stats(tokens: Column) -> Column:
        distinct_ratio = F.try_divide(F.size(F.array_distinct(tokens)), F.size(tokens))
        raw = (
            distinct_ratio
            if priority is None
            else F.nanvl(priority.cast("double"), F.lit(0.0))
        )
        clamped = F.least(F.greatest(raw, F.lit(1e-100)), F.lit(1e100))
        return F.struct(
            F.size(tokens).cast("long").alias("size"), clamped.alias("priority")
        )

    stats = F.inline(F.array(let(split_words("text"), compute_stats)))
    return materialize_as_parquet(
        docs.select(row_key("source", "text").alias("key"), "source", stats)
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `source_size` and `target` in words.

    A budget of `total_share` times the total word count is allocated by `weight`. Each target is
    capped at `max_copies` times its source's size, and the excess is redistributed by weight.
    Multiple weights for a source are summed, and a source without a positive weight has target 0.
    """
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    sources = materialize(
        sizes_and_weights.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.nanvl(F.sum("weight"), F.lit(0.0)), F.lit(0.0)).alias(
                "weight"
            ),
        )
        .where("source_size IS NOT NULL")
    )
    cap = max_copies * F.col("source_size")
    # Water-filling: `level` (words per unit of weight) rises until no more sources hit their cap.
    level, n_capped = 0.0, -1
    while True:
        is_capped = level * F.col("weight") >= cap
        remaining = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level, next_n_capped = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight")))),
            F.count_if(is_capped),
        ).first()
        if next_level is None or next_n_capped <= n_capped:
            break
        level, n_capped = next_level, next_n_capped
    target = F.least(level * F.col("weight"), cap.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _allocate_samples(strata: pd.DataFrame) -> pd.DataFrame:
    """Allocate a source's full copies and sample sizes; carry rounding error to shorter classes."""
    strata = strata.sort_values("length_class", ascending=False)
    copies, fraction = divmod(
        strata["target"].iat[0] / max(1, strata["source_size"].iat[0]), 1
    )
    deficit, sample_sizes = 0.0, []
    for n_documents, n_words in zip(strata["n_uses"], strata["n_words"], strict=True):
        deficit += fraction * n_words
        mean_size = n_words / n_documents
        sample_sizes.append(
            min(n_documents, max(0, round(deficit / mean_size))) if n_words else 0
        )
        deficit -= sample_sizes[-1] * mean_size
    return strata.assign(whole_copies=int(copies), sample_size=sample_sizes)


def _build_strata(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the totals, `whole_copies` and `sample_size` for each source and length class."""
    ship_package(sizes.sparkSession)
    totals = sizes.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("n_uses"),
        F.sum("size").alias("n_words"),
        F.sum("priority").alias("all_priorities"),
    )
    strata = (
        totals.join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of"))
        .drop("of")
        .withColumns(
            dict.fromkeys(("whole_copies", "sample_size"), F.lit(0).cast("long"))
        )
    )
    return materialize(
        strata.groupBy("source").applyInPandas(_allocate_samples, strata.schema)
    )


def _pareto_rank(seed: int) -> Column:
    """Return the Pareto rank odds(u) / odds(p), which is 0 when the inclusion probability is 1."""
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2.0**52
    inclusion_prob = F.least(
        F.expr("sample_size * priority / all_priorities"), F.lit(1.0)
    )
    return F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan the `copies` and resulting word count (`taken`) of each `compute_document_sizes` row.

    `weights` has `source` and `weight` columns; see `compute_source_targets`. Null is treated as a
    regular source. Documents with no words are never selected. Random draws depend only on the seed
    and a row's id, source and text, so reruns are deterministic; ties are broken by id. Duplicate
    rows count separately, and empty input returns an empty plan. Ranking is distributed across
    tasks regardless of source size. Documents are never split or truncated.
    """
    targets = compute_source_targets(sizes, weights, total_share, max_copies)
    length_class = F.floor(CLASSES_PER_DOUBLING * F.log2(F.col("size") + 1))
    sizes = sizes.withColumn("length_class", length_class)
    ranked = join_skewed_lookup(
        sizes, _build_strata(sizes, targets), _STRATUM_COLUMNS, salt_by="key"
    )
    ranked = ranked.withColumn("rank", _pareto_rank(seed)).drop(
        "priority", "all_priorities"
    )
    copies = F.expr("if(size > 0, whole_copies + int(place <= sample_size), 0)")
    return (
        RangePartitionedRows.by(ranked, *_STRATUM_COLUMNS, "rank", "key")
        .numbered("place", _STRATUM_COLUMNS)
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
            "key",
        )
    )


def _select_extra_copies(df: DataFrame) -> DataFrame:
    """Select the first `n_extra` rows per key, ordered deterministically by content hash."""
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "number": F.monotonically_increasing_id(),
    }
    ordered = RangePartitionedRows.by(
        materialize(df.withColumns(sort_keys)), "key", *sort_keys
    )
    return ordered.numbered("place", ["key"]).where("place <= n_extra")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as many times as the plan specifies, preserving all columns.

    Copies are distributed as evenly as possible among rows with the same id, source and text, so
    the mix has exactly the planned size even when the input contains duplicates.
    """
    copies = materialize(
        plan.groupBy("key")
        .agg(
            F.expr("sum(copies) div count(*) AS n"),
            F.expr("sum(copies) % count(*) AS n_extra"),
        )
        .where("n + n_extra > 0")
    )
    keyed = docs.select(
        F.struct("*").alias("row"), row_key("source", "text").alias("key")
    )
    rows = keyed.join(copies, "key").select("row", "n")
    extras = copies.where("n_extra > 0")
    if not extras.isEmpty():
        rows = rows.union(
            _select_extra_copies(keyed.join(extras, "key")).select("row", F.lit(1))
        )
    return rows.select(F.inline(F.array_repeat("row", F.col("n").cast("int"))))
