"""Streaming aggregations over sequencing results.

A patient's results can arrive at any time, so state is kept without a watermark. It holds a fixed
number of counters per patient and one key per (patient, term) pair, never an unbounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.operators.mutations import distinct_term_counts, summary_features
from hemarisk.operators.terms import (
    TOTAL,
    explode_term_mentions,
    count_term_support,
    vaf_statistics,
)
from hemarisk.operators.vocabulary import Thresholds
from hemarisk.sources.store import Store
from hemarisk.streaming.runner import (
    deduplicate_stream,
    upsert_stream,
    read_mutation_stream,
)


def stream_mutation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each id's mutation summary, even before the patient is registered."""
    mutations = read_mutation_stream(spark, data_dir, "train")
    distinct_terms = deduplicate_stream(
        explode_term_mentions(mutations, ["gene", "effect"]).drop("vaf")
    )
    mutation_count = F.count_if(F.col("kind") == TOTAL).alias("n_mutations")
    summary = (
        union_all([explode_term_mentions(mutations, [TOTAL]), distinct_terms])
        .groupBy("id")
        .agg(mutation_count, *distinct_term_counts(), *vaf_statistics())
        .select("id", *summary_features())
    )
    return upsert_stream(
        summary, Store(spark, output_dir).child("mutation_stream"), "summary", ["id"]
    )


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Track gene, effect and chromosome support, and flag terms meeting the feature thresholds."""
    mentions = explode_term_mentions(
        read_mutation_stream(spark, data_dir, "train")
    ).drop("vaf")
    store = Store(spark, output_dir).child("vocabulary_stream")
    support = count_term_support(deduplicate_stream(mentions))
    stored_support = upsert_stream(support, store, "support", ["kind", "term"])
    return stored_support.withColumn("kept", thresholds.is_reached())
