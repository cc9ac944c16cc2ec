"""Corpus pipeline from raw documents to token IDs: filter, clean, deduplicate, mix and tokenize.

Each stage's output is written to Parquet and read back by the next stage, so losing an executor
only recomputes part of one stage. All stages except the last preserve their input columns,
including extra ones. Every stage processes texts of any length without truncation and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.llm import boilerplate, jobs, mixing, quality
from hemarisk.llm.jaccard import JaccardJoin
from hemarisk.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources from all but the first document containing them.

    Skipping the first document preserves one copy of a widely mirrored text. Modified documents
    are rechecked against the quality rules and dropped if they fail; `n_chars` is recomputed if
    present. Unmodified rows pass through, even if blank.
    """
    removed_count_col = f"n_removed_{uuid.uuid4().hex}"
    cleaned_df = boilerplate.remove_boilerplate(
        docs, keep_first=True, count_as=removed_count_col
    )
    is_modified = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    passes_quality = (
        F.size(
            quality.assess_quality(F.when(is_modified, F.col("text")))["broken_rules"]
        )
        == 0
    )
    return cleaned_df.where(~is_modified | passes_quality).drop(removed_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group; blank texts never match."""
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, dropping blank texts."""
    return mixing.apply_mix(docs, jobs.plan_cyclic_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row; null text has no tokens."""
    token_ids = jobs.load_tokenizer(spark).encode("text").alias("token_ids")
    encoded_df = docs.select("doc_id", "source", token_ids)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output under its stage name."""
    store = Store(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.table(name).replace(stage(spark, docs, sf_dir))
    return docs
