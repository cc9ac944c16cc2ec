"""Jobs that run the text operators on the tables of a data folder with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import ensure_min_partitions
from hemarisk.llm import (
    boilerplate,
    chat,
    fingerprints,
    mixing,
    quality,
    simhash,
    spelling,
)
from hemarisk.llm.bpe import BytePairTokenizer
from hemarisk.llm.infill import FillInMiddle
from hemarisk.llm.jaccard import JaccardJoin
from hemarisk.llm.language import LanguageModel
from hemarisk.llm.licenses import LicenseScanner, read_templates, standard_templates
from hemarisk.llm.toxicity import ToxicityModel
from hemarisk.operators.ordered import RangePartitionedRows
from hemarisk.sources.folder import DataFolder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return ensure_min_partitions(DataFolder(spark, folder).table(name))


def load_tokenizer(spark: SparkSession, path: str | None = None) -> BytePairTokenizer:
    """Load a tokenizer from a ranks file, by default the multilingual one in `$TOKENIZER_DIR`."""
    if path is None:
        path = f"file:{Path(os.environ['TOKENIZER_DIR'], RANKS_FILE).absolute()}"
    return BytePairTokenizer.from_file(spark, path)


def plan_cyclic_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Plan a mix, assigning weights round-robin to sources sorted by code point (nulls last)."""
    sizes = mixing.compute_document_sizes(docs)
    sources = sizes.select(F.isnull("source").alias("is_null"), "source").distinct()
    weight = F.get(
        F.lit(list(map(float, weights))), F.expr(f"int((place - 1) % {len(weights)})")
    )
    numbered = RangePartitionedRows.by(sources, "is_null", "source").numbered("place")
    return mixing.plan_mix(
        sizes, numbered.withColumn("weight", weight), total_share, max_copies
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the rules it fails and whether it is kept."""
    assessed = read_table(spark, data_dir).select(
        "doc_id", quality.assess_quality("text").alias("found")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.col("found.broken_rules")
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return assessed.select(
        "doc_id",
        *(f"found.counts.{name}" for name in count_fields),
        F.arrays_overlap(failed_rules, base_rules).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        failed_rules,
    )


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = 5
) -> DataFrame:
    """Remove lines that appear in at least `min_sites` sources from every document."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, "source", min_sites)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir)).components(count_links=False)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates and count links per document; compares all pairs in dense groups."""
    return JaccardJoin(read_table(spark, data_dir)).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus, with source weights 5, 2, 1 and at most two copies."""
    return plan_cyclic_mix(read_table(spark, data_dir)).drop("key")


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    round_trip = load_tokenizer(spark, ranks).round_trip("text").alias("both")
    encoded = (
        read_table(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "both.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, part_chars: int | None = None
) -> DataFrame:
    """Render every conversation once per participant, with that participant as the assistant."""
    turns = read_table(spark, data_dir, "conversations")
    return chat.rotate_perspectives(turns, part_chars=part_chars)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document using the corpus's mid-frequency terms."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return fingerprints.Lexicon.fit(docs).with_fingerprints(docs).drop("text")


def license_scan(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """List the licenses detected in each document and their positions.

    Matches the standard notices plus any full license texts in `license_dir`, one per file.
    """
    templates = standard_templates(spark)
    if license_dir:
        templates = templates.union(read_templates(spark, license_dir))
    return LicenseScanner(templates).scan(read_table(spark, data_dir))


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter out of training for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, 4).alias("held_out")
    prediction = LanguageModel.fit(docs.where(~held_out)).predict("text")
    return docs.select("doc_id", held_out, prediction.alias("found")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, per_label: int = 3000
) -> DataFrame:
    """Score every document for toxicity, holding a fifth of the labels out of training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, 5).alias("held_out")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = ToxicityModel.fit(docs, labels, per_label=per_label)
    scored = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_components(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Cluster documents linked by SimHash fingerprints within Hamming distance `max_distance`."""
    components = simhash.SimHashJoin(
        read_table(spark, data_dir), max_distance
    ).components()
    return components.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead each long word to the far more frequent spelling that it is one edit away from."""
    return spelling.spelling_variants(read_table(spark, data_dir))


def infill_examples(
    spark: SparkSession, data_dir: str, settings: FillInMiddle = FillInMiddle()
) -> DataFrame:
    """Convert the documents into fill-in-the-middle examples."""
    return settings.transform(read_table(spark, data_dir)).select("doc_id", "infill.*")


def infill_round_trip(
    spark: SparkSession, data_dir: str, settings: FillInMiddle = FillInMiddle()
) -> DataFrame:
    """Return each document's split points, with digests of its example and the restored text."""
    return infill_examples(spark, data_dir, settings).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(settings.restore(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
