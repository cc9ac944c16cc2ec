"""Groups rare spelling variants under frequent words at edit distance 1.

Neighbours are found by composing the vocabulary's acceptor, a one-edit transducer and the acceptor
again. No task holds the whole acceptor. The work is partitioned by initial state: each partition
has a fixed `prefix` and `suffix`, and finds the pairs that first differ in the `span` letters of
the shorter word between them. Its task builds and composes the minimal acceptor of these middle
substrings. Oversized partitions are bisected until they are small enough: either the edit is in the
second half of the span and the first half extends the prefix, or the edit is in the first half and
the second half extends the suffix.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, get_shuffle_partitions, union_all
from hemarisk.llm.automata import Acceptor, OneEditComposition
from hemarisk.llm.batches import prepare_workers
from hemarisk.operators.lookup import join_skewed_lookup

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10

# Larger partitions are bisected. A one-letter span is not, but the alphabet bounds its size.
PARTITION_WORDS = 2000
_PAIRS_PER_BATCH = 10_000

_PARTITION_COLUMNS = ["prefix", "span", "suffix"]
_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` per maximal run of `min_length`+ letters, with A-Z lowercased."""
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER}{{{max(min_length, 1)},}}"), 0
    )
    # `explode_outer` stops Spark from running the regex a second time to filter out empty arrays.
    words = docs.select("doc_id", F.explode_outer(matches).alias("word")).where(
        "word IS NOT NULL"
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.col("word")
    return words.withColumn(
        "word", F.when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the occurrence count `n` of each `word` that meets `min_length` and `min_count`."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def _bisect_partitions(members: DataFrame) -> DataFrame:
    head = "int(span - span div 2)"
    tail = "int(span div 2)"
    second = (
        f"prefix || left(middle, {head}), {tail}, suffix, substr(middle, {head} + 1)"
    )
    first = f"prefix, {head}, right(middle, {tail}) || suffix, left(middle, len(middle) - {tail})"
    return members.selectExpr(
        f"stack(2, {first}, {second}) AS (prefix, span, suffix, middle)", "n"
    )


def _partition_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Assign each word's `middle` to partitions, as both the shorter and longer word of a pair."""
    span = "explode(array(length(word), length(word) - 1)) AS span"
    members = vocabulary.selectExpr(
        "'' AS prefix", span, "'' AS suffix", "word AS middle", "n"
    )
    finalized_dfs = []
    while True:
        sizes = members.groupBy(_PARTITION_COLUMNS).agg(F.count("*").alias("n_uses"))
        oversized = materialize(sizes.where(f"n_uses > {PARTITION_WORDS} AND span > 1"))
        if oversized.isEmpty():
            return union_all([*finalized_dfs, members])
        oversized = oversized.withColumn("is_large", F.lit(True))
        members = join_skewed_lookup(
            members, oversized, _PARTITION_COLUMNS, salt_by="middle", how="left"
        )
        finalized_dfs.append(members.where("is_large IS NULL").drop("is_large"))
        members = materialize(_bisect_partitions(members.where("is_large")))


def _iter_partition_pairs(
    prefix: str, span: int, suffix: str, words: list[dict]
) -> Iterator[tuple]:
    counts = {word["middle"]: word["n"] for word in words}
    acceptor = Acceptor()
    shorter = acceptor.add(middle for middle in counts if len(middle) == span)
    for word, other in OneEditComposition(
        acceptor, shorter, acceptor.add(counts)
    ).pairs():
        # Pairs that first differ at the start of the suffix belong to the next partition.
        if not (suffix and other.startswith(word)):
            yield prefix + word + suffix, counts[word], prefix + other + suffix, counts[
                other
            ]


def _generate_pair_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partitions = (row.as_py() for batch in batches for row in batch.to_struct_array())
    pairs = (
        pair for partition in partitions for pair in _iter_partition_pairs(**partition)
    )
    for chunk in batched(pairs, _PAIRS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["word", "n", "other", "other_n"]
        )


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each word pair at edit distance 1 once, from a materialized, deduplicated vocabulary.

    An edit inserts, deletes or substitutes a code point. `word` is the shorter of the two, with
    ties broken lexicographically; `n` and `other_n` are their counts.
    """
    spark = vocabulary.sparkSession
    prepare_workers(spark)
    members = _partition_vocabulary(vocabulary).repartition(
        get_shuffle_partitions(spark), *_PARTITION_COLUMNS
    )
    partitions = members.groupBy(_PARTITION_COLUMNS).agg(
        F.collect_list(F.struct("middle", "n")).alias("words"),
        F.expr("count(*) > 1 AND min(length(middle)) = span AS can_pair"),
    )
    return (
        partitions.where("can_pair")
        .drop("can_pair")
        .mapInArrow(_generate_pair_batches, _PAIRS_SCHEMA)
    )


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add a `root` column by following each variant's `form` chain to its end.

    Counts grow geometrically along a chain, so chains are short. The join key is always a word's
    direct form, which only that form's neighbours share, so skew is limited.
    """
    variants = variants.withColumn("root", F.col("form"))
    while True:
        parents = variants.selectExpr("word AS form", "root AS inherited")
        joined = materialize(variants.join(parents, "form", "left"))
        variants = joined.withColumn("root", F.coalesce("inherited", "root")).drop(
            "inherited"
        )
        if joined.where("inherited != root").isEmpty():
            return variants


def _meets_frequency_ratio(min_ratio: float) -> Column:
    return -F.col("best.rarity") >= F.lit(min_ratio) * F.col("n")


def group_variants(vocabulary: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Return each `word` with its count `n`, `form`, `root` and number of one-edit neighbours.

    The form is the most frequent neighbour, with ties broken by code-point order, provided that
    its count `form_n` is at least `min_ratio` times the word's. The root is the end of the form
    chain, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are dropped, and the counts of
    duplicate words are summed. Words may be of any length. Extra columns are ignored, and empty
    input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    valid_df = vocabulary.select("word", "n").where("word != '' AND n > 0")
    words = materialize(
        valid_df.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    )
    symmetric_pairs = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = find_one_edit_pairs(words).selectExpr(symmetric_pairs)
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-other_n AS rarity, other)) AS best"),
    )
    with_forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(_meets_frequency_ratio(min_ratio), F.col("best.other")).alias(
                "form"
            ),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(_meets_frequency_ratio(min_ratio), -F.col("best.rarity")).alias(
                "form_n"
            ),
        )
    )
    roots = with_forms.where("form IS NULL").withColumn("root", F.col("word"))
    resolved = union_all([roots, _with_roots(with_forms.where("form IS NOT NULL"))])
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Apply `group_variants` to the words extracted from the full text of every document.

    Null and empty texts contribute no words, duplicate rows count separately, and ids are ignored.
    """
    words = count_words(extract_words(docs, min_length), min_length, min_count)
    return group_variants(words, min_ratio)
